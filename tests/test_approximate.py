"""Approximate queries checked against exact brute-force answers."""

import numpy as np
import pytest

from tillsight.operators import explore, rfm
from tillsight.plans import jobs
from tillsight.sources.tables import invoice_lines


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_quantiles_within_rank_error(spark, sf_dir, odd_dir, which):
    lines = invoice_lines(spark, sf_dir if which == "sf" else odd_dir)
    customers = rfm.customer_rfm(lines).toPandas()
    n = len(customers)
    got = explore.approx_rfm_quantiles(lines).toPandas()
    for variable, g in got.groupby("variable"):
        values = np.sort(customers[variable].astype(float).to_numpy())
        g = g.sort_values("percentile")
        assert list(g["percentile"]) == list(range(1, 100))
        assert np.all(np.diff(g["value"].to_numpy()) >= 0)
        for p, v in zip(g["percentile"], g["value"]):
            assert v in values
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = p / 100 * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_monthly_customers_within_two_percent(spark, sf_dir, odd_dir, which):
    lines = invoice_lines(spark, sf_dir if which == "sf" else odd_dir)
    exact = {r.month: r for r in explore.monthly_trend(lines).collect()}
    got = explore.approx_monthly_customers(lines).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        assert r.lines == exact[r.month].lines
        assert abs(r.customers - exact[r.month].customers) <= 0.02 * exact[r.month].customers


def test_selection_job_outputs(spark, sf_dir, tmp_path):
    lines = invoice_lines(spark, sf_dir)
    paths, sel = jobs.select_segmentation_model_job(lines, str(tmp_path))
    checks = {r.check_id: r.status for r in spark.read.parquet(paths["acceptance"]).collect()}
    assert set(checks.values()) == {"PASS"}
    assigned = spark.read.parquet(paths["assignments"])
    assert assigned.count() == rfm.customer_rfm(lines).count()
    matrix = spark.read.parquet(paths["selection"]).collect()
    assert len(matrix) == 27 and sum(r.status == "SELECTED" for r in matrix) == 1
    assert sum(r.status == "SHORTLISTED" for r in matrix) == 5
    agreement = spark.read.parquet(paths["seed_agreement"])
    assert agreement.filter("ari < -1 or ari > 1").count() == 0
    assert agreement.count() == 6 * 49
