"""Plan shape checks: customer-sized windows are partitioned, filters reach the scan."""

import os

import pytest

from helpers import data_root
from tillsight.operators import explore, rfm
from tillsight.sources.tables import invoice_lines


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_windows(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = lines[i + 1:i + 4]
            if any("Exchange SinglePartition" in b for b in below):
                bad.append(line.strip()[:120])
    return bad


@pytest.mark.parametrize("query", [rfm.rfm_scores, explore.monetary_pareto, explore.spearman_matrix,
                                   rfm.rfm_distribution, explore.score_profile])
def test_no_single_task_window_over_customers(spark, query):
    lines = invoice_lines(spark, os.path.join(data_root(), "sf0.01"))
    assert _single_task_windows(_executed(query(lines))) == []


def test_scan_prunes_and_pushes(spark):
    lines = invoice_lines(spark, os.path.join(data_root(), "sf0.01"))
    plan = rfm.reference_date(lines)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice_date), IsNotNull(customer_id), IsNotNull(invoice_no)]" in plan


@pytest.mark.parametrize("query", [explore.monthly_trend, explore._country_revenue])
def test_lines_are_shuffled_once(spark, query):
    """One exchange serves de-duplication and the first aggregate; later ones see invoices only."""
    plan = query(invoice_lines(spark, os.path.join(data_root(), "sf0.01")))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert "hashpartitioning(customer_id" in exchanges[-1] and "_part" in exchanges[-1]
    assert all("gid" in line or "_part" not in line for line in exchanges[:-1])
    assert not any("quantity" in line for line in exchanges)
