import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning, rfm
from tillsight.plans import jobs
from tillsight.sources.tables import invoice_lines, read_table
from tillsight.sources.text_export import read_transactions_csv

from helpers import _norm


def _out():
    return tempfile.mkdtemp(prefix="job-out-")


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_clean_job_reconciles(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    paths = jobs.clean_invoice_lines_job(lines, _out())
    counts = spark.read.parquet(paths["counts"]).first()
    assert counts.clean_rows + counts.exception_rows == counts.distinct_rows
    assert spark.read.parquet(paths["eligible"]).count() == counts.eligible_rows
    report = jobs.verify_readback(spark, {**paths, "missing": os.path.join(_out(), "nothing")})
    status = {r.output: r.status for r in report.collect()}
    assert status["clean"] == "PASS" and status["missing"] == "FAIL"


def test_ingest_job_checks_input(spark, odd_dir):
    text = read_table(spark, odd_dir, "invoice_text")
    paths = jobs.ingest_invoice_text_job(text, _out())
    assert spark.read.parquet(paths["typed"]).count() == text.count()
    with pytest.raises(jobs.JobFailed):
        jobs.ingest_invoice_text_job(text.drop("unit_price"), _out())
    with pytest.raises(jobs.JobFailed):
        jobs.ingest_invoice_text_job(text.limit(0), _out())


def test_csv_round_trip(spark):
    """Made-up CSV lines with quotes, commas, a BOM-free header and NA tokens."""
    folder = _out()
    with open(os.path.join(folder, "lines.csv"), "w", encoding="utf-8") as f:
        f.write("invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country\n")
        f.write('536365,85123A,"WHITE ""HANGING"" HEART, T-LIGHT",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n')
        f.write("C536379,D,Discount,-1,12/1/2010 9:41,27.50,NA,United Kingdom\n")
    df = read_transactions_csv(spark, folder).collect()
    assert df[0].description == 'WHITE "HANGING" HEART, T-LIGHT' and df[0].customer_id == "17850"
    assert df[1].customer_id is None and df[1].quantity == -1


def test_build_rfm_job(spark, sf_dir):
    paths = jobs.build_customer_rfm_job(invoice_lines(spark, sf_dir), _out())
    scored = spark.read.parquet(paths["scored_rfm"])
    n = spark.read.parquet(paths["customer_rfm"]).count()
    assert scored.count() == n
    for name in ("standard_raw", "log_standard", "robust_raw"):
        assert spark.read.parquet(paths[name]).count() == n
    assert scored.filter(~F.col("r_score").between(1, 5)).count() == 0


def test_exploration_job_writes_every_question(spark, sf_dir):
    index = jobs.explore_retail_questions_job(invoice_lines(spark, sf_dir), _out()).collect()
    assert {r.question for r in index} == {f"Q0{i}" for i in range(1, 8)}
    assert all(r.rows > 0 for r in index)


def test_distinct_lines_plan_has_one_full_shuffle(spark, sf_dir):
    plan = rfm.customer_aggregates(rfm.eligible_lines(invoice_lines(spark, sf_dir)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert "Exchange hashpartitioning(customer_id#" in plan and "invoice_no" in plan
    dist = cleaning.distinct_lines(invoice_lines(spark, sf_dir))
    assert "PushedFilters" in dist.filter("quantity > 0")._jdf.queryExecution().executedPlan().toString()


def test_export_job_hands_over_csv(spark, odd_dir):
    out = _out()
    report = {r.table_name: r for r in jobs.export_stage_tables_job(invoice_lines(spark, odd_dir), out).collect()}
    assert len(report) == 8 and all(r.matches and r.rows > 0 for r in report.values())
    assert report["rfm_customers"].customers == report["rfm_customers"].rows == report["rfm_robust_raw"].rows
    assert report["cancellations_returns"].customers is None
    for name, row in report.items():
        files = [f for f in os.listdir(os.path.join(out, "csv", name)) if f.endswith(".csv")]
        for file in files:
            with open(os.path.join(out, "csv", name, file), encoding="utf-8") as f:
                assert f.readline() == f"\ufeff{row.header}\n"
