"""Constant, coinciding and single inputs, and empty selections, with values worked out by hand."""

import datetime
import decimal

import pytest

from tillsight.operators import baskets, cluster_metrics, explore, rfm
from tillsight.plans import folder_queries
from tillsight.sources import text_export
from tillsight.sources.tables import INVOICE_LINES

from helpers import assert_same


def lines(spark, rows):
    day = datetime.datetime(2023, 5, 1)
    full = [(no, code, "x", q, day, decimal.Decimal(price), customer, "France") for no, code, q, price, customer in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


def points(spark, rows):
    p = "customer_id string, candidate string, recency_scaled double, frequency_scaled double, monetary_scaled double"
    one = [(str(i), "A", *xyz) for i, (xyz, _) in enumerate(rows)]
    lab = [(str(i), "A", 2, 0, c) for i, (_, c) in enumerate(rows)]
    return spark.createDataFrame(one, p), spark.createDataFrame(
        lab, "customer_id string, candidate string, k long, seed long, cluster_id long"
    )


def test_constant_variable_has_no_correlation(spark):
    data = lines(spark, [("1", "a", 1, "2", "11"), ("2", "a", 2, "2", "12"), ("3", "a", 3, "2", "13")])
    assert all(r["coefficient"] is None for r in explore.spearman_matrix(data).collect() if "frequency" in r)
    assert explore.strongest_correlation(data).count() == 0


def test_agreement_over_one_customer(spark):
    labels = spark.createDataFrame(
        [("1", "A", 2, 0, 0), ("1", "A", 2, 42, 1)], "customer_id string, candidate string, k long, seed long, cluster_id long"
    )
    assert {r["ari"] for r in cluster_metrics.adjusted_rand(labels).collect()} == {1.0}


def test_nothing_eligible(spark):
    none = lines(spark, [("C1", "a", -1, "2", "11")])
    assert explore.country_contribution(none).count() == 0
    assert explore.score_profile(none).count() == 0
    assert {r["flagged"] for r in rfm.rfm_outlier_summary(none).collect()} <= {0}


def test_contract_reports_a_missing_column(spark, tmp_path):
    data = lines(spark, [("1", "a", 1, "2", "11")])
    data.drop("country").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    data.selectExpr("*", "1 AS more").write.parquet(str(tmp_path / "invoice_text.parquet"))
    rows = {r["table_name"]: r for r in folder_queries.input_contract(spark, str(tmp_path)).collect()}
    assert (rows["invoice_lines"]["missing_columns"], rows["invoice_lines"]["status"]) == ("country", "FAIL")
    assert rows["invoice_text"]["columns"] == 9


def test_typed_text_keeps_blanks_and_counts_missing_tokens(spark):
    names = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
    row = ("1", "a", "x", "NA", "", "2.5", " 17850 ", "France")
    text = spark.createDataFrame([row], ", ".join(f"{n} string" for n in names.split(", ")))
    assert text_export.typed_invoice_lines(text).first()["customer_id"] == " 17850 "
    assert {r["column"]: r["failed"] for r in text_export.parse_failures(text).collect()} == {
        "quantity": 1, "invoice_date": 0, "unit_price": 0}


def test_baskets_and_csv_match_sql(spark, sf_dir):
    assert_same(folder_queries.products_bought_together(spark, sf_dir), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL, sf_dir)
    assert_same(folder_queries.read_transactions_csv(spark, sf_dir), text_export.INGEST_INVOICE_TEXT_SQL, sf_dir)
