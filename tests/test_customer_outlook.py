"""The column audit, and the forecast of repeat purchases."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillsight.operators import rfm
from tillsight.operators.column_audit import AUDIT_INVOICE_COLUMNS_SQL, audit_columns
from tillsight.operators.repeat_purchase import predict_repeat_purchase
from tillsight.sources.tables import invoice_lines

from helpers import assert_same

FORECAST = dt.date(2023, 9, 1)


def test_audit_equals_plain_sql(spark, odd_dir):
    assert_same(audit_columns(invoice_lines(spark, odd_dir)), AUDIT_INVOICE_COLUMNS_SQL, odd_dir)


def test_audit_of_odd_text(spark):
    cells = ["Ab c", "aB　C", "ÄB", "äb", " \n", "", "", None]
    got = {r.column_name: r for r in audit_columns(spark.createDataFrame([(c, None) for c in cells], "t string, n long")).collect()}
    text, number = got["t"], got["n"]
    assert (text.nulls, text.blanks, text.distinct_values, text.spellings, text.top_rows) == (1, 3, 6, 4, 2)
    assert (text.min_value, text.max_value) == ("", "äb")
    assert tuple(number)[1:] == (8, 0, 0, None, 0, None, None)


def pairs_in_order(score: pd.Series, bought: np.ndarray) -> float:
    """Share of buyer / non-buyer pairs in which the buyer scores higher; ties count half."""
    buyers, ranks = bought.sum(), score.rank().to_numpy()
    return (ranks[bought].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(bought) - buyers))


def test_forecast_is_useful_and_blind_to_the_future(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    got = predict_repeat_purchase(lines, FORECAST).toPandas()
    eligible = rfm.eligible_lines(lines)
    early = eligible.filter(F.col("invoice_date") < F.lit(FORECAST))
    counts = early.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("invoices")).toPandas()
    later = eligible.filter("invoice_date >= timestamp_ntz'2023-09-01' and invoice_date < timestamp_ntz'2023-12-01'")
    buyers = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    both = got.merge(counts, on="customer_id")
    assert len(both) == len(got) == len(counts)
    bought = both["bought"].to_numpy(dtype=bool)
    assert set(both["customer_id"][bought]) == buyers & set(counts["customer_id"])
    assert pairs_in_order(both["probability"], bought) >= pairs_in_order(both["invoices"], bought) - 0.03
    assert ((both["probability"] - bought) ** 2).mean() < bought.mean() * (1 - bought.mean())

    past = lines.filter("invoice_date < timestamp_ntz'2023-09-01'").repartition(7).orderBy(F.xxhash64("description", "invoice_no"))
    blind = predict_repeat_purchase(past, FORECAST).toPandas().merge(got, on="customer_id")
    assert len(blind) == len(got) and (blind["probability_x"] == blind["probability_y"]).all()
    assert not blind["bought_x"].any()


def test_forecast_without_history(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    assert predict_repeat_purchase(lines.limit(0), FORECAST).count() == 0
    assert predict_repeat_purchase(lines, dt.date(2020, 1, 1)).count() == 0
    new = predict_repeat_purchase(lines, dt.date(2022, 12, 20)).collect()  # nothing to learn from yet
    assert new and all(0 < r.probability < 1 for r in new)
