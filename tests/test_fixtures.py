"""Hand-computed fixtures for the semantic traps of the RFM rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.stats import corrected_skewness
from tillsight.operators import cleaning, explore, rfm
from tillsight.sources.tables import INVOICE_LINES


def _lines(spark, rows):
    full = []
    for inv, cust, when, qty, price in rows:
        full.append((inv, "85123A", "MADE-UP ITEM", qty, when, None if price is None else Decimal(price), cust, "X"))
    return spark.createDataFrame(full, INVOICE_LINES)


def test_small_rfm_fixture(spark):
    """Made-up lines: calendar days, a repeated line, a tab-prefixed cancellation, odd rows."""
    t = dt.datetime
    lines = _lines(spark, [
        ("1", "9", t(2024, 1, 1, 23, 59), 2, "5.00"),
        ("1", "9", t(2024, 1, 1, 23, 59), 1, "3.00"),
        ("2", "10", t(2024, 1, 5, 8, 0), 1, "4.00"),
        ("2", "10", t(2024, 1, 5, 8, 0), 1, "4.00"),
        ("3", "10", t(2024, 1, 10, 0, 1), 3, "3.00"),
        ("\tc4", "10", t(2024, 1, 20, 9, 0), -1, "4.00"),
        ("5", None, t(2024, 1, 21, 9, 0), 1, "2.00"),
        ("6", "9", t(2024, 1, 22, 9, 0), 1, "0.00"),
        ("7", "9", None, 1, "1.00"),
    ])
    ref = rfm.reference_date(lines).first()
    assert ref.reference_date == t(2024, 1, 11, 0, 1)
    got = {r.customer_id: r for r in rfm.customer_rfm(lines).collect()}
    assert (got["9"].recency, got["9"].frequency, got["9"].monetary) == (10, 1, Decimal("13.0000"))
    assert (got["10"].recency, got["10"].frequency, got["10"].monetary) == (1, 2, Decimal("13.0000"))
    scores = {r.customer_id: r.m_score for r in rfm.rfm_scores(lines).collect()}
    assert scores == {"10": 3, "9": 5}
    counts = cleaning.cleaning_counts(lines).first()
    assert (counts.raw_rows, counts.distinct_rows, counts.clean_rows, counts.exception_rows) == (9, 8, 5, 3)
    ex = {r.invoice_no: r for r in cleaning.exception_lines(lines).collect()}
    assert ex["\tc4"].is_cancellation and ex["\tc4"].is_negative_quantity
    assert ex["6"].is_invalid_unit_price and not ex["6"].is_cancellation
    assert not (ex["7"].is_cancellation or ex["7"].is_negative_quantity or ex["7"].is_invalid_unit_price)


def _customers(spark, values):
    rows = [(str(i), dt.datetime(2024, 1, 1), v, v, Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "customer_id string, last_purchase_date timestamp_ntz, recency long, frequency long, monetary decimal(38,4)"
    )


def test_numeric_fixture(spark):
    cust = _customers(spark, [1, 1, 2, 3, 5, 8, 40])
    ranked = rfm.ranked_rfm(cust)
    f_scores = [r.f_score for r in rfm.scores_from(ranked).orderBy("customer_id").collect()]
    assert f_scores == [1, 2, 3, 3, 4, 5, 5]
    q = {r.variable: r for r in rfm.variable_quantiles(ranked, [0.25, 0.5, 0.75, 0.9], ["q1", "m", "q3", "p90"]).collect()}
    assert (q["frequency"].q1, q["frequency"].m, q["frequency"].q3) == (1.5, 3.0, 6.5)
    assert q["frequency"].p90 == pytest.approx(20.8)
    fence = {r.variable: r for r in rfm.fences(ranked).collect()}["frequency"]
    assert (fence.lower, fence.upper) == (-6.0, 14.0)
    flagged = rfm.outlier_flags_from(cust, ranked).filter("frequency_outlier").select("frequency").collect()
    assert [r.frequency for r in flagged] == [40]
    stats = cust.agg(corrected_skewness(F.col("frequency").cast("double")).alias("s"),
                     F.stddev_samp("frequency").alias("sd"), F.stddev_pop("frequency").alias("pd")).first()
    assert stats.s == pytest.approx(2.479727, abs=1e-6)
    assert stats.sd == pytest.approx(14.081396, abs=1e-6)
    assert stats.pd == pytest.approx(13.036839, abs=1e-6)


def test_histogram_last_bin_holds_maximum(spark):
    values = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "value double")
    hist = {r.bin: r.n for r in explore.equal_width_histogram(values, [], "value", 5, "n").collect()}
    assert hist == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
    const = spark.createDataFrame([(4.0,), (4.0,)], "value double")
    bins = explore.equal_width_histogram(const, [], "value", 2, "n").orderBy("bin").collect()
    assert (bins[0].lower, bins[-1].upper) == (3.5, 4.5)
    assert sum(b.n for b in bins) == 2


def test_string_id_order_breaks_ties(spark):
    cust = _customers(spark, [5, 5])
    cust = cust.withColumn("customer_id", F.when(F.col("customer_id") == "0", "9").otherwise("10"))
    scores = {r.customer_id: r.m_score for r in rfm.scores_from(rfm.ranked_rfm(cust)).collect()}
    assert scores == {"10": 3, "9": 5}
