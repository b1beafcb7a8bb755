"""Which customers will buy again within the next three months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_table, scratch_path
from .cleaning import distinct_eligible_lines

HORIZON_DAYS = 91
FEATURES = ["rate", "recent", "quiet"]
_STEPS = 8  # per doubling; features are rounded to such steps


def predict_repeat_purchase(lines: DataFrame, forecast: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per customer before ``forecast``: probability of a purchase in the horizon after it, and the outcome.

    A logistic regression learns from the horizon just before the forecast date, which is over by then:
    who, of the customers known at its start, bought in it.  Nothing dated later has a part in a probability.
    Customers are described by invoices per time, invoices in the last horizon and days since the last one.

    These are rounded to steps, and customers with equal steps and outcome are counted together.  So the
    model is fitted to a small ordered table of counts however many customers there are, and row order
    makes no difference.
    """
    invoices = checkpoint_table(
        distinct_eligible_lines(lines)
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_date").alias("first_time"), F.collect_set(F.to_date("invoice_date")).alias("days"))
    )
    start = invoices.agg(F.min("first_time")).first()[0]
    if start is None or start.date() >= forecast:
        return lines.sparkSession.createDataFrame([], "customer_id string, probability double, bought boolean")
    learnt_from = forecast - dt.timedelta(days=horizon_days)
    past = _described(invoices, start.date(), learnt_from, horizon_days)
    now = _described(invoices, start.date(), forecast, horizon_days)
    model = _fitted(past)
    scored = model.transform(_vectors(now))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"), "bought")


def _described(invoices: DataFrame, start: dt.date, at: dt.date, horizon_days: int) -> DataFrame:
    """Customers with an invoice before ``at``: their features by then, and whether they bought after it."""
    known = max((at - start).days, 1)
    day = F.col("day")
    before = day < F.lit(at)
    after = (day >= F.lit(at)) & (day < F.lit(at + dt.timedelta(days=horizon_days)))
    recent = before & (day >= F.lit(at - dt.timedelta(days=horizon_days)))
    # an invoice counts once on either side of a date, on its last day there
    per_invoice = invoices.select("customer_id", F.explode("days").alias("day"), "invoice_no").groupBy("customer_id", "invoice_no")
    dated = per_invoice.agg(F.max(F.when(before, day)).alias("last"), F.max(recent).alias("recent"), F.max(after).alias("after"))
    return (
        dated.groupBy("customer_id")
        .agg(
            F.count("last").alias("count"),
            F.count_if("recent").alias("recent_count"),
            F.max("last").alias("last"),
            F.max("after").alias("bought"),
        )
        .filter("last is not null")
        .select(
            "customer_id",
            "bought",
            _step(F.col("count") * F.lit(horizon_days / known)).alias("rate"),
            _step(F.col("recent_count") + F.lit(1)).alias("recent"),
            _step(F.date_diff(F.lit(at), "last") + F.lit(7)).alias("quiet"),
        )
    )


def _step(amount: Column) -> Column:
    return F.round(F.log2(amount) * _STEPS) / _STEPS


def _vectors(customers: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(customers)


def _fitted(past: DataFrame):
    """The model; one imagined customer of each outcome keeps it defined for any history."""
    label = F.col("bought").cast("double").alias("label")
    counts = past.groupBy(*FEATURES, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    imagined = past.sparkSession.createDataFrame(
        [(0.0, 0.0, 6.0, outcome, 1.0) for outcome in (0.0, 1.0)], counts.schema
    )
    cells = counts.unionByName(imagined).coalesce(1).sortWithinPartitions(*FEATURES, "label", "weight")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(_vectors(cells))
    # A fresh model refers to its session, which can't be sent to tasks once it has observed a query.
    path = scratch_path(past.sparkSession, "repeat_purchase_model")
    fitted.save(path)
    return LogisticRegressionModel.load(path)
