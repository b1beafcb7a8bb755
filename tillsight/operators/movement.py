"""Customers kept, lost and won between months, from one small summary per month.

A summary is a theta sketch: a sample of hashed customer ids whose size is bounded whatever
the number of customers.  Sketches can be intersected and subtracted, so any two months can
be compared later without going back to the invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import is_eligible, month_of
from .cleaning import LINE_CTES

LOG_SIZE = 16  # 2**16 hashes, at most about 1 MB; one standard error is 0.4 % of both months' customers


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """``month`` and ``customers`` (a sketch) for each month with customers.  Repeated lines don't matter."""
    return (
        lines.filter(is_eligible())
        .groupBy(month_of().alias("month"))
        .agg(F.theta_sketch_agg(F.xxhash64("customer_id"), LOG_SIZE).alias("customers"))
    )


def customer_movement(summaries: DataFrame) -> DataFrame:
    """For each pair of months the estimated customers active in both, only the first, only the second.

    With up to 65,536 customers in each month the figures are exact.
    """
    first = summaries.select(F.col("month").alias("from_month"), F.col("customers").alias("before"))
    second = summaries.select(F.col("month").alias("to_month"), F.col("customers").alias("after"))
    pairs = first.join(F.broadcast(second), F.col("from_month") < F.col("to_month"))  # one row per month
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select(
        "from_month", "to_month", size(F.theta_intersection("before", "after")).alias("kept"),
        size(F.theta_difference("before", "after")).alias("lost"), size(F.theta_difference("after", "before")).alias("won"),
    )


MONTHLY_CUSTOMER_MOVEMENT_SQL = "WITH" + LINE_CTES + """,
active AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month, customer_id FROM eligible),
months AS (SELECT month, list(customer_id) AS ids FROM active GROUP BY month)
SELECT a.month AS from_month, b.month AS to_month,
       CAST(len(list_intersect(a.ids, b.ids)) AS DOUBLE) AS kept,
       CAST(len(a.ids) - len(list_intersect(a.ids, b.ids)) AS DOUBLE) AS lost,
       CAST(len(b.ids) - len(list_intersect(a.ids, b.ids)) AS DOUBLE) AS won
FROM months a JOIN months b ON a.month < b.month"""
