"""Customer retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import line_amount
from .cleaning import LINE_CTES, distinct_eligible_lines


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per cohort and month since its first purchase: active customers, retention and revenue.

    A customer's lines are summed per month before anything else, so the windows only
    see one row per customer and month, and then one per cohort and month.
    """
    monthly = (
        distinct_eligible_lines(lines)
        .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
        .agg(F.sum(line_amount()).alias("revenue"))
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    active = monthly.groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    # every customer of a cohort is active in its first month
    started = F.max(F.when(F.col("month") == F.col("first"), F.col("customers"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", started).select(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        F.months_between("month", "first").cast("bigint").alias("months_since"),
        "cohort_size",
        "customers",
        (100.0 * F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


COHORT_RETENTION_SQL = "WITH" + LINE_CTES + """,
monthly AS (SELECT customer_id, date_trunc('month', invoice_date) AS month, sum(amount) AS revenue
            FROM eligible GROUP BY ALL),
firsts AS (SELECT customer_id, min(month) AS first FROM monthly GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month) AS months_since, cohort_size,
       count(*) AS customers, 100.0 * count(*) / cohort_size AS retention, sum(revenue) AS revenue
FROM monthly JOIN firsts USING (customer_id) JOIN sizes USING (first)
GROUP BY first, month, cohort_size"""
