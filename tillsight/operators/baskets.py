"""Products that are often on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import LINE_CTES
from ..functions.predicates import is_clean


def products_bought_together(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Ordered pairs of products found together in at least ``least_percent`` % of all baskets.

    A basket is the distinct products of one invoice's clean lines.  Products that
    reach the bound alone are few whatever the data's size (at most 100 /
    ``least_percent`` times the mean basket), and only these are paired.
    """
    items = (
        lines.filter(is_clean() & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
        .select("invoice_no", F.col("stock_code").alias("product"))
        .distinct()
    )
    total = items.agg(F.count_distinct("invoice_no")).first()[0]
    often = F.col("baskets") * 100 >= F.lit(total * least_percent)
    counts = items.groupBy("product").agg(F.count("*").alias("baskets")).filter(often)
    frequent = items.join(counts.select("product"), "product", "left_semi")
    other = frequent.withColumnRenamed("product", "other_product")
    pairs = (
        frequent.join(other, "invoice_no")
        .filter("product != other_product")
        .groupBy("product", "other_product")
        .agg(F.count("*").alias("baskets"))
        .filter(often)
    )
    of = lambda name, count: counts.select(F.col("product").alias(name), F.col("baskets").alias(count))
    both = pairs.join(of("product", "n_product"), "product").join(of("other_product", "n_other"), "other_product")
    confidence = F.col("baskets") / F.col("n_product")
    return both.select(
        "product",
        "other_product",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_other") / F.lit(total))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + LINE_CTES + """,
i AS (SELECT DISTINCT invoice_no, stock_code AS p FROM clean WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
t AS (SELECT count(DISTINCT invoice_no) AS n FROM i),
c AS (SELECT p, count(*) AS b FROM i GROUP BY p),
ab AS (SELECT a.p AS p, o.p AS q, count(*) AS b FROM i a JOIN i o ON a.invoice_no = o.invoice_no AND a.p <> o.p GROUP BY 1, 2)
SELECT ab.p AS product, ab.q AS other_product, ab.b AS baskets, ab.b / t.n AS support, ab.b / cp.b AS confidence,
  (ab.b / cp.b) / (cq.b / t.n) AS lift
FROM ab, t, c cp, c cq WHERE cp.p = ab.p AND cq.p = ab.q AND 100 * ab.b >= t.n"""
