"""The bucketed numbering must equal a plain window numbering whatever the bucket size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.functions.ranking import quantiles_from_ranks, rank_within, running_total
from tillsight.sources.tables import invoice_lines


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir).filter(F.col("quantity").isNotNull() & F.col("customer_id").isNotNull())
    return lines.select(
        F.when(F.col("quantity") % 3 == 0, "a").otherwise("b").alias("g"),
        F.col("quantity").alias("v"),
        F.concat_ws("/", "invoice_no", "stock_code", "customer_id", F.monotonically_increasing_id()).alias("key"),
    ).dropDuplicates(["key"]).persist()


@pytest.mark.parametrize("rows_per_bucket", [37, 500, 10**9])
def test_rank_within_matches_window(spark, table, rows_per_bucket):
    got = rank_within(table, ["g"], ["v", "key"], rows_per_bucket=rows_per_bucket)
    want = table.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("v", "key")))
    bad = got.join(want, ["g", "v", "key"]).filter((F.col("rank") != F.col("want")))
    assert bad.count() == 0
    sizes = {r.g: r.n for r in table.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.g: r.group_n for r in got.select("g", "group_n").distinct().collect()} == sizes


def test_quantiles_and_running_total_across_buckets(spark, table):
    ranked = rank_within(table, ["g"], ["v", "key"], rows_per_bucket=41).persist()
    q = {r.g: r for r in quantiles_from_ranks(ranked, ["g"], "v", [0.1, 0.5, 0.999], ["a", "b", "c"]).collect()}
    exact = {r.g: r for r in table.groupBy("g").agg(
        F.percentile("v", 0.1).alias("a"), F.percentile("v", 0.5).alias("b"), F.percentile("v", 0.999).alias("c")
    ).collect()}
    for g in exact:
        for c in "abc":
            assert q[g][c] == pytest.approx(exact[g][c])
    cum = running_total(ranked, ["g"], "rank", "v", "cum", rows_per_block=29)
    want = ranked.withColumn("want", F.sum("v").over(
        Window.partitionBy("g").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    assert cum.join(want, ["g", "rank"]).filter(F.col("cum") != F.col("want")).count() == 0
