"""Distributed ranking, running sums and exact quantiles.

Spark evaluates ``row_number().over(Window.orderBy(...))`` without a
partition key in a single task.  ``rank_within`` instead cuts the key space
into ordered buckets whose boundaries are taken once from a bounded sample
and fixed as literals, numbers rows inside each bucket in parallel, and
adds the row counts of earlier buckets.  The boundaries only decide load
balance; the numbering is exact whatever they are, and because they are
literals a recomputed task (lost executor) assigns every row to the same
bucket again.

Exact order statistics (medians, quartiles, tail percentiles) are read off
that numbering: the two neighbouring rows of each requested position are
kept and interpolated linearly, which matches the usual "linear" quantile
definition without ever holding a group's values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MIN_ROWS_PER_BUCKET = 128
MAX_BUCKETS = 1024
SAMPLE_PER_BUCKET = 64


def _bucket_expr(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Balanced decision tree: number of boundaries strictly below ``key``."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key > bounds[mid], _bucket_expr(key, bounds, mid + 1, hi)).otherwise(
        _bucket_expr(key, bounds, lo, mid)
    )


def _bucket_column(
    df: DataFrame,
    order_cols: Sequence[str],
    n: int,
    rows_per_bucket: int,
    seed: int,
) -> Column:
    # Enough buckets to bound each one by rows_per_bucket, and at least one per
    # task slot once there are a few hundred rows, so the sort is parallel.
    spread = min(df.sparkSession.sparkContext.defaultParallelism, n // MIN_ROWS_PER_BUCKET)
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket), spread))
    if buckets <= 1:
        return F.lit(0)
    fraction = min(1.0, buckets * SAMPLE_PER_BUCKET / n)
    # Bounded sample: about buckets x SAMPLE_PER_BUCKET rows reach the driver.
    sample = [tuple(r) for r in df.select(*order_cols).sample(False, fraction, seed).collect()]
    sample = sorted(r for r in sample if None not in r)
    if not sample:
        return F.lit(0)
    step = len(sample) / buckets
    picks = sorted({sample[min(len(sample) - 1, int(step * i))] for i in range(1, buckets)})
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c) for c in order_cols])
    bounds = [
        F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order_cols, row)])
        for row in picks
    ]
    return _bucket_expr(key, bounds, 0, len(bounds))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "rank",
    size_col: str = "group_n",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    seed: int = 17,
) -> DataFrame:
    """Number rows 1..n inside each group by ascending ``order_cols``.

    ``order_cols`` must make the order total (end with a key column) and
    hold no nulls; negate a column beforehand for a descending order.  Adds
    ``rank_col`` and the group size ``size_col``.  Work is spread over
    ordered buckets of about ``rows_per_bucket`` rows, so neither a large
    group nor the whole table is ever sorted in one task.
    """
    keys = list(group_cols) + list(order_cols)
    n = df.count()
    bucket = _bucket_column(df, keys, n, rows_per_bucket, seed)
    if not group_cols and n < 2 * MIN_ROWS_PER_BUCKET:
        # A few hundred rows at most: one sort, no offsets to add.
        return df.withColumns(
            {
                rank_col: F.row_number().over(Window.orderBy(*[F.col(c) for c in keys])).cast("bigint"),
                size_col: F.lit(n).cast("bigint"),
            }
        )
    bucketed = df.withColumn("_bucket", bucket)
    local = bucketed.withColumn(
        "_local_rn",
        F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in keys])),
    )
    # Rows of each (bucket, group): at most buckets x groups-per-bucket rows.
    pieces = bucketed.groupBy("_bucket", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    if not group_cols:
        # At most MAX_BUCKETS rows: prefix counts are taken on the driver and
        # broadcast back.
        counts = sorted((r["_bucket"], r["_cnt"]) for r in pieces.collect())
        total, rows = 0, []
        for bucket, cnt in counts:
            rows.append((bucket, total))
            total += cnt
        offsets = df.sparkSession.createDataFrame(
            [(b, before, 0, total) for b, before in rows],
            f"_bucket int, _group_before long, _bucket_before long, {size_col} long",
        )
        joined = local.join(F.broadcast(offsets), ["_bucket"])
    else:
        before_bucket = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1
        )
        in_bucket_before = (
            Window.partitionBy("_bucket")
            .orderBy(*[F.col(c) for c in group_cols])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = pieces.select(
            "_bucket",
            *group_cols,
            F.coalesce(F.sum("_cnt").over(before_bucket), F.lit(0)).alias("_group_before"),
            F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias(size_col),
        ).join(
            pieces.select(
                "_bucket",
                *group_cols,
                F.coalesce(F.sum("_cnt").over(in_bucket_before), F.lit(0)).alias("_bucket_before"),
            ),
            ["_bucket", *group_cols],
        )
        # One row per (bucket, group).  With few groups it is tiny and adaptive
        # execution broadcasts it from its measured size; with many groups it
        # is joined like any other table.
        joined = local.join(offsets, ["_bucket", *group_cols])
    return joined.withColumn(
        rank_col,
        (F.col("_local_rn") - F.col("_bucket_before") + F.col("_group_before")).cast("bigint"),
    ).drop("_bucket", "_local_rn", "_bucket_before", "_group_before")


def quantiles_from_ranks(
    ranked: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    rank_col: str = "rank",
    size_col: str = "group_n",
) -> DataFrame:
    """Linear-interpolated quantiles per group from a ``rank_within`` result.

    Only the two neighbouring rows of each requested position survive the
    filter, so the final aggregate sees at most 2 x len(probs) rows per
    group.  Returns one row per group with one double column per name.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    n = F.col(size_col)
    lo_pos, hi_pos = [], []
    for p in probs:
        h = (n - 1) * F.lit(float(p))
        lo_pos.append(F.floor(h).cast("bigint") + 1)
        hi_pos.append(F.ceil(h).cast("bigint") + 1)
    needed = F.array(*lo_pos, *hi_pos)
    kept = ranked.filter(F.array_contains(needed, F.col(rank_col))).select(
        *group_cols, size_col, rank_col, F.col(value_col).cast("double").alias("_v")
    )
    aggs = []
    for name, p, lo, hi in zip(names, probs, lo_pos, hi_pos):
        h = (n - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo_v = F.max(F.when(F.col(rank_col) == lo, F.col("_v")))
        hi_v = F.max(F.when(F.col(rank_col) == hi, F.col("_v")))
        aggs.append((lo_v + F.first(frac) * (hi_v - lo_v)).alias(name))
    grouped = kept.groupBy(*group_cols, size_col) if group_cols else kept.groupBy(size_col)
    return grouped.agg(*aggs).drop(size_col)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    key_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact linear quantiles of ``value_col`` per group (rows with null values ignored)."""
    src = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col, key_col)
    ranked = rank_within(src, group_cols, [value_col, key_col])
    return quantiles_from_ranks(ranked, group_cols, value_col, probs, names)


def running_total(
    ranked: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    value_col: str,
    out_col: str,
    rows_per_block: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Cumulative sum of ``value_col`` over rows with rank <= own rank, per group.

    The running sum is computed inside rank blocks of ``rows_per_block``
    rows in parallel, then shifted by the totals of earlier blocks, so no
    task holds a whole group.
    """
    block = F.floor((F.col(rank_col) - 1) / F.lit(rows_per_block)).cast("bigint")
    with_block = ranked.withColumn("_blk", block)
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(rank_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    blocks = with_block.groupBy(*group_cols, "_blk").agg(F.sum(value_col).alias("_blk_sum"))
    if not group_cols:
        # One row per block of rows_per_block ranks: prefix sums on the driver.
        sums = sorted((r["_blk"], r["_blk_sum"]) for r in blocks.collect())
        value_type = blocks.schema["_blk_sum"].dataType
        acc, rows = None, []
        for blk, total in sums:
            rows.append((blk, acc))
            acc = total if acc is None else acc + total
        blocks = ranked.sparkSession.createDataFrame(
            rows, f"_blk long, _blk_before {value_type.simpleString()}"
        ).withColumn("_blk_before", F.coalesce(F.col("_blk_before"), F.lit(0).cast(value_type)))
        return (
            with_block.withColumn("_inside", F.sum(value_col).over(inside))
            .join(F.broadcast(blocks), ["_blk"])
            .withColumn(out_col, F.col("_inside") + F.col("_blk_before"))
            .drop("_blk", "_inside", "_blk_before")
        )
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        *group_cols, "_blk", F.coalesce(F.sum("_blk_sum").over(earlier), F.lit(0)).alias("_blk_before")
    )
    return (
        with_block.withColumn("_inside", F.sum(value_col).over(inside))
        .join(blocks, [*group_cols, "_blk"])
        .withColumn(out_col, F.col("_inside") + F.col("_blk_before"))
        .drop("_blk", "_inside", "_blk_before")
    )
