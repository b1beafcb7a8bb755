"""Deal documents into shards that each match the mixture of sources.

Rows of a source are put in a seeded random order; a row's place in it as a fraction
of the source is its position in the whole, at a random point of the row's own interval,
so that many sources with few rows spread as well.  Sorted by that fraction the sources
interleave in proportion, and cutting the order into equal runs gives the shards.
Places are found bucket by bucket, so no source and no shard is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import saved, square_root_buckets

#: Buckets split this range of non-negative hashes evenly.
_RANGE = 1 << 40


def _numbered(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 within ``group`` by (bucket, order), one bucket per window."""
    rows = rows.withColumn("bucket", bucket)
    upto = Window.partitionBy(*group).orderBy("bucket") if group else Window.orderBy("bucket")
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("n"))
    keys = [F.col(g).alias(f"_{g}") for g in group]
    before = counts.select(*keys, F.col("bucket").alias("_bucket"), (F.sum("n").over(upto) - F.col("n")).alias("shift"))
    same = F.col("bucket") == F.col("_bucket")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*group, "bucket").orderBy(*order)
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1)
    return (
        numbered.join(before, same)
        .withColumn(name, F.col("place") + F.col("shift"))
        .drop("bucket", "_bucket", "shift", "place", *[f"_{g}" for g in group])
    )


def interleaved_shards(docs: DataFrame, shards: int = 40, seed: int = 11) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards hold equally many rows, at most one more or less; slots count from 0 without
    gaps.  ``size`` is the text's UTF-8 bytes (null: none) plus 16.  A null source is a
    source of its own.  Rows repeated in id and text are each dealt; which of them gets
    which slot is open.
    """
    order = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_RANGE))
    rows = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            (F.octet_length(F.coalesce("text", F.lit(""))) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            order.alias("random"),
        ),
        "shard-rows",
    )
    total = rows.count()
    buckets = square_root_buckets(total)
    by_hash = F.expr(f"random * {buckets} div {_RANGE}")
    ranked = _numbered(rows, ["source"], by_hash, ["random", "doc_id", "text_crc32"], "rank")
    sizes = rows.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("rows_of_source"))
    within = F.pmod(F.xxhash64(F.lit(seed), "random", "doc_id"), F.lit(_RANGE)) / _RANGE
    placed = ranked.join(sizes, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "fraction", (F.col("rank") + within) / F.col("rows_of_source")
    )
    by_fraction = F.floor(F.col("fraction") * buckets)
    order = ["fraction", "random", "source", "doc_id", "text_crc32"]
    ordered = _numbered(placed, [], by_fraction, order, "position")
    shard = F.expr(f"cast(position * {shards} div {max(1, total)} as int)")
    first = F.expr(f"(shard * {max(1, total)}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("position") - first).alias("slot")
    )
