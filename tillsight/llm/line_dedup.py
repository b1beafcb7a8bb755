"""Remove lines that many documents share, such as licence notes and navigation.

Two Bloom filters find lines that may occur more than once: a line's hash goes into the
first filter when it is seen, and into the second when the first holds it already.  Only
digests of lines in the second filter are shuffled, to count their documents exactly and
to choose the one that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsight.llm.shared import prepare_workers, saved

#: What a line loses at both ends before it is compared.
BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SLICE_BITS = 20  # filters travel in slices of 2**20 bits


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, max_filter_bits: int = 28) -> DataFrame:
    """Drop lines of ``min_chars`` characters found in ``min_docs`` documents, but for one document.

    Lines are compared without blanks at their ends and without regard to the case of A to Z.
    The document with the largest ``doc_id`` keeps every copy of the line that it holds.
    A filter has 16 bits a line, but at most 2 ** ``max_filter_bits`` (32 MB): beyond 16 million
    lines it lets more single lines through to the exact count, which changes no result.

    Returns ``docs`` with the other lines as ``text`` and a column ``line_counts`` (``total``,
    ``dropped``), which replaces one of that name.  A null text is one empty line and stays
    null.  Rows equal in ``doc_id`` and ``text`` are one document.  A null id is smaller than
    any other; documents that share the largest id all keep the line.
    """
    prepare_workers(docs)
    lines = saved(_long_lines(docs, min_chars), "lines")
    in_docs = saved(
        _maybe_repeated(lines, max_filter_bits)
        .groupBy("digest", "doc_id", "text_hash")
        .agg(F.collect_list("line").alias("lines")),
        "repeated-lines",
    )
    return _without_lines(docs, _surplus(in_docs, min_docs))


def _text_hash():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Place and digest of every line that is long enough."""
    lines = docs.select(
        "doc_id", _text_hash().alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line", "raw")
    )
    key = F.btrim("raw", F.lit(BLANKS))
    digest = F.unhex(F.left(F.sha2(F.translate(key, CAPITALS, SMALL), 256), F.lit(32)))
    return lines.filter(F.length(key) >= min_chars).select("doc_id", "text_hash", "line", digest.alias("digest"))


# ------------------------------------------------------------------ Bloom filters
def _places(digests: pa.Array, bits: int) -> np.ndarray:
    """The two bits of a filter that stand for each 16-byte digest."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return halves & np.uint64(2**bits - 1)


def _mask(places: np.ndarray) -> np.ndarray:
    return np.left_shift(1, places & np.uint64(7), dtype=np.uint64).astype(np.uint8)


def _holds(bloom: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bloom[places >> np.uint64(3)] & _mask(places)) != 0).all(axis=1)


def _add(bloom: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bloom, (places >> np.uint64(3)).ravel(), _mask(places).ravel())


def _fill(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Both filters over one task's lines, as slices that hold anything."""
    once, twice = np.zeros(2**bits // 8, np.uint8), np.zeros(2**bits // 8, np.uint8)
    for batch in batches:
        places = _places(batch.column("digest"), bits)
        again = np.ones(len(places), bool)
        again[np.unique(places, axis=0, return_index=True)[1]] = False
        _add(twice, places[again | _holds(once, places)])
        _add(once, places)
    size = min(len(once), 2**SLICE_BITS // 8)
    for number in range(len(once) // size):
        part = slice(number * size, (number + 1) * size)
        if once[part].any():
            yield _slice_row(number, once[part], twice[part])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the slices of all tasks; a bit set in two first filters goes into the second."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
            if row["slice"] in merged:
                other_once, other_twice = merged[row["slice"]]
                once, twice = once | other_once, twice | other_twice | (once & other_once)
            merged[row["slice"]] = once, twice
    for number, (once, twice) in merged.items():
        yield _slice_row(number, once, twice)


def _slice_row(number: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    row = {"slice": number, "once": once.tobytes(), "twice": twice.tobytes()}
    return pa.RecordBatch.from_pylist([row], pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())]))


def _maybe_repeated(lines: DataFrame, max_bits: int) -> DataFrame:
    """The lines whose digest the second filter holds: every repeated one and a few others."""
    bits = min(max_bits, max(SLICE_BITS, (16 * lines.count()).bit_length()))
    slices = max(1, 2**bits // 2**SLICE_BITS)
    layout = "slice int, once binary, twice binary"
    filled = lines.select("digest").mapInArrow(lambda batches: _fill(batches, bits), layout)
    merged = filled.repartition(slices, "slice").mapInArrow(_merge, layout)
    repeated = np.zeros((slices, 2**bits // 8 // slices), np.uint8)
    for row in merged.select("slice", "twice").toLocalIterator():
        repeated[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    second = lines.sparkSession.sparkContext.broadcast(repeated.ravel())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_holds(second.value, _places(batch.column("digest"), bits))))

    return lines.mapInArrow(held, lines.schema)


# ------------------------------------------------------------------ exact confirmation
def _surplus(in_docs: DataFrame, min_docs: int) -> DataFrame:
    """Per document the numbers of the lines that it loses.

    One line can be in most documents, so both sides of the join are spread over 16 parts; the
    shared lines are few next to the places where they stand.
    """
    shared = (
        in_docs.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(15))))
    )
    return (
        in_docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(16)).cast("int"))
        .join(shared, ["digest", "part"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_list("lines")).alias("surplus"))
    )


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, surplus: pd.Series) -> pd.Series:
    def kept(whole, numbers):
        if whole is None:
            return None
        gone = set(numbers)
        return "\n".join(line for number, line in enumerate(whole.split("\n")) if number not in gone)

    return pd.Series([kept(*pair) for pair in zip(text, surplus)], dtype=object)


def _without_lines(docs: DataFrame, surplus: DataFrame) -> DataFrame:
    changed = F.col("surplus").isNotNull()
    joined = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), _text_hash().alias("own_hash")).join(
        surplus, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash")), "left"
    )
    text = F.when(changed, _kept_lines(F.when(changed, F.col("doc.text")), "surplus")).otherwise(F.col("doc.text"))
    counts = F.struct(
        F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)).cast("long").alias("total"),
        F.when(changed, F.size(F.array_distinct("surplus"))).otherwise(0).cast("long").alias("dropped"),
    )
    columns = [(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns if name != "line_counts"]
    return joined.select(*columns, counts.alias("line_counts"))
