"""Near-duplicate groups of documents by SimHash fingerprints.

A 64-bit fingerprint sums up a text's word shingles.  Fingerprints within a few bits
of each other are linked by exact comparison in tiles: numpy exclusive-or and bit
counts, skipping tile pairs whose population counts differ beyond the radius.

Comparing every tile with every other grows with the square of the corpus.  Two
fingerprints within ``radius`` bits agree in full on some choice of
``blocks - radius`` of ``blocks`` blocks of bits, so tiles are only cut among
fingerprints that agree on such a choice; no link is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import component_ids
from tillsight.llm.shared import prepare_workers, saved

#: Fingerprints in a tile.
TILE = 512


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if set in over half of the shingle hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # lowers A-Z only, cuts at ASCII white space
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each text; a text without words has 0."""
    prepare_workers(docs)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(mapped, "doc_id long, fingerprint long")


def tile_links(values: np.ndarray, tiles: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits in one block of one or two tiles.

    Two tiles are compared with each other only; a single one with itself.  Each
    linked fingerprint comes with the first one of its connected part, so the
    result is no longer than the block.
    """
    left, right = (tiles == tiles.min()), (tiles == tiles.max())
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    counts = np.bitwise_count(values).astype(np.int64)
    none = np.empty(0, np.int64)
    if max(counts[a].min(), counts[b].min()) - min(counts[a].max(), counts[b].max()) > radius:
        return none, none
    near = np.bitwise_count(values[a][:, None] ^ values[b][None, :]) <= radius
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    first = np.arange(len(values))
    while True:
        before = first.copy()
        low = np.minimum(first[i], first[j])
        np.minimum.at(first, i, low)
        np.minimum.at(first, j, low)
        first = first[first]
        if (first == before).all():
            break
    linked = np.flatnonzero(first != np.arange(len(values)))
    return linked, first[linked]


def _keys(blocks: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    whole = [sum(chosen) for chosen in combinations(masks, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def near_links(distinct: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct ``fingerprint`` values as their closeness does.

    Fingerprints that agree on a choice of blocks are laid out by population count and
    cut into tiles; a row meets only the tiles with counts within the radius.
    """
    prepare_workers(distinct)
    keyed = distinct.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _keys(blocks, radius)])).alias(
            "mask", "key"
        ),
    )
    group = Window.partitionBy("mask", "key")
    upto = group.orderBy("ones")
    layout = (
        keyed.groupBy("mask", "key", "ones")
        .agg(F.count("*").alias("n"))
        .withColumn("size", F.sum("n").over(group))
        .filter("size > 1")
        .withColumn("before", F.sum("n").over(upto) - F.col("n"))
        .withColumn("low", F.min("before").over(upto.rangeBetween(-radius, 0)))
        .withColumn("high", F.max(F.col("before") + F.col("n")).over(upto.rangeBetween(0, radius)))
    )
    place = F.col("before") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    tiled = (
        keyed.join(layout, ["mask", "key", "ones"])
        .withColumn("tile", F.floor(place / TILE).cast("int"))
        .withColumn(
            "other",
            F.explode(F.expr(f"sequence(cast(low div {TILE} as int), cast((high - 1) div {TILE} as int))")),
        )
        .select("mask", "key", F.least("tile", "other").alias("t"), F.greatest("tile", "other").alias("u"), "tile",
                "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, tile, values in _whole_blocks(batches):
            a, b = [], []
            starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]).any(1)])
            for s, e in zip(starts, [*starts[1:], len(block)]):
                if e - s > 1:
                    i, j = tile_links(values[s:e], tile[s:e], radius)
                    a.append(values[s:e][i])
                    b.append(values[s:e][j])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"]
                )

    return (
        tiled.repartition("mask", "key", "t", "u")
        .sortWithinPartitions("mask", "key", "t", "u")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Block ids, tiles and fingerprints of sorted rows, never cutting a block in two."""
    held = None
    for batch in batches:
        c = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        now = (np.stack([c[0].astype(np.int64), c[1], c[2], c[3]], 1), c[4], c[5].astype(np.int64).view(np.uint64))
        if held:
            now = tuple(np.concatenate(x) for x in zip(held, now))
        last = np.flatnonzero((now[0] != now[0][-1]).any(1)) if len(now[0]) else []
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield tuple(x[:cut] for x in now)
        held = tuple(x[cut:] for x in now)
    if held and len(held[0]):
        yield held


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in
    at most ``radius`` bits.  Texts without words (null, empty, blank) share fingerprint
    zero and are linked like any other; a null doc_id gets the group of its
    fingerprint.  Repeated rows stay; further columns are ignored.
    """
    marked = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    reached = component_ids(near_links(distinct, radius))
    named = (
        distinct.join(reached, distinct["fingerprint"] == reached["node"], "left")
        .select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
