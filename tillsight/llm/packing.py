"""Pack tokenised documents into fixed-length training sequences.

Every task keeps a fixed number of open windows.  A piece goes into the window it
fills best; when it fits none, the fullest window is emitted and a new one opened.
A document longer than a window is cut into full windows and a rest.  What a task
has open at its end is laid end to end and cut at window borders, and the one part
window left per task is merged with those of other tasks in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import prepare_workers, saved
from tillsight.llm.tokens import shared_encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, task int"
)
#: Tasks whose part windows are merged together.
MERGED_TASKS = 1024


class WindowPacker:
    """Bounded-space best-fit packing of one task's documents."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.limit, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, list]] = []  # free tokens, pieces

    def _emit(self, pieces: list) -> list:
        out, at = [], 0
        for doc, start, total, ids in pieces:
            out.append((doc, start, len(ids) // 4, total, self.next_id, at, ids))
            at += len(ids) // 4
        self.next_id += 1
        return out

    def add(self, doc, ids: bytes) -> list:
        """Place a document; returns the pieces of the windows this completes."""
        done, total, cut = [], len(ids) // 4, 4 * self.window
        full = len(ids) // cut * cut
        for at in range(0, full, cut):
            done += self._emit([(doc, at // 4, total, ids[at : at + cut])])
        size = (len(ids) - full) // 4
        if not size:
            return done
        fits = [i for i, (free, _) in enumerate(self.open) if free >= size]
        if fits:
            free, pieces = self.open.pop(min(fits, key=lambda i: self.open[i][0]))
        else:
            if len(self.open) == self.limit:
                fullest = min(range(self.limit), key=lambda i: self.open[i][0])
                done += self._emit(self.open.pop(fullest)[1])
            free, pieces = self.window, []
        pieces.append((doc, full // 4, total, ids[full:]))
        if free == size:
            return done + self._emit(pieces)
        self.open.append((free - size, pieces))
        return done

    def rest(self) -> tuple[list, list]:
        """Lay the open windows end to end: full windows, then the pieces of a part window."""
        done, pieces, free = [], [], self.window
        for _, held in self.open:
            for doc, start, total, ids in held:
                while ids:
                    part, ids = ids[: 4 * free], ids[4 * free :]
                    pieces.append((doc, start, total, part))
                    start += len(part) // 4
                    free -= len(part) // 4
                    if not free:
                        done += self._emit(pieces)
                        pieces, free = [], self.window
        return done, self._emit(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 4096,
    open_windows: int = 64,
    end_id: int = 2,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit numbers.
    A null or empty text is the end token alone.  Null and repeated doc_ids are kept
    as they are, further columns are ignored, an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    prepare_workers(docs)
    end = end_id.to_bytes(4, "little")
    names = [part.split()[0] for part in PIECES.split(", ")]
    types = [pa.binary() if n == "ids" else pa.int32() if n == "task" else pa.int64() for n in names]

    def table(rows: list, task: int | None) -> pa.RecordBatch:
        columns = [*zip(*rows), [task] * len(rows)] if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        task = TaskContext.get().partitionId()
        packer, ready = WindowPacker(window, open_windows, task << 32), []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ready += packer.add(doc, encoder.encode(text.as_py() or "") + end)
                if len(ready) >= 2000:
                    yield table(ready, None)
                    ready = []
        done, part = packer.rest()
        yield table(ready + done, None)
        yield table(part, task)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(rows.mapInArrow(pack, PIECES), "packed")
    return pieces.filter("task is null").drop("task").unionByName(_merged(pieces, window))


def _merged(pieces: DataFrame, window: int) -> DataFrame:
    """Join the part windows of up to ``MERGED_TASKS`` tasks end to end, cut at window borders."""
    parts = pieces.filter("task is not null").withColumn("band", F.expr(f"task div {MERGED_TASKS}"))
    before = Window.partitionBy("band").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        parts.groupBy("band", "task")
        .agg(F.sum("length").alias("tokens"))
        .select("task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shift"))
    )
    first = F.expr(f"(shift + offset) div {window}")
    last = F.expr(f"(shift + offset + length - 1) div {window}")
    cut = (
        parts.join(shifts, "task")
        .withColumn("at", F.col("shift") + F.col("offset"))
        .withColumn("cell", F.explode(F.sequence(first, last)))
        .withColumn("from", F.greatest("at", F.col("cell") * window))
        .withColumn("to", F.least(F.col("at") + F.col("length"), (F.col("cell") + 1) * window))
        .withColumn("skip", F.col("from") - F.col("at"))
    )
    return cut.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        (F.col("to") - F.col("from")).alias("length"),
        "doc_tokens",
        F.expr("shiftleft(1L, 62) + shiftleft(cast(band as bigint), 32) + cell").alias("sequence_id"),
        (F.col("from") - F.col("cell") * window).alias("offset"),
        F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * (to - from) as int))").alias("ids"),
    )
