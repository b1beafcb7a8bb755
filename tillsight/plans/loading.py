"""Monthly load of a text export into the stored invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import wall_clock
from ..session import checkpoint_table
from ..sources.tables import INVOICE_COLUMNS
from ..sources.text_export import typed_columns, unreadable_columns
from ..sources.versioned import VersionedTable


def load_invoice_export(stored: VersionedTable, text: DataFrame, quarantine_path: str) -> DataFrame:
    """Append what is new in ``text`` to the stored lines; one row per text row with its ``outcome``.

    * ``quarantined``: a quantity, date or price can't be read (``bad_columns``).  These rows go to
      ``quarantine_path`` with their original text.
    * ``stored``: the line is there already.
    * ``appended``: the line is new.
    * ``repeated``: a further copy of a new line.

    Loading an export again appends nothing.
    """
    rows = checkpoint_table(
        text.select(*typed_columns(), unreadable_columns().alias("bad_columns"), F.struct(*INVOICE_COLUMNS).alias("original"))
    )
    unreadable = rows.filter("bad_columns is not null")
    unreadable.select("original.*", "bad_columns").write.parquet(quarantine_path)
    readable = rows.filter("bad_columns is null").select(*INVOICE_COLUMNS)
    known = _possibly_equal(stored.read(), readable).select(*INVOICE_COLUMNS)
    lines = checkpoint_table(
        readable.withColumns({"copies": F.lit(1), "is_stored": F.lit(False)})
        .unionByName(known.withColumns({"copies": F.lit(0), "is_stored": F.lit(True)}))
        .repartition(*INVOICE_COLUMNS)  # few lines are equal: grouping them before would only take memory
        .groupBy(*INVOICE_COLUMNS)
        .agg(F.sum("copies").alias("copies"), F.bool_or("is_stored").alias("is_stored"))
        .filter("copies > 0")
    )
    stored.append(lines.filter("not is_stored").select(*INVOICE_COLUMNS), "load")
    outcome = F.when(F.col("is_stored"), "stored").when(F.col("copy") == 1, "appended").otherwise("repeated")
    loaded = lines.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        *INVOICE_COLUMNS, F.lit(None).cast("string").alias("bad_columns"), outcome.alias("outcome")
    )
    return loaded.unionByName(unreadable.select(*INVOICE_COLUMNS, "bad_columns", F.lit("quarantined").alias("outcome")))


def _possibly_equal(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored lines in the time span of ``lines`` or without a date: equal lines have equal dates.

    The scan skips files outside the span, so a load doesn't grow with the years in store.
    """
    span = lines.agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")).first()
    undated = F.col("invoice_date").isNull()
    if span["first"] is None:
        return stored.filter(undated)
    return stored.filter(undated | F.col("invoice_date").between(wall_clock(span["first"]), wall_clock(span["last"])))
