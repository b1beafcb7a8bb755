"""CSV files with a header line, read in parallel even where a value spans lines.

A reader that takes line breaks inside quotes usually gives a whole file to one task.  Here Spark
splits files into byte ranges.  A first pass counts the double quotes of each range; their running
sum tells whether a range begins inside quoted text, and with that each task finds the true
ends of records by itself.  A record that runs over the end of a range is put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, python_workers_can_import

BYTE_ORDER_MARK = "\ufeff"
LONGEST_RECORD = 64 * 1024 * 1024  # characters; an unclosed quote would otherwise swallow the rest of a file

_PIECES = "file long, split long, opened boolean, closed boolean, text string"
_MOVED = "CSV files were split differently on second reading; set spark.sql.files.minPartitionNum to fix the splits"


def write_csv(table: DataFrame, path: str) -> str:
    """Write CSV files that each start with a byte-order mark and a header line; returns ``path``.

    Values are written as Spark's text form of them, so numbers and times keep their full value.
    Null becomes empty text.
    """
    first, *others = table.columns
    text = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in table.columns]
    names = [BYTE_ORDER_MARK + first, *others]
    (
        table.select(*[value.alias(name) for value, name in zip(text, names)])
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as text columns named by their header line.

    Values keep their text exactly: commas, doubled quotes, backslashes, outer blanks and line breaks
    inside quotes.  An empty value that isn't quoted is null.  Records end in a line feed, with or
    without a carriage return; empty lines are no records.  Files may start with a byte-order mark.
    A file without any line, a header that differs between files or a record longer than
    ``LONGEST_RECORD`` characters stops the reading.
    """
    python_workers_can_import(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    splits = materialize(_splits(lines))
    columns = _header(splits, path)
    placed = lines.join(F.broadcast(splits.drop("header")), ["path", "start"], "left").select(
        "file", F.coalesce("split", F.raise_error(F.lit(_MOVED)).cast("long")).alias("split"),
        (F.col("start") == 0).alias("top"), "inside", "goes_on", "value",
    )
    records = _pieces(placed).filter("opened and closed").select("text")
    if not splits.filter("inside").isEmpty():
        torn = _pieces(placed.filter("inside or goes_on")).filter("not (opened and closed)")
        records = records.unionByName(_joined(torn))
    return _parsed(records, columns)


def _splits(lines: DataFrame) -> DataFrame:
    """One row per byte range: its number in file order, and whether it begins and ends inside quotes.

    A range holds megabytes of text, so this table is a tiny part of what is read.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    header = F.min_by(F.when(F.col("start") == 0, F.col("value")), "line")
    in_order = Window.partitionBy("path").orderBy("start")
    odd = F.sum("quotes").over(in_order) % 2 == 1
    return (
        lines.withColumn("line", F.monotonically_increasing_id())
        .groupBy("path", "start")
        .agg(F.sum(quotes).alias("quotes"), header.alias("header"))
        .select(
            "path", "start", "header",
            F.xxhash64("path").alias("file"),
            F.row_number().over(in_order).cast("long").alias("split"),
            (odd != (F.col("quotes") % 2 == 1)).alias("inside"),
            odd.alias("goes_on"),
        )
    )


def _header(splits: DataFrame, path: str) -> list[str]:
    clean = F.regexp_replace("header", f"^{BYTE_ORDER_MARK}|\r$", "")
    found = [row[0] for row in splits.filter("start = 0").select(clean).distinct().limit(2).collect()]
    if not found:
        raise ValueError(f"no header line in {path}")
    if len(found) > 1:
        raise ValueError(f"files in {path} differ in their header lines")
    if found[0].count('"') % 2:
        raise ValueError(f"the header in {path} runs over several lines")
    return next(csv.reader(found), [])


def _pieces(placed: DataFrame) -> DataFrame:
    return placed.drop("goes_on").mapInPandas(_records_of_splits, _PIECES)


def _records_of_splits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the lines of each record; the first and last piece of a split may be part of one only."""
    place, open_lines, began = None, [], True

    def left_over() -> pd.DataFrame:
        rows = [(*place, began, False, "\n".join(open_lines))] if open_lines else []
        return pd.DataFrame(rows, columns=["file", "split", "opened", "closed", "text"])

    for frame in frames:
        for here, lines in frame.groupby(["file", "split"], sort=False):
            if here != place:
                yield left_over()
                place, open_lines, began = here, [], not lines["inside"].iloc[0]
                if lines["top"].iloc[0]:
                    lines = lines.iloc[1:]  # the header
            if lines.empty:
                continue
            inside = bool(open_lines) or not began
            odd = lines["value"].str.count('"').to_numpy() % 2
            ends = (np.cumsum(odd) + inside) % 2 == 0
            texts = lines["value"].to_numpy()
            if not ends.all():
                record = np.concatenate([[0], np.cumsum(ends)[:-1]])
                texts = lines["value"].groupby(record).agg("\n".join).to_numpy()
            closed = int(ends.sum())
            opened = np.ones(closed, dtype=bool)
            if closed:
                texts[0] = "\n".join([*open_lines, texts[0]])
                opened[0], began, open_lines = began, True, []
                yield pd.DataFrame(
                    {"file": here[0], "split": here[1], "opened": opened, "closed": True, "text": texts[:closed]}
                )
            open_lines += list(texts[closed:])
            if sum(map(len, open_lines)) > LONGEST_RECORD:
                raise ValueError(f"a CSV record has over {LONGEST_RECORD} characters; is a quote left open?")
    yield left_over()


def _joined(torn: DataFrame) -> DataFrame:
    """Records put together from their pieces, of which a split holds two at most."""
    in_order = Window.partitionBy("file").orderBy("split", "opened")
    return (
        torn.withColumn("record", F.sum(F.col("opened").cast("int")).over(in_order))
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("split", "opened", "text"))).alias("pieces"))
        .select(F.array_join("pieces.text", "\n").alias("text"))
    )


def _parsed(records: DataFrame, columns: list[str]) -> DataFrame:
    fields = ", ".join(f"c{i} string" for i in range(len(columns)))
    rules = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    text = F.regexp_replace("text", "\r$", "")
    # an empty value in front keeps the parser from taking a byte-order mark off the first one
    row = F.from_csv(F.concat(F.lit(","), text), F.lit(f"nothing string, {fields}"), rules).alias("row")
    return records.filter(text != "").select(row).select(*[_field(i).alias(name) for i, name in enumerate(columns)])


def _field(i: int) -> Column:
    return F.col(f"row.c{i}")
