"""Typed ingest of the untyped text export of invoice lines, and CSV reading.

Parsing is expressed with built-in regular expressions and ``try_*``
conversions, so it runs inside whole-stage codegen and a bad value becomes
null instead of failing the job (the row is always kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_files import read_csv
from .tables import INVOICE_COLUMNS, INVOICE_LINES

# Text that stands for a missing value in the export.
NULL_TOKENS = ["", "NA"]

_INT_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
_PRICE_TEXT = r"^[+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4})$"
_US_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _blank_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def parse_quantity(c: Column) -> Column:
    """Signed integer text, or a decimal with zero fraction such as 6.0; anything else is null."""
    t = _blank_trim(c)
    return F.when(t.rlike(_INT_TEXT), F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"))


def parse_price(c: Column) -> Column:
    """Plain signed decimal with at most four fraction digits; anything else is null."""
    t = _blank_trim(c)
    return F.when(t.rlike(_PRICE_TEXT), t.try_cast("decimal(18,4)"))


def parse_invoice_time(c: Column) -> Column:
    """M/D/YYYY H:MM or YYYY-MM-DD HH:MM:SS naming a real calendar time; else null.

    The parts are taken apart with regular expressions and assembled as a
    wall-clock timestamp, so the session time zone never shifts a value.
    """
    t = _blank_trim(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    def build(pattern: str, year: int, month: int, day: int, hour: int, minute: int, second: int | None) -> Column:
        sec = part(pattern, second) if second else F.lit(0)
        return F.when(
            sec < 60,
            F.try_make_timestamp_ntz(
                part(pattern, year), part(pattern, month), part(pattern, day),
                part(pattern, hour), part(pattern, minute), sec.cast("decimal(8,6)"),
            ),
        )

    return (
        F.when(t.rlike(_US_TIME), build(_US_TIME, 3, 1, 2, 4, 5, None))
        .when(t.rlike(_ISO_TIME), build(_ISO_TIME, 1, 2, 3, 4, 5, 6))
        .cast("timestamp_ntz")
    )


def parse_customer(c: Column) -> Column:
    """Missing tokens become null; a trailing .0 left by a float export is removed."""
    t = _blank_trim(c)
    return F.when(c.isNull() | t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, r"\.0$", "")
    )


def typed_invoice_lines(text: DataFrame) -> DataFrame:
    """One typed row per text row; ids stay text and unparseable values become null."""
    missing = [c for c in INVOICE_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"text export lacks required columns: {', '.join(sorted(missing))}")
    return text.select(*typed_columns())


def typed_columns() -> list[Column]:
    """The eight columns of a text row as typed values."""
    return [
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("description").cast("string").alias("description"),
        parse_quantity(F.col("quantity")).alias("quantity"),
        parse_invoice_time(F.col("invoice_date")).alias("invoice_date"),
        parse_price(F.col("unit_price")).alias("unit_price"),
        parse_customer(F.col("customer_id")).alias("customer_id"),
        F.col("country").cast("string").alias("country"),
    ]


def unreadable_columns() -> Column:
    """Names of a text row's converted columns that hold text other than NA but no value; null if none."""
    parsed = {"quantity": parse_quantity, "invoice_date": parse_invoice_time, "unit_price": parse_price}
    names = [
        F.when(~_blank_trim(F.col(c)).isin("", "NA") & parse(F.col(c)).isNull(), F.lit(c)) for c, parse in parsed.items()
    ]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def parse_failures(text: DataFrame) -> DataFrame:
    """Per converted column: non-empty values (after trimming) that failed to parse."""
    checks = {
        "quantity": parse_quantity(F.col("quantity")),
        "invoice_date": parse_invoice_time(F.col("invoice_date")),
        "unit_price": parse_price(F.col("unit_price")),
    }
    def present(c: str) -> Column:
        t = _blank_trim(F.col(c))
        return F.col(c).isNotNull() & (t != "")

    row = text.agg(*[F.count_if(present(c) & parsed.isNull()).alias(c) for c, parsed in checks.items()])
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("failed")) for c in checks])).alias("x")
    ).select("x.column", "x.failed")


def read_transactions_csv(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    """Headered CSV of invoice lines: every column read as text, doubled quotes unescaped.

    The text is then typed by ``typed_invoice_lines``.  Missing or empty
    input fails here rather than producing an empty result downstream.
    """
    raw = read_csv(spark, path)
    if null_tokens:
        for c in raw.columns:
            raw = raw.withColumn(c, F.when(F.col(c).isin(null_tokens), None).otherwise(F.col(c)))
    if raw.isEmpty():
        raise ValueError(f"no rows in {path}")
    return typed_invoice_lines(raw)


def check_typed(df: DataFrame) -> DataFrame:
    """The typed table with exactly the invoice-line schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_LINES.fields])


# DuckDB reference SQL over a view ``invoice_text``.
INGEST_INVOICE_TEXT_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS q,
         regexp_replace(unit_price, '^[ \t]+|[ \t]+$', '', 'g') AS p,
         regexp_replace(invoice_date, '^[ \t]+|[ \t]+$', '', 'g') AS d,
         regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS c
  FROM invoice_text)
SELECT invoice_no, stock_code, description,
  CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(q, '\.0+$', '') AS BIGINT) END
    AS quantity,
  CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(d, '%m/%d/%Y %H:%M')
       WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
  CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]{1,4})?|\.[0-9]{1,4})') THEN TRY_CAST(p AS DECIMAL(18,4)) END
    AS unit_price,
  CASE WHEN customer_id IS NULL OR c IN ('', 'NA') THEN NULL ELSE regexp_replace(customer_id, '\.0$', '') END AS customer_id,
  country
FROM t"""
