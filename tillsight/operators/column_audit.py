"""A first look at a raw table: what each column holds and how clean it is."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _without_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", "")


def audit_columns(table: DataFrame) -> DataFrame:
    """One row per column: missing and blank values, distinct values, spellings, skew and range.

    Spellings count values that still differ without white space and with A to Z in lower case;
    they and ``blanks`` concern text columns only.  ``top_rows`` are the rows with the most frequent value.

    Rows are counted per column and value before any shuffle, and values per spelling before the
    final sums, so neither a frequent value nor a column of unique values meets in one task.
    """
    fields = [(field.name, isinstance(field.dataType, StringType)) for field in table.schema.fields]

    def cell(name: str, text: bool) -> Column:
        value = F.col(f"`{name}`")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(value.rlike(r"^\p{IsWhite_Space}*\z")) if text else F.lit(0).cast("long")).alias("blanks"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )

    ranges = table.agg(F.array(*[cell(*field) for field in fields]).alias("cells")).select(F.inline("cells"))
    values = table.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.lit(text).alias("is_text"),
                             F.col(f"`{name}`").cast("string").alias("value"))
                    for name, text in fields
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    spelling = F.translate(_without_blanks(F.col("value")), string.ascii_uppercase, string.ascii_lowercase)
    counted = (
        values.filter("value is not null")
        .groupBy("column_name", "is_text", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("column_name", "is_text", F.when(F.col("is_text"), spelling).otherwise(F.col("value")).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("values"), F.max("rows").alias("rows"))
        .groupBy("column_name")
        .agg(F.sum("values").alias("distinct_values"), F.count(F.lit(1)).alias("spellings"), F.max("rows").alias("top_rows"))
    )
    none = F.lit(0).cast("long")
    text_columns = [name for name, text in fields if text]
    return ranges.join(counted, "column_name", "left").select(
        "column_name",
        "nulls",
        "blanks",
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.when(F.col("column_name").isin(text_columns), F.coalesce("spellings", none)).alias("spellings"),
        F.coalesce("top_rows", none).alias("top_rows"),
        "min_value",
        "max_value",
    )


_TEXT_COLUMNS = ["invoice_no", "stock_code", "description", "customer_id", "country"]
_OTHER_COLUMNS = ["quantity", "invoice_date", "unit_price"]
_BARE = (
    r"regexp_replace({c}, '[\x{{09}}-\x{{0D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}"
    r"\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g')"
)


def _audit_sql(column: str, text: bool) -> str:
    bare = _BARE.format(c=column)
    spelled = f"translate({bare}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"""
SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS nulls,
       {f"count(*) FILTER ({bare} = '')" if text else "0"} AS blanks,
       count(DISTINCT {column}) AS distinct_values,
       {f"count(DISTINCT {spelled})" if text else "NULL"} AS spellings,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM invoice_lines GROUP BY {column})), 0) AS top_rows,
       CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value
FROM invoice_lines"""


AUDIT_INVOICE_COLUMNS_SQL = "\nUNION ALL".join(
    [_audit_sql(c, True) for c in _TEXT_COLUMNS] + [_audit_sql(c, False) for c in _OTHER_COLUMNS]
)
