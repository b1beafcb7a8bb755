"""Cleaning of raw invoice lines: de-duplication and the clean / exception split.

Every downstream question is asked of *distinct* invoice lines (rows equal
in all eight raw columns count once).  De-duplication is the one
unavoidable full-data shuffle.  ``distinct_lines`` spreads lines by all
eight columns.  Where figures per invoice or customer follow, lines are
laid out by ``(customer_id, invoice_no)`` instead, so the same shuffle
serves both steps.  The pair spreads even a wholesaler holding a third of
all rows, because its rows are still split across its many invoices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import (
    is_cancellation,
    is_clean,
    is_eligible,
    is_invalid_unit_price,
    is_negative_quantity,
    line_amount,
)
from ..sources.tables import INVOICE_COLUMNS

INVOICE_LAYOUT = ["customer_id", "invoice_no", "_part"]
KNOWN_DISTINCT = "_distinct"  # a table with this column holds no line twice
COPIES = "_copies"  # how often a line of such a table was in the raw lines
LINES_PER_TASK = 500_000  # lines that a task groups: a few hundred MB
FLAG_COLUMNS = ["is_cancellation", "is_negative_quantity", "is_invalid_unit_price"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight raw columns (null equals null).

    Lines are spread over all eight columns, so those without customer and
    invoice don't meet in one task.
    """
    if KNOWN_DISTINCT in lines.columns:
        return lines.select(*INVOICE_COLUMNS)
    return spread_lines(lines).dropDuplicates(INVOICE_COLUMNS)


def known_distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines marked as such: no operator shuffles them again to look for copies.

    Worth storing where many questions are asked of the same lines.
    """
    return distinct_lines(lines).withColumn(KNOWN_DISTINCT, F.lit(True))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines with equal ones side by side, ready to be grouped by all eight columns.

    Few lines repeat, so grouping them where they are read would only fill the memory of the
    reading task: a file of 128 MB holds many millions of lines.
    """
    return laid_out(lines.select(*INVOICE_COLUMNS), *INVOICE_COLUMNS)


def laid_out(lines: DataFrame, *keys: str, read_from: DataFrame | None = None) -> DataFrame:
    """Lines with equal keys in one task, in so many tasks that none gets too many lines.

    Where every core gets few lines, adaptive execution merges small partitions to about one per
    core.  It goes by compressed size, under which a task can hold millions of lines, so larger
    tables get a fixed number of tasks.  Where ``lines`` are filtered, ``read_from`` is the table
    before that, whose rows are counted without reading values.
    """
    tasks = math.ceil((lines if read_from is None else read_from).count() / LINES_PER_TASK)
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*keys)
    return lines.repartition(tasks, *keys)


def counted_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their number of copies, marked like ``known_distinct_lines``."""
    counted = spread_lines(lines).groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias(COPIES))
    return counted.withColumn(KNOWN_DISTINCT, F.lit(True))


def distinct_eligible_lines(lines: DataFrame) -> DataFrame:
    """Distinct eligible lines, laid out by customer and invoice for later aggregates."""
    if KNOWN_DISTINCT in lines.columns:
        return lines.select(*INVOICE_COLUMNS).filter(is_eligible())
    eligible = lines.select(*INVOICE_COLUMNS).filter(is_eligible())
    return laid_out(eligible, "customer_id", "invoice_no", read_from=lines).dropDuplicates(INVOICE_COLUMNS)


def dedupe_invoice_lines(lines: DataFrame) -> DataFrame:
    """Drop invoice lines repeating another line in all eight columns, keeping one copy."""
    return distinct_lines(lines)


def with_flags(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "is_cancellation": is_cancellation(),
            "is_negative_quantity": is_negative_quantity(),
            "is_invalid_unit_price": is_invalid_unit_price(),
            "is_clean": is_clean(),
        }
    )


def flag_invoice_exceptions(lines: DataFrame) -> DataFrame:
    """Each distinct line with its cancellation, quantity, price and clean flags."""
    return with_flags(distinct_lines(lines))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Distinct clean lines plus ``amount``; customer and invoice may be null."""
    return distinct_lines(lines).filter(is_clean()).withColumn("amount", line_amount())


def clean_lines_by_invoice(lines: DataFrame) -> DataFrame:
    """Clean lines laid out by ``INVOICE_LAYOUT``, for figures that start per customer and invoice.

    An aggregate whose keys include the layout's columns needs no further shuffle of the lines.
    ``_part`` spreads the lines that carry neither customer nor invoice; it is 0 for all others.
    """
    nameless = F.col("customer_id").isNull() & F.col("invoice_no").isNull()
    part = F.when(nameless, F.pmod(F.xxhash64(*INVOICE_COLUMNS), F.lit(4096))).otherwise(0)
    clean = lines.select(*INVOICE_COLUMNS).filter(is_clean()).withColumn("_part", part)
    if KNOWN_DISTINCT not in lines.columns:
        clean = laid_out(clean, *INVOICE_LAYOUT, read_from=lines).dropDuplicates([*INVOICE_COLUMNS, "_part"])
    return clean.withColumn("amount", line_amount())


def exception_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-clean lines with the three exception flags."""
    return (
        distinct_lines(lines)
        .filter(~is_clean())
        .select(
            "invoice_no",
            "stock_code",
            "invoice_date",
            "quantity",
            "unit_price",
            "country",
            is_cancellation().alias("is_cancellation"),
            is_negative_quantity().alias("is_negative_quantity"),
            is_invalid_unit_price().alias("is_invalid_unit_price"),
        )
    )


def rfm_eligible_lines(lines: DataFrame) -> DataFrame:
    """Clean distinct lines with a customer and an invoice number, plus ``amount``."""
    return distinct_eligible_lines(lines).withColumn("amount", line_amount())


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """One-row reconciliation of raw, distinct, clean, exception and eligible lines.

    The de-duplicating aggregate keeps the number of copies of each distinct
    line, so raw and distinct counts and every flag count come out of one
    pass over the data and one small global aggregate.
    """
    grouped = with_flags(lines if COPIES in lines.columns else counted_lines(lines))
    eligible = F.col("is_clean") & F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull()
    return grouped.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("is_clean").alias("clean_rows"),
        F.count_if(~F.col("is_clean")).alias("exception_rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.count_if("is_cancellation").alias("cancellations"),
        F.count_if("is_negative_quantity").alias("negative_quantity"),
        F.count_if("is_invalid_unit_price").alias("invalid_price"),
        F.count_distinct(F.when(eligible, F.col("customer_id"))).alias("eligible_customers"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines occurring more than once, with their number of copies."""
    return (
        spread_lines(lines)
        .groupBy(*INVOICE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


# DuckDB reference SQL over a view ``invoice_lines``.  ``LINE_CTES`` states
# the cleaning rules once; each query's SQL starts with ``WITH`` + LINE_CTES.
LINE_CTES = r"""
distinct_lines AS (SELECT DISTINCT * FROM invoice_lines),
flagged_lines AS (
  SELECT *,
    coalesce(starts_with(upper(regexp_replace(invoice_no, '[\s\p{Z}]', '', 'g')), 'C'), false)
      AS is_cancellation,
    coalesce(quantity < 0, false) AS is_negative_quantity,
    coalesce(unit_price <= 0, true) AS is_invalid_unit_price
  FROM distinct_lines),
classified_lines AS (
  SELECT *,
    (NOT is_cancellation AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false)
     AND invoice_date IS NOT NULL) AS is_clean
  FROM flagged_lines),
clean AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country, CAST(quantity * unit_price AS DECIMAL(38,4)) AS amount
  FROM classified_lines WHERE is_clean),
eligible AS (SELECT * FROM clean WHERE customer_id IS NOT NULL AND invoice_no IS NOT NULL)
"""

DEDUPE_INVOICE_LINES_SQL = "WITH" + LINE_CTES + "SELECT * FROM distinct_lines"

FLAG_INVOICE_EXCEPTIONS_SQL = "WITH" + LINE_CTES + "SELECT * FROM classified_lines"

CLEAN_LINES_SQL = "WITH" + LINE_CTES + "SELECT * FROM clean"

EXCEPTION_LINES_SQL = "WITH" + LINE_CTES + """
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, country,
       is_cancellation, is_negative_quantity, is_invalid_unit_price
FROM classified_lines WHERE NOT is_clean"""

RFM_ELIGIBLE_LINES_SQL = "WITH" + LINE_CTES + "SELECT * FROM eligible"

CLEANING_COUNTS_SQL = "WITH" + LINE_CTES + """
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       count(*) AS distinct_rows,
       count(*) FILTER (WHERE is_clean) AS clean_rows,
       count(*) FILTER (WHERE NOT is_clean) AS exception_rows,
       count(*) FILTER (WHERE is_clean AND customer_id IS NOT NULL AND invoice_no IS NOT NULL)
         AS eligible_rows,
       count(*) FILTER (WHERE is_cancellation) AS cancellations,
       count(*) FILTER (WHERE is_negative_quantity) AS negative_quantity,
       count(*) FILTER (WHERE is_invalid_unit_price) AS invalid_price,
       count(DISTINCT customer_id) FILTER (WHERE is_clean AND invoice_no IS NOT NULL)
         AS eligible_customers
FROM classified_lines"""

DUPLICATE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1"""
