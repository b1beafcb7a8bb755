"""Column expressions that classify invoice lines.

These are the cleaning rules every job shares.  They are plain built-in
expressions, so they stay inside whole-stage codegen and Catalyst can push
the row-level ones below the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (blank, tab, newline, no-break space, ...).
_WHITESPACE = r"[\s\p{Z}]+"
_CANCELLED = r"^[\s\p{Z}]*[Cc]"


def squeeze_invoice(invoice_no: Column | str = "invoice_no") -> Column:
    """Invoice number with every white-space character removed, upper-cased."""
    return F.upper(F.regexp_replace(F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no,
                                    _WHITESPACE, ""))


def is_cancellation(invoice_no: Column | str = "invoice_no") -> Column:
    """True when the squeezed invoice number starts with C; false for null."""
    column = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return F.coalesce(column.rlike(_CANCELLED), F.lit(False))


def is_negative_quantity(quantity: str = "quantity") -> Column:
    return F.coalesce(F.col(quantity) < 0, F.lit(False))


def is_invalid_unit_price(unit_price: str = "unit_price") -> Column:
    return F.coalesce(F.col(unit_price) <= 0, F.lit(True))


def is_clean() -> Column:
    """Not a cancellation, positive quantity and price, and a known date."""
    return (
        ~is_cancellation()
        & F.coalesce(F.col("quantity") > 0, F.lit(False))
        & F.coalesce(F.col("unit_price") > 0, F.lit(False))
        & F.col("invoice_date").isNotNull()
    )


def is_eligible() -> Column:
    """Clean and carrying a customer and an invoice number (RFM input)."""
    return is_clean() & F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull()


def line_amount() -> Column:
    """quantity x unit_price, exact: decimal(38,4)."""
    return (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,4)")


def month_of(ts: str = "invoice_date") -> Column:
    return F.date_format(F.col(ts), "yyyy-MM")


EXCEPTION_CATEGORIES = [
    # Five exclusive exception categories, in the order they are tested.
    "Cancellation + negative quantity",
    "Cancellation without negative quantity",
    "Negative quantity without cancellation",
    "Invalid price only",
    "Other exception",
]


def exception_category(
    cancellation: Column, negative: Column, bad_price: Column
) -> Column:
    """First matching category of an exception line."""
    return (
        F.when(cancellation & negative, F.lit(EXCEPTION_CATEGORIES[0]))
        .when(cancellation, F.lit(EXCEPTION_CATEGORIES[1]))
        .when(negative, F.lit(EXCEPTION_CATEGORIES[2]))
        .when(bad_price, F.lit(EXCEPTION_CATEGORIES[3]))
        .otherwise(F.lit(EXCEPTION_CATEGORIES[4]))
    )


def wall_clock(value) -> Column:
    """A timestamp_ntz literal from a naive datetime (or null), independent of any time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_date(value) -> Column:
    """The date of a naive datetime as a date literal (null for None)."""
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(value.date().isoformat()).cast("date")
