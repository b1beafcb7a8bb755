"""Aggregate expressions with the statistical conventions the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skewness(value: Column | str) -> Column:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n (n - 1)) / (n - 2).

    Spark's ``skewness`` is the uncorrected g1.  The result is null for
    fewer than three values and 0 for a constant column.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.count(v).cast("double")
    g1 = F.skewness(v)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.max(v) == F.min(v), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def is_finite(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def round_significant(value: Column | str, digits: int = 9) -> Column:
    """Round to ``digits`` significant digits, so summation noise does not split ties."""
    v = F.col(value) if isinstance(value, str) else value
    mag = F.floor(F.log10(F.abs(v)))
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - mag)
    return F.when(v.isNull() | (v == 0) | F.isnan(v), v).otherwise(F.round(v * scale) / scale)
