"""Refreshing the stored customer snapshot in place, once or month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.predicates import month_of
from ..operators.rfm import VALUE_TYPE, customer_aggregates, eligible_lines
from ..session import checkpoint_table
from ..sources.versioned import VersionedTable

FEATURES = ["last_purchase_date", "frequency", "monetary"]
SNAPSHOT = ["customer_id", *FEATURES, "snapshot_date"]
CHANGES = ["inserted", "changed", "unchanged"]


def upsert_by_key(base: DataFrame, updates: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """All rows of ``updates``, and the rows of ``base`` whose key has no update.

    ``_change`` tells whether the key is new (``inserted``), any of the ``compared`` columns got
    another value (``changed``), or neither (``unchanged``).
    """
    both = base.select(key, F.struct(*base.columns).alias("old")).join(
        updates.select(key, F.struct(*base.columns).alias("new")), key, "full"
    )
    same = F.struct(*[F.col("old")[c] for c in compared]).eqNullSafe(F.struct(*[F.col("new")[c] for c in compared]))
    change = (
        F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull() | same, "unchanged").otherwise("changed")
    )
    return both.select(F.coalesce("new", "old").alias("row"), change.alias("_change")).select("row.*", "_change")


def as_snapshot(customers: DataFrame) -> DataFrame:
    """Customer rows in the snapshot's layout, with spend wide enough for any customer."""
    return customers.withColumn("monetary", F.col("monetary").cast(VALUE_TYPE)).select(*SNAPSHOT)


def snapshot_of(customers: DataFrame) -> DataFrame:
    """Customer features dated one day after the latest purchase of all customers."""
    latest = customers.agg((F.max("last_purchase_date") + F.expr("interval 1 day")).alias("snapshot_date"))
    return as_snapshot(customers.join(F.broadcast(latest)))  # one row


def refreshed_snapshot(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """Recomputed customers replace their snapshot rows; every other snapshot row is kept.

    Running it again on its own output gives the same table.
    """
    customers = checkpoint_table(customer_aggregates(eligible_lines(lines)))
    return upsert_by_key(as_snapshot(snapshot), snapshot_of(customers), "customer_id", FEATURES)


def refresh_snapshot(table: VersionedTable, lines: DataFrame, label: str | None = None) -> int:
    """Refresh the stored snapshot in place; returns the number of its new version."""
    return _store(table, refreshed_snapshot(table.read(), lines), label)


def _store(table: VersionedTable, refreshed: DataFrame, label: str | None) -> int:
    return table.replace(refreshed, label, {name: F.count_if(F.col("_change") == name) for name in CHANGES})


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Per customer and month: latest purchase, invoices first seen in that month, and spend.

    Features up to the end of any month follow from these rows by a maximum and two sums.
    """
    invoices = eligible_lines(lines).groupBy("customer_id", "invoice_no", month_of().alias("month")).agg(
        F.max("invoice_date").alias("last_purchase_date"), F.sum("amount").alias("monetary")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    return invoices.withColumn("is_first", first == F.col("month")).groupBy("customer_id", "month").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.count_if("is_first").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def refresh_by_month(table: VersionedTable, lines: DataFrame, since: str) -> list[int]:
    """One refresh for each month from ``since`` (yyyy-MM) on that has purchases, in time order.

    Each takes in all purchases up to the end of its month.  Lines are read once; the months of a
    calendar are few, so they are gone through one by one.  Returns the new versions.
    """
    activity = checkpoint_table(monthly_activity(lines))
    months = [row["month"] for row in activity.filter(F.col("month") >= since).select("month").distinct().orderBy("month").collect()]
    versions = []
    for month in months:
        customers = activity.filter(F.col("month") <= month).groupBy("customer_id").agg(
            F.max("last_purchase_date").alias("last_purchase_date"), F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )
        refreshed = upsert_by_key(table.read(), snapshot_of(customers), "customer_id", FEATURES)
        versions.append(_store(table, refreshed, month))
    return versions


def snapshot_history(table: VersionedTable) -> DataFrame:
    """Per version its month, rows, and how many were inserted, changed and left unchanged."""
    return table.history().select(
        "version", F.col("label").alias("month"), F.col("figures")["rows"].alias("rows"),
        *[F.col("figures")[name].alias(name) for name in CHANGES],
    )


def start_snapshot(table: VersionedTable, snapshot: DataFrame) -> int:
    """Store a first snapshot, in which every row counts as inserted."""
    none = F.count_if(F.lit(False))
    return table.replace(
        as_snapshot(snapshot), None, {"inserted": F.count(F.lit(1)), "changed": none, "unchanged": none}
    )
