"""In-place refresh of the customer snapshot, and the versions it leaves behind."""

import os
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import rfm
from tillsight.plans import snapshots
from tillsight.sources.tables import invoice_lines, read_table
from tillsight.sources.versioned import VersionedTable

from helpers import assert_same


def stored(spark, folder):
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "customers"))
    snapshots.start_snapshot(table, read_table(spark, folder, "rfm_snapshot"))
    return table


def test_refresh_replaces_the_table_and_keeps_the_old_version(spark, odd_dir):
    table, lines = stored(spark, odd_dir), invoice_lines(spark, odd_dir)
    before = table.read().count()
    assert snapshots.refresh_snapshot(table, lines) == 1
    assert_same(table.read(), rfm.REFRESH_RFM_SNAPSHOT_SQL, odd_dir)
    assert table.read(0).count() == before
    snapshots.refresh_snapshot(table, lines)
    figures = snapshots.snapshot_history(table).filter("version = 2").first()
    assert (figures["inserted"], figures["changed"]) == (0, 0)
    assert_same(table.read(), rfm.REFRESH_RFM_SNAPSHOT_SQL, odd_dir)


def test_stopped_write_leaves_the_old_version_current(spark):
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "numbers"))
    with pytest.raises(ValueError):
        table.read()
    table.replace(spark.range(5))
    fails = spark.range(100).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(fails)
    assert table.current_version() == 0 and table.read().count() == 5
    assert table.replace(table.read().filter("id > 1"), "fewer") == 1  # reads what it replaces
    assert sorted(r["id"] for r in table.read().collect()) == [2, 3, 4]
    assert table.read(0).count() == 5


def test_monthly_history_equals_a_plain_one(spark, odd_dir):
    table, lines = stored(spark, odd_dir), invoice_lines(spark, odd_dir)
    snapshots.refresh_by_month(table, lines, since="2023-07")
    eligible = rfm.eligible_lines(lines).toPandas()
    state = {
        r["customer_id"]: (pd.Timestamp(r["last_purchase_date"]), r["frequency"], r["monetary"])
        for r in read_table(spark, odd_dir, "rfm_snapshot").collect()
    }
    want = [(0, None, len(state), len(state), 0, 0)]
    months = eligible["invoice_date"].dt.strftime("%Y-%m")
    for month in sorted(m for m in months.unique() if m >= "2023-07"):
        counts = defaultdict(int)
        previous = dict(state)
        for customer, own in eligible[months <= month].groupby("customer_id"):
            state[customer] = own["invoice_date"].max(), own["invoice_no"].nunique(), own["amount"].sum()
        for customer, row in state.items():
            counts["new" if customer not in previous else "same" if previous[customer] == row else "other"] += 1
        want.append((len(want), month, len(state), counts["new"], counts["other"], counts["same"]))
    assert sorted(tuple(r) for r in snapshots.snapshot_history(table).collect()) == want
    assert_same(table.read(), rfm.REFRESH_RFM_SNAPSHOT_SQL, odd_dir)


def test_upsert_without_rows_on_either_side(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "id string, v long")
    none = rows.limit(0)
    assert {tuple(r) for r in snapshots.upsert_by_key(rows, none, "id", ["v"]).collect()} == {("a", 1, "unchanged"), (None, 2, "unchanged")}
    assert snapshots.upsert_by_key(none, rows, "id", ["v"]).filter("_change = 'inserted'").count() == 2
