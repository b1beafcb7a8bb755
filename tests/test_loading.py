"""Loading an export, comparing tables row by row, and customers between months."""

import os
import tempfile
from collections import Counter

from tillsight.operators import movement
from tillsight.plans.loading import load_invoice_export
from tillsight.sources.tables import INVOICE_COLUMNS, invoice_lines, read_table
from tillsight.sources.text_export import typed_invoice_lines
from tillsight.sources.versioned import VersionedTable

from helpers import assert_same


def folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="loading-"), name)


def counted(frame):
    return Counter(tuple(r[c] for c in INVOICE_COLUMNS) for r in frame.collect())


def test_load_appends_each_new_line_once(spark, odd_dir):
    text, lines = read_table(spark, odd_dir, "invoice_text"), invoice_lines(spark, odd_dir)
    table, quarantine = VersionedTable(spark, folder("lines")), folder("unreadable")
    typed = typed_invoice_lines(text).filter("quantity is not null and invoice_date is not null and unit_price is not null")
    there = typed.limit(20)  # some lines of the export are stored already
    table.replace(lines.unionByName(there))
    before = counted(table.read())
    loaded = load_invoice_export(table, text, quarantine).collect()
    assert Counter(tuple(r[c] for c in INVOICE_COLUMNS) for r in loaded) == counted(typed_invoice_lines(text))

    left, outcomes = Counter(), Counter()
    for row in loaded:
        line = tuple(row[c] for c in INVOICE_COLUMNS)
        outcomes[row["outcome"]] += 1
        assert (row["outcome"] == "quarantined") == (row["bad_columns"] is not None)
        assert (row["outcome"] == "stored") == (line in before and row["bad_columns"] is None)
        left[line] += row["outcome"] == "appended"
    assert set(outcomes) >= {"quarantined", "stored", "appended", "repeated"} and max(left.values()) == 1
    assert counted(table.read()) == before + left
    kept = spark.read.parquet(quarantine)
    assert kept.count() == outcomes["quarantined"] and dict(kept.dtypes)["quantity"] == "string"

    again = load_invoice_export(table, text, folder("unreadable")).filter("outcome in ('appended', 'repeated')")
    assert again.count() == 0 and table.current_version() == 2


def test_movement_between_months(spark, odd_dir):
    summaries = movement.monthly_summaries(invoice_lines(spark, odd_dir))
    assert_same(movement.customer_movement(summaries), movement.MONTHLY_CUSTOMER_MOVEMENT_SQL, odd_dir)
    assert movement.customer_movement(summaries.limit(0)).count() == 0


def test_movement_error_is_small_for_many_customers(spark):
    ids = spark.range(400_000).selectExpr("cast(id as string) c", "explode(array(0, 1)) m").filter("m = 0 or cast(c as int) >= 150000")
    lines = ids.selectExpr(
        "'1' invoice_no", "1L quantity", "1.0 unit_price", "c customer_id",
        "if(m = 0, timestamp_ntz'2023-01-05', timestamp_ntz'2023-02-05') invoice_date",
    )
    row = movement.customer_movement(movement.monthly_summaries(lines)).first()
    for name, exact in (("kept", 250_000), ("lost", 150_000), ("won", 0)):
        assert abs(row[name] - exact) <= 0.02 * 400_000
