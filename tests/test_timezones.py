"""Results must not move with the session time zone: all timestamps are wall-clock values."""

import pytest
from tillsight.sources.tables import read_table
from tillsight.sources.text_export import INGEST_INVOICE_TEXT_SQL, typed_invoice_lines

from helpers import assert_same


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_ingest_in_far_zone(spark, odd_dir, far_zone):
    assert_same(typed_invoice_lines(read_table(spark, odd_dir, "invoice_text")), INGEST_INVOICE_TEXT_SQL, odd_dir)
