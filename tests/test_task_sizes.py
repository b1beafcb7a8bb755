import pytest

from tillsight.operators import cleaning
from tillsight.sources.tables import invoice_lines


@pytest.mark.parametrize("operator", [cleaning.distinct_lines, cleaning.rfm_eligible_lines, cleaning.clean_lines_by_invoice])
def test_larger_tables_are_grouped_in_more_tasks(spark, sf_dir, monkeypatch, operator):
    lines = invoice_lines(spark, sf_dir)
    expected = operator(lines)
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", lines.count() // 20)
    found = operator(lines)
    assert found.rdd.getNumPartitions() >= 20
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_small_partitions_are_not_merged_into_tasks_with_too_many_lines(spark, sf_dir, monkeypatch):
    lines = invoice_lines(spark, sf_dir)
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", lines.count() // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        assert cleaning.clean_lines(lines).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
