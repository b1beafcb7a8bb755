import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.session import checkpoint_table
from tillsight.sources.tables import invoice_lines


@pytest.mark.parametrize(
    "operator", [cleaning.distinct_lines, cleaning.clean_lines_by_invoice, cleaning.rfm_eligible_lines, cleaning.exception_lines]
)
def test_stored_distinct_lines_are_not_shuffled_again(spark, odd_dir, operator):
    lines = invoice_lines(spark, odd_dir)
    stored = checkpoint_table(cleaning.known_distinct_lines(lines.unionByName(lines)))
    result, expected = operator(stored), operator(lines)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert result.columns == expected.columns
    assert result.exceptAll(expected).isEmpty() and expected.exceptAll(result).isEmpty()


def test_stored_intermediates_are_parquet_files_with_the_same_rows(spark):
    text, day = F.lit("the same text").alias("text"), F.expr("timestamp_ntz'2023-07-01'").alias("day")
    table = spark.range(1_000).select("id", text, day)
    stored = checkpoint_table(table)
    assert stored.dtypes == table.dtypes and stored.count() == 1_000 and stored.exceptAll(table).isEmpty()
    assert stored.inputFiles() and all(name.endswith(".parquet") for name in stored.inputFiles())
