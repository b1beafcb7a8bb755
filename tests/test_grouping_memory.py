import pytest

from tillsight.operators import cleaning
from tillsight.sources.tables import invoice_lines


@pytest.mark.parametrize("name", ["distinct_lines", "duplicate_lines", "cleaning_counts"])
def test_lines_are_grouped_only_after_they_are_spread(spark, sf_dir, name):
    """Grouping while reading would hold all lines of a file in one task's memory."""
    result = getattr(cleaning, name)(invoice_lines(spark, sf_dir))
    plan = result._jdf.queryExecution().executedPlan().toString()
    before_spreading = plan.rsplit("Exchange hashpartitioning(invoice_no", 1)[1]
    assert "Aggregate" not in before_spreading and "Scan parquet" in before_spreading
