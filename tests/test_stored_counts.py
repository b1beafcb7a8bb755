from tillsight.operators import cleaning
from tillsight.session import checkpoint_table
from tillsight.sources.tables import invoice_lines


def _plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_counts_of_stored_lines_need_no_second_search_for_copies(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    lines = lines.unionByName(lines)
    stored = checkpoint_table(cleaning.counted_lines(lines))
    assert "Exchange hashpartitioning(invoice_no" not in _plan(cleaning.cleaning_counts(stored))
    assert cleaning.cleaning_counts(stored).first() == cleaning.cleaning_counts(lines).first()
