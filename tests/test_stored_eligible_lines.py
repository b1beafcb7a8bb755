from tillsight.operators import rfm
from tillsight.session import checkpoint_table
from tillsight.sources.tables import invoice_lines


def _plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_stored_eligible_lines_are_not_searched_for_copies_again(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    stored = checkpoint_table(rfm.stored_form(lines.unionByName(lines)))
    found, expected = rfm.eligible_lines(stored), rfm.eligible_lines(lines)
    assert "Exchange" not in _plan(found)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
