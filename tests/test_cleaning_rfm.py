import pytest

from tillsight.operators import cleaning, rfm
from tillsight.sources.tables import invoice_lines

from helpers import assert_same

CASES = [
    ("dedupe", cleaning.dedupe_invoice_lines, cleaning.DEDUPE_INVOICE_LINES_SQL),
    ("flags", cleaning.flag_invoice_exceptions, cleaning.FLAG_INVOICE_EXCEPTIONS_SQL),
    ("clean", cleaning.clean_lines, cleaning.CLEAN_LINES_SQL),
    ("exceptions", cleaning.exception_lines, cleaning.EXCEPTION_LINES_SQL),
    ("eligible", cleaning.rfm_eligible_lines, cleaning.RFM_ELIGIBLE_LINES_SQL),
    ("counts", cleaning.cleaning_counts, cleaning.CLEANING_COUNTS_SQL),
    ("duplicates", cleaning.duplicate_lines, cleaning.DUPLICATE_LINES_SQL),
    ("reference_date", rfm.reference_date, rfm.REFERENCE_DATE_SQL),
    ("customer_rfm", rfm.customer_rfm, rfm.CUSTOMER_RFM_SQL),
    ("distribution", rfm.rfm_distribution, rfm.RFM_DISTRIBUTION_SQL),
    ("diagnostics", rfm.rfm_diagnostics, rfm.RFM_DIAGNOSTICS_SQL),
    ("outlier_flags", rfm.rfm_outlier_flags, rfm.RFM_OUTLIER_FLAGS_SQL),
    ("outlier_summary", rfm.rfm_outlier_summary, rfm.RFM_OUTLIER_SUMMARY_SQL),
    ("scores", rfm.rfm_scores, rfm.RFM_SCORES_SQL),
    ("score_distribution", rfm.rfm_score_distribution, rfm.RFM_SCORE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, fn, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(fn(invoice_lines(spark, d)), sql, d)
