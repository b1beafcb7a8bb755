from decimal import Decimal

import pytest

from tillsight.operators import cohorts

from helpers import assert_same


def test_cohort_retention(spark, sf_dir, odd_dir):
    from tillsight.sources.tables import invoice_lines

    for folder in (sf_dir, odd_dir):
        assert_same(cohorts.cohort_retention(invoice_lines(spark, folder)), cohorts.COHORT_RETENTION_SQL, folder)
