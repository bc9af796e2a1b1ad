"""Integrity checks and ingest jobs against their reference SQL."""

import os

import pytest

from ledgerloom.plans import cleaning, ingest
from ledgerloom.plans import integrity_jobs as ij
from tests.oracle import assert_same

CASES = [
    (ij.check_unique, ij.CHECK_UNIQUE_SQL),
    (ij.check_foreign_key, ij.CHECK_FOREIGN_KEY_SQL),
    (ij.check_domain, ij.CHECK_DOMAIN_SQL),
    (ij.revalidate_domain, ij.REVALIDATE_DOMAIN_SQL),
    (ij.check_not_null, ij.CHECK_NOT_NULL_SQL),
    (ij.check_width, ij.CHECK_WIDTH_SQL),
    (ij.check_primary_keys, ij.CHECK_PRIMARY_KEYS_SQL),
    (ingest.ingest_finance_tables, ingest.INGEST_FINANCE_TABLES_SQL),
    (ingest.ingest_sales_tables, ingest.INGEST_SALES_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)

CLEAN_CASES = [
    (cleaning.dedupe_customers, cleaning.DEDUPE_CUSTOMERS_SQL),
    (cleaning.clean_finance_data, cleaning.CLEAN_FINANCE_DATA_SQL),
]


@pytest.mark.parametrize("job,sql", CLEAN_CASES, ids=[c[0].__name__ for c in CLEAN_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_sql(spark, job, sql, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, source), source, sql)
