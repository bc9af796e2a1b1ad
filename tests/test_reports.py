"""Every report job against its reference SQL on the sf0.01 tables."""

import pytest

from ledgerloom.operators import dimensions
from ledgerloom.plans import finance_reports as fr
from ledgerloom.plans import sales_reports as sr
from tests.oracle import assert_same

CASES = [
    (fr.all_customers, fr.ALL_CUSTOMERS_SQL, ()),
    (fr.customers_missing_contact, fr.CUSTOMERS_MISSING_CONTACT_SQL, ()),
    (fr.customer_count, fr.CUSTOMER_COUNT_SQL, ()),
    (fr.accounts_with_customers, fr.ACCOUNTS_WITH_CUSTOMERS_SQL, ()),
    (fr.inactive_or_empty_accounts, fr.INACTIVE_OR_EMPTY_ACCOUNTS_SQL, ()),
    (fr.total_balance, fr.TOTAL_BALANCE_SQL, ()),
    (fr.average_balance_by_type, fr.AVERAGE_BALANCE_BY_TYPE_SQL, ()),
    (fr.account_transactions, fr.ACCOUNT_TRANSACTIONS_SQL, ()),
    (fr.suspect_transactions, fr.SUSPECT_TRANSACTIONS_SQL, ()),
    (fr.transactions_per_account, fr.TRANSACTIONS_PER_ACCOUNT_SQL, ()),
    (fr.deposits_in_period, fr.DEPOSITS_IN_PERIOD_SQL, ()),
    (fr.branch_activity_combinations, fr.BRANCH_ACTIVITY_COMBINATIONS_SQL, ()),
    (fr.transactions_per_location, fr.TRANSACTIONS_PER_LOCATION_SQL, ()),
    (fr.account_balance, fr.ACCOUNT_BALANCE_SQL, ()),
    (fr.all_account_balances, fr.ALL_ACCOUNT_BALANCES_SQL, ()),
    (fr.monthly_statement, fr.MONTHLY_STATEMENT_SQL, ()),
    (fr.account_reconciliation, fr.ACCOUNT_RECONCILIATION_SQL, ()),
    (fr.customer_account_summary, fr.CUSTOMER_ACCOUNT_SUMMARY_SQL, ()),
    (fr.branch_activity_report, fr.BRANCH_ACTIVITY_REPORT_SQL, ()),
    (fr.daily_cash_flow, fr.DAILY_CASH_FLOW_SQL, ()),
    (sr.products_bought_together, sr.PRODUCTS_BOUGHT_TOGETHER_SQL, ()),
    (sr.category_sales_trends, sr.CATEGORY_SALES_TRENDS_SQL, ()),
    (sr.products_by_category, sr.PRODUCTS_BY_CATEGORY_SQL, ("category", "stock_quantity")),
    (sr.customer_order_history, sr.CUSTOMER_ORDER_HISTORY_SQL, ("order_date",)),
    (sr.orders_by_customer, sr.ORDERS_BY_CUSTOMER_SQL, ()),
    (sr.low_stock_products, sr.LOW_STOCK_PRODUCTS_SQL, ("stock_quantity",)),
    (sr.top_category, sr.TOP_CATEGORY_SQL, ("category",)),
    (sr.order_product_listing, sr.ORDER_PRODUCT_LISTING_SQL, ("user_id",)),
    (sr.supplier_products, sr.SUPPLIER_PRODUCTS_SQL, ("supplier_name", "product_name")),
    (sr.never_ordered_products, sr.NEVER_ORDERED_PRODUCTS_SQL, ()),
    (sr.average_order_amount, sr.AVERAGE_ORDER_AMOUNT_SQL, ("average_order_amount",)),
    (sr.above_average_customers, sr.ABOVE_AVERAGE_CUSTOMERS_SQL, ()),
    (sr.product_rank_in_category, sr.PRODUCT_RANK_IN_CATEGORY_SQL, ()),
    (sr.daily_running_sales, sr.DAILY_RUNNING_SALES_SQL, ("order_date",)),
    (sr.monthly_sales_reports, sr.MONTHLY_SALES_REPORTS_SQL, ()),
    (sr.active_products, sr.ACTIVE_PRODUCTS_SQL, ()),
    (sr.user_spend_summary, sr.USER_SPEND_SUMMARY_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql, ordered_by):
    assert_same(job(spark, sf001), sf001, sql, ordered_by)


@pytest.mark.parametrize("job,sql,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql, ordered_by):
    assert_same(job(spark, odd), odd, sql, ordered_by)


BRANCH_CASES = [c for c in CASES if "branch" in c[0].__name__ or c[0] is fr.transactions_per_location]


@pytest.mark.parametrize("job,sql,ordered_by", BRANCH_CASES, ids=[c[0].__name__ for c in BRANCH_CASES])
def test_branch_reports_without_broadcast(spark, sf001, monkeypatch, job, sql, ordered_by):
    """With the broadcast bound at zero (and Spark's own size-based
    broadcast off) the branch list is shuffle-joined; the reports must not
    change."""
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, sf001)
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert_same(df, sf001, sql, ordered_by)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
