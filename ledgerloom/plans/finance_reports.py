"""Ledger report jobs: read the tables under ``source`` and run one report.

Each ``*_SQL`` constant is the same report written in plain SQL over views
named after the tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import customer_groups, finance, sketches
from ledgerloom.plans.sqlparts import DISTINCT_TRANSACTIONS as T
from ledgerloom.plans.sqlparts import half_up_mean
from ledgerloom.plans.versions import output_folder, write_version
from ledgerloom.session import run_folder, shuffle_partitions
from ledgerloom.sources import read_table


def _t(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


def all_customers(spark: SparkSession, source: str) -> DataFrame:
    return finance.all_customers(_t(spark, source, "bank_customers"))


def connected_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customers who share contact details, directly or through others."""
    return customer_groups.connected_customers(
        _t(spark, source, "bank_customers"), _t(spark, source, "accounts"), run_folder(spark, "connected_customers")
    )


def customers_missing_contact(spark: SparkSession, source: str) -> DataFrame:
    return finance.customers_missing_contact(_t(spark, source, "bank_customers"))


def customer_count(spark: SparkSession, source: str) -> DataFrame:
    return finance.customer_count(_t(spark, source, "bank_customers"))


def accounts_with_customers(spark: SparkSession, source: str) -> DataFrame:
    return finance.accounts_with_customers(
        _t(spark, source, "accounts"), _t(spark, source, "bank_customers")
    )


def inactive_or_empty_accounts(spark: SparkSession, source: str) -> DataFrame:
    return finance.inactive_or_empty_accounts(_t(spark, source, "accounts"))


def total_balance(spark: SparkSession, source: str) -> DataFrame:
    return finance.total_balance(_t(spark, source, "accounts"))


def average_balance_by_type(spark: SparkSession, source: str) -> DataFrame:
    return finance.average_balance_by_type(_t(spark, source, "accounts"))


def account_transactions(spark: SparkSession, source: str, account_id: int = 1) -> DataFrame:
    return finance.account_transactions(_t(spark, source, "bank_transactions"), account_id)


def suspect_transactions(spark: SparkSession, source: str) -> DataFrame:
    return finance.suspect_transactions(_t(spark, source, "bank_transactions"))


def transactions_per_account(spark: SparkSession, source: str) -> DataFrame:
    return finance.transactions_per_account(_t(spark, source, "bank_transactions"))


def deposits_in_period(
    spark: SparkSession, source: str, start: str = "2024-01-01", end: str = "2024-01-31"
) -> DataFrame:
    return finance.deposits_in_period(_t(spark, source, "bank_transactions"), start, end)


def largest_withdrawals(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    return finance.largest_withdrawals(_t(spark, source, "bank_transactions"), n)


def accounts_per_branch(spark: SparkSession, source: str) -> DataFrame:
    return finance.accounts_per_branch(_t(spark, source, "branches"), _t(spark, source, "accounts"))


def branch_activity_combinations(spark: SparkSession, source: str) -> DataFrame:
    return finance.branch_activity_combinations(
        _t(spark, source, "accounts"),
        _t(spark, source, "bank_transactions"),
        _t(spark, source, "branches"),
    )


def transactions_per_location(spark: SparkSession, source: str) -> DataFrame:
    return finance.transactions_per_location(
        _t(spark, source, "bank_transactions"),
        _t(spark, source, "accounts"),
        _t(spark, source, "branches"),
    )


def customer_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    return finance.customer_cash_flow(
        _t(spark, source, "bank_customers"),
        _t(spark, source, "accounts"),
        _t(spark, source, "bank_transactions"),
    )


def most_active_branch(spark: SparkSession, source: str, n: int = 1) -> DataFrame:
    return finance.most_active_branch(
        _t(spark, source, "branches"),
        _t(spark, source, "accounts"),
        _t(spark, source, "bank_transactions"),
        n,
    )


def frequent_large_withdrawals(spark: SparkSession, source: str) -> DataFrame:
    return finance.frequent_large_withdrawals(
        _t(spark, source, "bank_transactions"), _t(spark, source, "accounts")
    )


def account_balance(spark: SparkSession, source: str, account_id: int = 90) -> DataFrame:
    return finance.account_balance(_t(spark, source, "bank_transactions"), account_id)


def all_account_balances(
    spark: SparkSession, source: str, credit_types: Sequence[str] = ("Deposit",)
) -> DataFrame:
    return finance.all_account_balances(
        _t(spark, source, "accounts"), _t(spark, source, "bank_transactions"), credit_types
    )


ALL_ACCOUNT_BALANCES_SQL = """
SELECT a.account_id, SUM(CASE WHEN t.transaction_type = 'Deposit' THEN t.amount ELSE -t.amount END) AS balance
FROM accounts a LEFT JOIN (SELECT DISTINCT * FROM bank_transactions) t USING (account_id) GROUP BY a.account_id
"""


def monthly_statement(
    spark: SparkSession, source: str, account_id: int = 86, year: int = 2024, month: int = 10
) -> DataFrame:
    return finance.monthly_statement(
        _t(spark, source, "bank_transactions"), account_id, year, month
    )


def monthly_statement_run(
    spark: SparkSession, source: str, year: int = 2024, month: int = 10, out: str | None = None
) -> DataFrame:
    """Statements of every account for one month, written by account.

    Rows are range-partitioned on (account, date, id) and sorted inside each
    file, so files hold contiguous account ranges with tight min/max
    statistics: a lookup of one account reads only the files covering it,
    and a hot account spreads over several files instead of one oversized
    partition or a folder per account.
    """
    folder = output_folder(spark, "monthly_statement_run", out)
    statements = finance.monthly_statement_run(
        _t(spark, source, "bank_transactions"), year, month
    )
    order = ["account_id", "transaction_date", "transaction_id"]
    laid_out = statements.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    return write_version(laid_out, folder, "statements")


def approx_customer_count(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_customer_count(_t(spark, source, "bank_customers"))


def account_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return finance.account_reconciliation(
        _t(spark, source, "accounts"), _t(spark, source, "bank_transactions")
    )


def customer_account_summary(spark: SparkSession, source: str) -> DataFrame:
    return finance.customer_account_summary(
        _t(spark, source, "bank_customers"),
        _t(spark, source, "accounts"),
        _t(spark, source, "bank_transactions"),
    )


def branch_activity_report(spark: SparkSession, source: str) -> DataFrame:
    return finance.branch_activity_report(
        _t(spark, source, "branches"),
        _t(spark, source, "accounts"),
        _t(spark, source, "bank_transactions"),
    )


def daily_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    return finance.daily_cash_flow(_t(spark, source, "bank_transactions"))


_CUSTOMER_COLS = "customer_id, first_name, last_name, email, phone_number, address, join_date"
_SIGNED = "CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END"

ALL_CUSTOMERS_SQL = f"SELECT {_CUSTOMER_COLS} FROM bank_customers"

CUSTOMERS_MISSING_CONTACT_SQL = (
    f"SELECT {_CUSTOMER_COLS} FROM bank_customers WHERE address IS NULL OR email IS NULL"
)

CUSTOMER_COUNT_SQL = (
    "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers FROM bank_customers"
)

ACCOUNTS_WITH_CUSTOMERS_SQL = """
SELECT a.account_id, a.account_type, a.balance, a.account_status, c.first_name, c.last_name
FROM accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
"""

INACTIVE_OR_EMPTY_ACCOUNTS_SQL = """
SELECT * FROM accounts WHERE account_status = 'Inactive' OR balance = 0
"""

TOTAL_BALANCE_SQL = "SELECT CAST(SUM(balance) AS DECIMAL(25,2)) AS total_balance FROM accounts"

AVERAGE_BALANCE_BY_TYPE_SQL = f"""
SELECT account_type, {half_up_mean('balance', 'DECIMAL(19,6)')} AS average_balance
FROM accounts GROUP BY account_type
"""

ACCOUNT_TRANSACTIONS_SQL = f"SELECT * FROM {T} t WHERE account_id = 1"

SUSPECT_TRANSACTIONS_SQL = (
    f"SELECT * FROM {T} t WHERE transaction_date IS NULL OR amount < 0"
)

TRANSACTIONS_PER_ACCOUNT_SQL = f"""
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS total_transactions FROM {T} t GROUP BY account_id
"""

DEPOSITS_IN_PERIOD_SQL = f"""
SELECT CAST(SUM(amount) AS DECIMAL(25,2)) AS total_deposits FROM {T} t
WHERE transaction_type = 'Deposit'
  AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

BRANCH_ACTIVITY_COMBINATIONS_SQL = """
SELECT DISTINCT t.transaction_type, a.account_id, b.branch_location
FROM bank_transactions t JOIN accounts a ON t.account_id = a.account_id
JOIN branches b ON b.branch_id = a.branch_id
"""

TRANSACTIONS_PER_LOCATION_SQL = f"""
SELECT b.branch_location, CAST(COUNT(*) AS BIGINT) AS total_transactions
FROM {T} t JOIN accounts a ON t.account_id = a.account_id
JOIN branches b ON a.branch_id = b.branch_id GROUP BY b.branch_location
"""

ACCOUNT_BALANCE_SQL = f"""
SELECT CAST(90 AS BIGINT) AS account_id, CAST(SUM({_SIGNED}) AS DECIMAL(25,2)) AS balance
FROM {T} t WHERE account_id = 90
"""

MONTHLY_STATEMENT_SQL = f"""
SELECT transaction_id, transaction_date, transaction_type, amount,
  CAST(SUM({_SIGNED}) OVER (ORDER BY transaction_date, transaction_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_balance
FROM {T} t
WHERE account_id = 86 AND transaction_date >= DATE '2024-10-01'
  AND transaction_date < DATE '2024-11-01'
"""

MONTHLY_STATEMENT_RUN_SQL = f"""
SELECT account_id, transaction_id, transaction_date, transaction_type, amount,
  CAST(SUM({_SIGNED}) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS running_balance
FROM {T} t
WHERE account_id IS NOT NULL AND transaction_date >= DATE '2024-10-01'
  AND transaction_date < DATE '2024-11-01'
"""

ACCOUNT_RECONCILIATION_SQL = f"""
WITH h AS (
  SELECT account_id, SUM({_SIGNED}) AS hb FROM {T} t GROUP BY account_id
)
SELECT a.account_id, a.balance AS stored_balance,
  CAST(h.hb AS DECIMAL(25,2)) AS history_balance,
  CAST(a.balance - h.hb AS DECIMAL(26,2)) AS difference
FROM accounts a LEFT JOIN h ON a.account_id = h.account_id
WHERE a.balance IS DISTINCT FROM h.hb
"""

CUSTOMER_ACCOUNT_SUMMARY_SQL = f"""
WITH h AS (
  SELECT account_id, SUM({_SIGNED}) AS hb FROM {T} t
  WHERE account_id IS NOT NULL GROUP BY account_id
), per_customer AS (
  SELECT a.customer_id, COUNT(*) AS n, SUM(a.balance) AS stored, SUM(h.hb) AS recomputed,
    COUNT(CASE WHEN a.balance IS DISTINCT FROM h.hb THEN 1 END) AS mismatched
  FROM accounts a LEFT JOIN h ON a.account_id = h.account_id
  WHERE a.customer_id IS NOT NULL
  GROUP BY a.customer_id
), names AS (
  SELECT customer_id, MIN(struct_pack(f := first_name, l := last_name)) AS nm
  FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, names.nm.f AS first_name, names.nm.l AS last_name,
  CAST(p.n AS BIGINT) AS account_count,
  CAST(p.stored AS DECIMAL(25,2)) AS stored_balance,
  CAST(p.recomputed AS DECIMAL(25,2)) AS history_balance,
  CAST(p.stored - p.recomputed AS DECIMAL(26,2)) AS difference,
  CAST(p.mismatched AS BIGINT) AS mismatched_accounts
FROM per_customer p JOIN names ON p.customer_id = names.customer_id
"""

BRANCH_ACTIVITY_REPORT_SQL = f"""
SELECT b.branch_id, b.branch_name,
  CAST(COUNT(DISTINCT a.account_id) AS BIGINT) AS account_count,
  CAST(COUNT(t.transaction_id) AS BIGINT) AS transaction_count,
  CAST(SUM(CASE WHEN t.transaction_type = 'Deposit' THEN t.amount END) AS DECIMAL(25,2))
    AS total_deposits,
  CAST(SUM(CASE WHEN t.transaction_type = 'Withdrawal' THEN t.amount END) AS DECIMAL(25,2))
    AS total_withdrawals
FROM branches b LEFT JOIN accounts a ON a.branch_id = b.branch_id
LEFT JOIN {T} t ON t.account_id = a.account_id
GROUP BY b.branch_id, b.branch_name
"""

DAILY_CASH_FLOW_SQL = f"""
SELECT transaction_date, transaction_type, CAST(COUNT(*) AS BIGINT) AS transaction_count,
  CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM {T} t GROUP BY transaction_date, transaction_type
"""
