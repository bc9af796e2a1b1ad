"""The cleaning run: fill missing account status and transaction dates and
remove customers entered twice, writing cleaned tables and a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import changes
from ledgerloom.operators.copies import distinct_transactions
from ledgerloom.plans.versions import TableVersion, output_folder, write_version
from ledgerloom.sources import read_table


def dedupe_customers(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Customers entered twice under the same exact name.

    Writes the kept customers as the new customers version and returns the
    removed ones with the id kept and whether they still own accounts.
    """
    folder = output_folder(spark, "dedupe_customers", out)
    customers = read_table(spark, source, "bank_customers")
    removed = write_version(
        changes.dedupe_customers(customers, read_table(spark, source, "accounts")), folder, "removed_customers"
    )
    write_version(changes.kept_customers(customers, removed), folder, "bank_customers")
    return removed


def merge_duplicate_customers(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Merge customers entered more than once, ignoring case.

    The new version has the kept customers, and their accounts with those of
    the removed ones. Returns the removed customers with the id kept and the
    number of accounts moved. A second run removes nobody.
    """
    version = TableVersion(spark, source, "merge_duplicate_customers", out)
    customers = read_table(spark, source, "bank_customers")
    removed, accounts = changes.merge_customers(customers, read_table(spark, source, "accounts"))
    removed = version.write(removed, "removed_customers")
    version.replace(changes.kept_customers(customers, removed), "bank_customers")
    version.replace(accounts, "accounts")
    version.publish()
    return removed


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH named AS (
  SELECT customer_id,
    MIN(customer_id) OVER (PARTITION BY lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' '))) AS kept_id
  FROM bank_customers
)
SELECT n.customer_id, n.kept_id, COUNT(a.account_id) AS accounts_moved
FROM named n LEFT JOIN accounts a ON a.customer_id = n.customer_id
WHERE n.customer_id <> n.kept_id GROUP BY 1, 2
"""


def clean_finance_data(
    spark: SparkSession, source: str, as_of: str = "2025-01-01", out: str | None = None
) -> DataFrame:
    """Run the three cleaning steps and return one log row per change.

    Writes ``accounts`` (NULL status filled with Active), ``bank_transactions``
    (NULL dates filled with ``as_of``), ``bank_customers`` (kept rows) and
    ``removed_customers`` (with ``kept_id`` and ``has_accounts``).
    """
    folder = output_folder(spark, "clean_finance_data", out)
    accounts = read_table(spark, source, "accounts")
    transactions = read_table(spark, source, "bank_transactions")
    customers = read_table(spark, source, "bank_customers")

    removed = write_version(changes.dedupe_customers(customers, accounts), folder, "removed_customers")
    write_version(changes.kept_customers(customers, removed), folder, "bank_customers")
    write_version(changes.fill_account_status(accounts), folder, "accounts")
    write_version(changes.fill_transaction_dates(transactions, as_of), folder, "bank_transactions")

    status_filled = accounts.where(F.col("account_status").isNull()).select(
        F.lit("accounts").alias("table_name"),
        F.col("account_id").alias("record_id"),
        F.lit("status_filled").alias("change"),
        F.lit(None).cast("bigint").alias("kept_id"),
    )
    date_filled = distinct_transactions(
        transactions.where(F.col("transaction_date").isNull()).select("transaction_id")
    ).select(
        F.lit("bank_transactions").alias("table_name"),
        F.col("transaction_id").alias("record_id"),
        F.lit("date_filled").alias("change"),
        F.lit(None).cast("bigint").alias("kept_id"),
    )
    customer_removed = removed.select(
        F.lit("bank_customers").alias("table_name"),
        F.col("customer_id").alias("record_id"),
        F.lit("customer_removed").alias("change"),
        "kept_id",
    )
    log = status_filled.unionByName(date_filled).unionByName(customer_removed)
    return write_version(log, folder, "change_log")


_REMOVED_SQL = """
SELECT c.customer_id, k.kept_id
FROM bank_customers c JOIN (
  SELECT first_name, last_name, MIN(customer_id) AS kept_id FROM bank_customers
  GROUP BY first_name, last_name
) k ON c.first_name IS NOT DISTINCT FROM k.first_name AND c.last_name IS NOT DISTINCT FROM k.last_name
WHERE c.customer_id <> k.kept_id
"""

DEDUPE_CUSTOMERS_SQL = f"""
SELECT r.customer_id, r.kept_id,
  r.customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL) AS has_accounts
FROM ({_REMOVED_SQL}) r
"""

CLEAN_FINANCE_DATA_SQL = f"""
SELECT 'accounts' AS table_name, account_id AS record_id, 'status_filled' AS change,
  CAST(NULL AS BIGINT) AS kept_id
FROM accounts WHERE account_status IS NULL
UNION ALL
SELECT DISTINCT 'bank_transactions', transaction_id, 'date_filled', CAST(NULL AS BIGINT)
FROM bank_transactions WHERE transaction_date IS NULL
UNION ALL
SELECT 'bank_customers', customer_id, 'customer_removed', kept_id FROM ({_REMOVED_SQL}) r
"""
