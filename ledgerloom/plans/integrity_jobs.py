"""Integrity check jobs over the raw tables.

Each returns the violating rows (or, for key profiles, one row per table).
The ``*_SQL`` constants state the same checks in plain SQL for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import integrity
from ledgerloom.schemas import (
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    KEYS,
    REQUIRED,
    TRANSACTION_TYPES,
    TRANSACTION_TYPES_V1,
    WIDTHS,
)
from ledgerloom.sources import read_table

RAW_TABLES = (
    "branches",
    "bank_customers",
    "accounts",
    "bank_transactions",
    "posting_requests",
    "limit_requests",
    "shop_users",
    "signup_requests",
    "suppliers",
    "products",
    "shop_orders",
    "order_items",
)


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose email is shared with another row (NULLs equal)."""
    return integrity.check_unique(read_table(spark, source, "bank_customers"), "email", "customer_id")


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Distinct transactions whose non-NULL account matches no account."""
    return integrity.orphan_transactions(
        read_table(spark, source, "bank_transactions"), read_table(spark, source, "accounts")
    )


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    """Accounts whose type or status lies outside its allowed list."""
    return integrity.check_domain(
        read_table(spark, source, "accounts"),
        "account_id",
        {"account_type": ACCOUNT_TYPES, "account_status": ACCOUNT_STATUSES},
    )


def revalidate_domain(spark: SparkSession, source: str) -> DataFrame:
    """Which transactions pass the old and the widened type check."""
    return integrity.revalidate_domain(
        read_table(spark, source, "bank_transactions"), TRANSACTION_TYPES_V1, TRANSACTION_TYPES
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Missing branch names or locations, and missing ids on transactions."""
    branches = integrity.check_not_null(
        read_table(spark, source, "branches"), "branches", "branch_id", REQUIRED["branches"]
    )
    transactions = integrity.check_not_null(
        read_table(spark, source, "bank_transactions"),
        "bank_transactions",
        "transaction_id",
        REQUIRED["transaction_audit"],
    )
    return branches.unionByName(transactions)


def check_width(spark: SparkSession, source: str) -> DataFrame:
    """Customer and branch text longer than its declared width."""
    customers = integrity.check_width(
        read_table(spark, source, "bank_customers"), "bank_customers", "customer_id", WIDTHS["bank_customers"]
    )
    branches = integrity.check_width(
        read_table(spark, source, "branches"), "branches", "branch_id", WIDTHS["branches"]
    )
    return customers.unionByName(branches)


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Rows, NULL keys, repeated keys and exact repeats of every raw table."""
    profiles = [
        integrity.key_profile(read_table(spark, source, name), name, KEYS[name]) for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_UNIQUE_SQL = """
WITH shared AS (
  SELECT email, COUNT(*) AS n FROM bank_customers GROUP BY email HAVING COUNT(*) > 1
)
SELECT c.customer_id, c.email, 'unique:email' AS rule, CAST(s.n AS BIGINT) AS occurrences
FROM bank_customers c JOIN shared s ON c.email IS NOT DISTINCT FROM s.email
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT transaction_id, account_id, 'orphan:account_id' AS rule
FROM bank_transactions
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
"""

CHECK_DOMAIN_SQL = f"""
SELECT account_id, 'domain:account_type' AS rule, account_type AS value FROM accounts
WHERE account_type IS NOT NULL AND account_type NOT IN ({_in_list(ACCOUNT_TYPES)})
UNION ALL
SELECT account_id, 'domain:account_status' AS rule, account_status AS value FROM accounts
WHERE account_status IS NOT NULL AND account_status NOT IN ({_in_list(ACCOUNT_STATUSES)})
"""

REVALIDATE_DOMAIN_SQL = f"""
SELECT DISTINCT transaction_id, transaction_type,
  (transaction_type IS NULL OR transaction_type IN ({_in_list(TRANSACTION_TYPES_V1)})) AS passes_old,
  (transaction_type IS NULL OR transaction_type IN ({_in_list(TRANSACTION_TYPES)})) AS passes_new
FROM bank_transactions
"""

CHECK_NOT_NULL_SQL = """
SELECT 'branches' AS table_name, branch_id AS record_id, 'branch_name' AS column_name
FROM (SELECT DISTINCT * FROM branches) b WHERE branch_name IS NULL
UNION ALL
SELECT 'branches', branch_id, 'branch_location'
FROM (SELECT DISTINCT * FROM branches) b WHERE branch_location IS NULL
UNION ALL
SELECT 'bank_transactions', transaction_id, 'transaction_id'
FROM (SELECT DISTINCT * FROM bank_transactions) t WHERE transaction_id IS NULL
UNION ALL
SELECT 'bank_transactions', transaction_id, 'account_id'
FROM (SELECT DISTINCT * FROM bank_transactions) t WHERE account_id IS NULL
"""

CHECK_WIDTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {KEYS[table]} AS record_id, '{column}' AS column_name, "
    f"CAST(length({column}) AS INTEGER) AS length FROM {table} WHERE length({column}) > {width}"
    for table in ("bank_customers", "branches")
    for column, width in WIDTHS[table].items()
)


def _key_profile_sql(table: str) -> str:
    key = KEYS[table]
    return (
        f"SELECT '{table}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
        f"CAST(COUNT(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_keys, "
        f"CAST((SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING COUNT(*) > 1) r) AS BIGINT) AS repeated_keys, "
        f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) d) AS BIGINT) "
        f"AS exact_repeats FROM {table}"
    )


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_key_profile_sql(t) for t in RAW_TABLES)
