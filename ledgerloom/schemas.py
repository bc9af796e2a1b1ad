"""Declared schemas, keys, allowed values and text widths of every table.

Money is ``decimal(15,2)`` everywhere; ids are ``bigint``. The finance tables
follow the bank schema (customers, branches, accounts, transactions and the
audit log); the shop tables follow the sales schema (users, suppliers,
products, orders and order lines). Request tables feed the bulk forms of the
single-row routines.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(15, 2)


def ddl(schema: StructType) -> str:
    """A schema as DDL text, e.g. for a reader's ``schema()``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(
    ("branch_id", LongType()),
    ("branch_name", StringType()),
    ("branch_location", StringType()),
    ("branch_manager", StringType()),
    ("contact_number", StringType()),
)

BANK_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("address", StringType()),
    ("join_date", DateType()),
)

ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("customer_id", LongType()),
    ("account_type", StringType()),
    ("balance", MONEY),
    ("account_status", StringType()),
    ("created_at", DateType()),
    ("branch_id", LongType()),
    ("overdraft_limit", IntegerType()),
)

BANK_TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("account_id", LongType()),
    ("transaction_date", DateType()),
    ("amount", MONEY),
    ("transaction_type", StringType()),
    ("description", StringType()),
)

TRANSACTION_AUDIT = _schema(
    ("audit_id", LongType()),
    ("transaction_id", LongType()),
    ("account_id", LongType()),
    ("transaction_type", StringType()),
    ("amount", MONEY),
    ("transaction_date", TimestampNTZType()),
    ("branch_id", LongType()),
    ("notes", StringType()),
    ("modified_by", StringType()),
    ("modified_at", TimestampNTZType()),
)

POSTING_REQUESTS = _schema(
    ("seq", LongType()),
    ("account_id", LongType()),
    ("transaction_date", DateType()),
    ("amount", MONEY),
    ("transaction_type", StringType()),
    ("description", StringType()),
)

# A text export of transactions, not yet converted.
RAW_TRANSACTIONS = _schema(
    ("line_no", LongType()),
    ("account_id", StringType()),
    ("transaction_date", StringType()),
    ("amount", StringType()),
    ("transaction_type", StringType()),
    ("description", StringType()),
)

LIMIT_REQUESTS = _schema(
    ("seq", LongType()),
    ("account_id", LongType()),
    ("new_limit", MONEY),
)

SHOP_USERS = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
)

SIGNUP_REQUESTS = _schema(
    ("seq", LongType()),
    ("username", StringType()),
    ("email", StringType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("name", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("stock_quantity", IntegerType()),
    ("supplier_id", LongType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("order_date", DateType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
)

SCHEMAS: dict[str, StructType] = {
    "branches": BRANCHES,
    "bank_customers": BANK_CUSTOMERS,
    "accounts": ACCOUNTS,
    "bank_transactions": BANK_TRANSACTIONS,
    "transaction_audit": TRANSACTION_AUDIT,
    "posting_requests": POSTING_REQUESTS,
    "settlement_requests": POSTING_REQUESTS,
    "raw_transactions": RAW_TRANSACTIONS,
    "limit_requests": LIMIT_REQUESTS,
    "shop_users": SHOP_USERS,
    "signup_requests": SIGNUP_REQUESTS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

# The identifying key of each raw table: its first column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Allowed values of the checked text columns, compared exactly.
ACCOUNT_TYPES = ("Savings", "Checking", "Credit")
ACCOUNT_STATUSES = ("Active", "Inactive")
# The first transaction-type check, and the one that replaced it.
TRANSACTION_TYPES_V1 = ("Deposit", "Withdrawal", "Transfer")
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Purchase")
# Types that take money out of an account under the overdraft guard.
DEBIT_TYPES = ("Withdrawal", "Purchase", "Transfer")

# Declared text widths, in characters.
WIDTHS: dict[str, dict[str, int]] = {
    "bank_customers": {"first_name": 50, "last_name": 50, "email": 100, "phone_number": 15},
    "branches": {
        "branch_name": 100,
        "branch_location": 200,
        "branch_manager": 100,
        "contact_number": 20,
    },
    "accounts": {"account_type": 20, "account_status": 10},
    "bank_transactions": {"transaction_type": 10},
}

# Columns that may not be NULL, beyond the keys.
REQUIRED: dict[str, tuple[str, ...]] = {
    "branches": ("branch_name", "branch_location"),
    "transaction_audit": ("transaction_id", "account_id"),
}

# References as (child table, child column, parent table, parent column).
FINANCE_REFERENCES = (
    ("accounts", "customer_id", "bank_customers", "customer_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("bank_transactions", "account_id", "accounts", "account_id"),
)
SALES_REFERENCES = (
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

FINANCE_TABLES = ("branches", "bank_customers", "accounts", "bank_transactions")
SALES_TABLES = ("shop_users", "suppliers", "products", "shop_orders", "order_items")
