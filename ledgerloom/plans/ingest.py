"""Load raw tables with their declared schemas, check every declared rule,
write typed tables of passing rows and a quarantine of failing rows.

Exact repeated rows collapse to one first and are no violation. Each table
is flagged in one pass and written once, partitioned by a ``quarantined``
flag: ``<out>/<table>/quarantined=false`` is the typed table and
``quarantined=true`` holds the failing rows with their rule names. The
returned summary is computed from the written copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.validation import (
    domain_rules,
    flag_rules,
    not_null_rules,
    rule_counts,
    width_rules,
)
from ledgerloom.plans.versions import output_folder
from ledgerloom.schemas import (
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    KEYS,
    REQUIRED,
    TRANSACTION_TYPES,
    WIDTHS,
)
from ledgerloom.sources.tables import read_declared


def _write_checked(flagged: DataFrame, folder: str, table: str) -> DataFrame:
    path = f"{folder}/{table}"
    checked = flagged.withColumn("quarantined", F.size("rules") > 0)
    checked.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    return flagged.sparkSession.read.schema(checked.schema).parquet(path)


def _summarise(written: dict[str, DataFrame]) -> DataFrame:
    counts = [rule_counts(df.where(F.col("quarantined")), table) for table, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def ingest_finance_tables(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Typed finance tables plus quarantine; returns violations per table and rule."""
    folder = output_folder(spark, "ingest_finance_tables", out)
    raw = {
        name: read_declared(spark, source, name)
        for name in ("branches", "bank_customers", "accounts", "bank_transactions")
    }
    flagged = {
        "branches": flag_rules(
            raw["branches"],
            KEYS["branches"],
            {**not_null_rules(REQUIRED["branches"]), **width_rules(WIDTHS["branches"])},
        ),
        "bank_customers": flag_rules(
            raw["bank_customers"],
            KEYS["bank_customers"],
            width_rules(WIDTHS["bank_customers"]),
            unique=["email"],
        ),
        "accounts": flag_rules(
            raw["accounts"],
            KEYS["accounts"],
            {
                **domain_rules({"account_type": ACCOUNT_TYPES, "account_status": ACCOUNT_STATUSES}),
                **width_rules(WIDTHS["accounts"]),
            },
            references=[
                ("customer_id", raw["bank_customers"], "customer_id"),
                ("branch_id", raw["branches"], "branch_id"),
            ],
        ),
        "bank_transactions": flag_rules(
            raw["bank_transactions"],
            KEYS["bank_transactions"],
            {
                **domain_rules({"transaction_type": TRANSACTION_TYPES}),
                **width_rules(WIDTHS["bank_transactions"]),
            },
            references=[("account_id", raw["accounts"], "account_id")],
        ),
    }
    written = {name: _write_checked(df, folder, name) for name, df in flagged.items()}
    return _summarise(written)


def ingest_sales_tables(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Typed shop tables plus quarantine; returns violations per table and rule."""
    folder = output_folder(spark, "ingest_sales_tables", out)
    names = ("shop_users", "suppliers", "products", "shop_orders", "order_items")
    raw = {name: read_declared(spark, source, name) for name in names}
    references = {
        "products": [("supplier_id", raw["suppliers"], "supplier_id")],
        "shop_orders": [("user_id", raw["shop_users"], "user_id")],
        "order_items": [
            ("order_id", raw["shop_orders"], "order_id"),
            ("product_id", raw["products"], "product_id"),
        ],
    }
    flagged = {
        name: flag_rules(raw[name], KEYS[name], references=references.get(name, ()))
        for name in names
    }
    written = {name: _write_checked(df, folder, name) for name, df in flagged.items()}
    return _summarise(written)


def _rule_sql(table: str, rule: str, where: str, alias: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule FROM {alias} WHERE {where}"


def _key_sql(table: str, alias: str) -> list[str]:
    key = KEYS[table]
    return [
        _rule_sql(table, f"key_null:{key}", f"{key} IS NULL", alias),
        _rule_sql(
            table,
            f"key_repeated:{key}",
            f"{key} IN (SELECT {key} FROM {alias} GROUP BY {key} HAVING COUNT(*) > 1)",
            alias,
        ),
    ]


def _width_sql(table: str, alias: str) -> list[str]:
    return [
        _rule_sql(table, f"width:{c}", f"length({c}) > {w}", alias) for c, w in WIDTHS[table].items()
    ]


def _domain_sql(table: str, alias: str, column: str, allowed) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    return _rule_sql(table, f"domain:{column}", f"{column} IS NOT NULL AND {column} NOT IN ({values})", alias)


def _orphan_sql(table: str, alias: str, column: str, parent: str, parent_column: str) -> str:
    return _rule_sql(
        table,
        f"orphan:{column}",
        f"{column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)",
        alias,
    )


def _summary_sql(aliases: dict[str, str], parts: list[str]) -> str:
    ctes = ", ".join(f"{alias} AS (SELECT DISTINCT * FROM {table})" for table, alias in aliases.items())
    flags = "\nUNION ALL\n".join(parts)
    return (
        f"WITH {ctes}, flags AS (\n{flags}\n)\n"
        "SELECT table_name, rule, CAST(COUNT(*) AS BIGINT) AS violations FROM flags GROUP BY 1, 2"
    )


INGEST_FINANCE_TABLES_SQL = _summary_sql(
    {"branches": "b", "bank_customers": "c", "accounts": "a", "bank_transactions": "t"},
    [
        *_key_sql("branches", "b"),
        *(_rule_sql("branches", f"not_null:{c}", f"{c} IS NULL", "b") for c in REQUIRED["branches"]),
        *_width_sql("branches", "b"),
        *_key_sql("bank_customers", "c"),
        *_width_sql("bank_customers", "c"),
        "SELECT 'bank_customers' AS table_name, 'unique:email' AS rule FROM c JOIN "
        "(SELECT email FROM c GROUP BY email HAVING COUNT(*) > 1) s ON c.email IS NOT DISTINCT FROM s.email",
        *_key_sql("accounts", "a"),
        _domain_sql("accounts", "a", "account_type", ACCOUNT_TYPES),
        _domain_sql("accounts", "a", "account_status", ACCOUNT_STATUSES),
        *_width_sql("accounts", "a"),
        _orphan_sql("accounts", "a", "customer_id", "bank_customers", "customer_id"),
        _orphan_sql("accounts", "a", "branch_id", "branches", "branch_id"),
        *_key_sql("bank_transactions", "t"),
        _domain_sql("bank_transactions", "t", "transaction_type", TRANSACTION_TYPES),
        *_width_sql("bank_transactions", "t"),
        _orphan_sql("bank_transactions", "t", "account_id", "accounts", "account_id"),
    ],
)

INGEST_SALES_TABLES_SQL = _summary_sql(
    {"shop_users": "u", "suppliers": "s", "products": "p", "shop_orders": "o", "order_items": "i"},
    [
        *_key_sql("shop_users", "u"),
        *_key_sql("suppliers", "s"),
        *_key_sql("products", "p"),
        _orphan_sql("products", "p", "supplier_id", "suppliers", "supplier_id"),
        *_key_sql("shop_orders", "o"),
        _orphan_sql("shop_orders", "o", "user_id", "shop_users", "user_id"),
        *_key_sql("order_items", "i"),
        _orphan_sql("order_items", "i", "order_id", "shop_orders", "order_id"),
        _orphan_sql("order_items", "i", "product_id", "products", "product_id"),
    ],
)
