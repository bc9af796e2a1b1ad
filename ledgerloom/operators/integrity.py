"""Constraint checks that return the violating rows.

Parquet files carry no keys, uniqueness, references, value lists or widths,
so each declared constraint is a check over the data. Checks return rows, not
booleans, so a caller can fail a load, quarantine the rows or report them.
Several rules on one table are evaluated in a single scan: each row builds an
array of the rules it breaks and the array is exploded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.copies import distinct_transactions


def _explode_failures(df: DataFrame, keep: Sequence[str], failures: Iterable[Column]) -> DataFrame:
    """One row per (row, failed rule) from struct-valued rule columns (NULL = pass)."""
    failed = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return (
        df.select(*keep, failed.alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(*keep, F.explode("_failed").alias("_f"))
    )


def check_unique(
    df: DataFrame, column: str, key: str, rule: str | None = None
) -> DataFrame:
    """Rows whose ``column`` value occurs on more than one row.

    Values compare exactly and NULL equals NULL, so two NULLs break the rule.
    Counts are aggregated per value (hot values are absorbed map-side) and
    only the repeated values are joined back, NULL-safely.
    """
    rule = rule or f"unique:{column}"
    repeated = (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumnRenamed(column, "_value")
    )
    return df.join(repeated, df[column].eqNullSafe(repeated["_value"])).select(
        key, column, F.lit(rule).alias("rule"), "occurrences"
    )


def check_foreign_key(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    key: str,
    rule: str | None = None,
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent row."""
    rule = rule or f"orphan:{column}"
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .join(parents.distinct(), column, "left_anti")
        .select(key, column, F.lit(rule).alias("rule"))
    )


def orphan_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct transactions whose account reference matches no account."""
    return check_foreign_key(
        distinct_transactions(transactions.select("transaction_id", "account_id")),
        "account_id",
        accounts,
        "account_id",
        "transaction_id",
    )


def domain_failure(column: str, allowed: Sequence[str]) -> Column:
    """``struct(rule, value)`` when a non-NULL value lies outside ``allowed``."""
    return F.when(
        F.col(column).isNotNull() & ~F.col(column).isin(*allowed),
        F.struct(F.lit(f"domain:{column}").alias("rule"), F.col(column).alias("value")),
    )


def check_domain(df: DataFrame, key: str, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per row and column whose value lies outside its allowed list."""
    failures = [domain_failure(column, values) for column, values in allowed.items()]
    return _explode_failures(df, [key], failures).select(
        key, F.col("_f.rule").alias("rule"), F.col("_f.value").alias("value")
    )


def revalidate_domain(
    transactions: DataFrame, old: Sequence[str], new: Sequence[str], column: str = "transaction_type"
) -> DataFrame:
    """Which distinct transactions pass the old and the new value list."""
    value = F.col(column)
    return distinct_transactions(transactions.select("transaction_id", column)).select(
        "transaction_id",
        column,
        (value.isNull() | value.isin(*old)).alias("passes_old"),
        (value.isNull() | value.isin(*new)).alias("passes_new"),
    )


def check_not_null(df: DataFrame, table: str, key: str, required: Sequence[str]) -> DataFrame:
    """One row per row and missing required column.

    Only rows with a NULL in a required column are de-duplicated, so the
    full table is never shuffled for this check.
    """
    any_null = None
    for column in required:
        test = F.col(column).isNull()
        any_null = test if any_null is None else any_null | test
    suspects = df.where(any_null).select(*dict.fromkeys([key, *required])).distinct()
    failures = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return _explode_failures(suspects, [key], failures).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("record_id"),
        F.col("_f").alias("column_name"),
    )


def width_failure(column: str, width: int) -> Column:
    """``struct(column, length)`` when a value is longer than ``width`` characters."""
    length = F.char_length(F.col(column))
    return F.when(
        length > width, F.struct(F.lit(column).alias("column_name"), length.alias("length"))
    )


def check_width(df: DataFrame, table: str, key: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per row and text column longer than its declared width."""
    failures = [width_failure(column, width) for column, width in widths.items()]
    return _explode_failures(df, [key], failures).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("record_id"),
        F.col("_f.column_name").alias("column_name"),
        F.col("_f.length").cast("int").alias("length"),
    )


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Row count, NULL keys, repeated keys and exact repeated rows of a table.

    Rows are first counted per whole row (NULL equal to NULL), then per key,
    so each step is a partial aggregate that absorbs repeated rows and hot
    keys before its shuffle. The result is one row.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    by_key = by_row.groupBy(key).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return by_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.lit(1)))
        .cast("bigint")
        .alias("repeated_keys"),
        F.coalesce(F.sum("_n") - F.sum("_d"), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )
