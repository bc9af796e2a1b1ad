"""Differences between two versions of a keyed table, and applying them.

A change set has one row per key that differs: ``op`` is ``insert`` (only
in the later version), ``delete`` (only in the earlier one) or ``update``
(in both, with any column different, NULL equal to NULL); the other columns
hold the later row, or the earlier row for a delete. Both operations are a
single keyed join, so they scale with the table and never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The change set that turns ``before`` into ``after``."""
    columns = before.columns
    others = [c for c in columns if c != key]
    b = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("_b"))
    a = after.select(F.col(key).alias("_key"), F.struct(*columns).alias("_a"))
    joined = b.join(a, "_key", "full_outer")
    changed = None
    for c in others:
        test = ~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
        changed = test if changed is None else changed | test
    op = (
        F.when(F.col("_b").isNull(), F.lit("insert"))
        .when(F.col("_a").isNull(), F.lit("delete"))
        .when(changed, F.lit("update"))
    )
    row = F.when(F.col("_a").isNull(), F.col("_b")).otherwise(F.col("_a"))
    return (
        joined.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select("op", row.alias("_row"))
        .select("op", *(F.col(f"_row.{c}").alias(c) for c in columns))
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change set: drop deleted and updated keys, add updated and inserted rows."""
    touched = changes.select(key).distinct()
    kept = snapshot.join(touched, key, "left_anti")
    added = changes.where(F.col("op").isin("insert", "update")).select(*snapshot.columns)
    return kept.unionByName(added)
