"""Global positions without a single-partition window.

A global ``row_number`` or ``rank`` over an unpartitioned window moves every
row into one task. These helpers range-partition the rows on the ordering
instead, count each partition (one small row per partition), turn the counts
into offsets and add them to positions computed inside each partition. The
range-partitioned rows are checkpointed to the shared checkpoint folder
first, so the sampled range bounds cannot move if a stage is recomputed
after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partition_offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Sum of ``weight`` over all earlier range partitions, per partition."""
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_offset"))


def _carried_offsets(ranged: DataFrame, groups: list[str], value_col: str) -> DataFrame:
    """Per range partition, the sum of ``value_col`` that its first group
    holds in earlier partitions.

    Only the first group of a partition can continue from an earlier one, so
    the result has at most one row per partition (a size bound set by the
    partition count) and can be broadcast.
    """
    totals = ranged.groupBy("_pid", *groups).agg(F.sum(value_col).alias("_w"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.select(
            "_pid",
            *[F.col(g).alias(f"_group_{g}") for g in groups],
            F.sum("_w").over(earlier).alias("_offset"),
        )
        .where(F.col("_offset").isNotNull())
    )


def _with_offsets(ranged: DataFrame, offsets: DataFrame, groups: list[str]) -> DataFrame:
    """``ranged`` with ``_offset`` from ``_carried_offsets`` (NULL where the
    group does not continue from an earlier partition)."""
    match = ranged["_pid"] == offsets["_pid"]
    for g in groups:
        match = match & ranged[g].eqNullSafe(offsets[f"_group_{g}"])
    return (
        ranged.join(F.broadcast(offsets), match, "left")
        .drop(offsets["_pid"])
        .drop(*[f"_group_{g}" for g in groups])
    )


def running_sum(
    df: DataFrame, value_col: str, out_col: str, partition_by: list[str], order_by: list[Column]
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the rows of the same
    ``partition_by`` group up to and including this row in ``order_by``
    order. NULL values are skipped, and the sum is NULL until the group's
    first non-NULL value.

    This is ``sum().over(partitionBy(...).orderBy(...))`` with a rows frame,
    but a group holding a third of all rows is spread over many tasks: rows
    are range-partitioned on (group, order), each partition takes local
    running sums, and a partition's first group adds what it holds in
    earlier partitions. The range-partitioned rows are checkpointed so the
    sampled bounds cannot move on recomputation.
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in partition_by], *order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    placed = _with_offsets(ranged, _carried_offsets(ranged, partition_by, value_col), partition_by)
    upto = Window.partitionBy("_pid", *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = placed.withColumn("_local", F.sum(value_col).over(upto))
    total = F.when(F.col("_offset").isNull() & F.col("_local").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    )
    return local.withColumn(out_col, total).drop("_pid", "_offset", "_local")


def consecutive_ids(
    df: DataFrame,
    order_by: list,
    id_col: str,
    start_after: Column | int = 0,
) -> DataFrame:
    """Number the rows ``start_after + 1, + 2, ...`` in ``order_by`` order.

    ``order_by`` must be a unique ordering. No gaps, no repeats, and no
    single-partition step: the only data that meets in one place is one
    count per range partition.
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    offsets = _partition_offsets(ranged, F.lit(1))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (base + F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_mid", "_pid", "_local", "_offset")


def descending_rank(
    df: DataFrame, value_col: str, rank_col: str, within: str | None = None
) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a larger ``value_col``.

    NULL counts as larger than any value; equal values share a rank. With
    ``within``, rows are ranked only against rows of the same ``within``
    value (NULL is a group of its own), like ``rank()`` over a window
    partitioned by it, but a group as big as a third of the rows is still
    spread over many tasks.

    The rank is computed on the distinct (group, value) pairs with their
    counts: they are range-partitioned on the ordering, so a large group
    spans several partitions. Each partition sums counts before each pair
    locally; each group adds the counts it holds in earlier partitions (one
    small row per partition and group). The ranks are joined back on the
    group and value (NULL-safe).
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    groups = [within] if within else []
    order = F.col(value_col).desc_nulls_first()
    values = df.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        values.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in groups], order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    if within:
        offsets = _carried_offsets(ranged, [within], "_n")
        placed = _with_offsets(ranged, offsets, [within]).withColumn(
            "_offset", F.coalesce(F.col("_offset"), F.lit(0))
        )
    else:
        placed = ranged.join(F.broadcast(_partition_offsets(ranged, F.col("_n"))), "_pid")
    within_part = (
        Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = placed.select(
        *[F.col(g).alias("_group") for g in groups],
        F.col(value_col).alias("_value"),
        (F.col("_offset") + F.coalesce(F.sum("_n").over(within_part), F.lit(0)) + F.lit(1))
        .cast("int")
        .alias(rank_col),
    )
    match = df[value_col].eqNullSafe(ranks["_value"])
    if within:
        match = match & df[within].eqNullSafe(ranks["_group"])
    return df.join(ranks, match).drop("_value", *(["_group"] if within else []))


def max_or_zero(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` as a lazy scalar, 0 when there is none."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)).cast("bigint")
