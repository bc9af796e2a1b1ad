"""Continuous shop jobs: daily revenue as lines arrive, and stock
allocation as orders arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_revenue
from ledgerloom.operators.copies import distinct_orders
from ledgerloom.operators.inventory import allocate_stock
from ledgerloom.operators.sales import with_running_total
from ledgerloom.streaming.sinks import (
    batch_path,
    for_each_batch,
    latest_per_key,
    read_batches,
    run,
    write_batch,
)
from ledgerloom.sources import stream_table


def track_daily_sales(
    spark: SparkSession,
    incoming: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep revenue per order date current as order lines arrive.

    Lines are de-duplicated on ``order_item_id`` (state keyed by the id),
    joined to the static orders and summed per date in streaming state. A
    late line updates its own day; the running total over days is computed
    when the result is read (``current_daily_sales``), over one row per day.
    """
    known = distinct_orders(orders).where(F.col("order_id").isNotNull()).select("order_id", "order_date")
    days = (
        stream_table(spark, incoming, "order_items", max_files_per_trigger)
        .dropDuplicates(["order_item_id"])
        .join(known, "order_id")
        .groupBy("order_date")
        .agg(F.sum(line_revenue()).cast("decimal(36,2)").alias("daily_sales"))
    )
    writer = days.writeStream.outputMode("update").foreachBatch(
        for_each_batch(lambda df, batch_id: write_batch(df, sink, batch_id))
    )
    run(writer, checkpoint, trigger)


def current_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    """Daily revenue and running total from the newest value of every day."""
    days = latest_per_key(read_batches(spark, sink, "order_date date, daily_sales decimal(36,2)"), "order_date")
    return with_running_total(days)


def _previous_stock(spark: SparkSession, versions: str, products: DataFrame, batch_id: int) -> DataFrame:
    """The stock version written by the newest batch before ``batch_id``,
    or the starting products when there is none."""
    for earlier in range(batch_id - 1, -1, -1):
        try:
            return spark.read.schema(products.schema).parquet(batch_path(versions, earlier))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return products


def allocate_arriving_orders(
    spark: SparkSession,
    incoming: str,
    products: DataFrame,
    items: DataFrame,
    stock_versions: str,
    outcomes_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Allocate stock to orders as they arrive, all or nothing per order.

    Each micro-batch's new order ids (de-duplicated across the stream) that
    have lines are allocated in order-id sequence against the stock version
    of the previous batch, and the next version is written under the
    batch's own id. A retried batch reads the same previous version and
    rewrites its own folder, so no order is subtracted twice.
    """
    arriving = (
        stream_table(spark, incoming, "shop_orders", max_files_per_trigger)
        .select("order_id")
        .where(F.col("order_id").isNotNull())
        .dropDuplicates(["order_id"])
    )

    def allocate(df: DataFrame, batch_id: int) -> None:
        # The batch's id range, as literals, reaches the line scan as a
        # pushed filter: files and row groups of other orders are skipped
        # when lines are stored roughly in order-id order.
        lo, hi = df.agg(F.min("order_id"), F.max("order_id")).first()
        lines = items.where(F.col("order_id").between(lo, hi))
        requests = df.join(lines.select("order_id").distinct(), "order_id", "left_semi")
        stock = _previous_stock(spark, stock_versions, products, batch_id)
        outcomes, after = allocate_stock(stock, lines, requests)
        write_batch(after, stock_versions, batch_id)
        write_batch(outcomes, outcomes_sink, batch_id)

    run(arriving.writeStream.outputMode("append").foreachBatch(for_each_batch(allocate)), checkpoint, trigger)


def allocation_outcomes(spark: SparkSession, outcomes_sink: str) -> DataFrame:
    """Every order outcome written by ``allocate_arriving_orders``."""
    return read_batches(spark, outcomes_sink, "order_id bigint, status string, reason string").drop("batch_id")
