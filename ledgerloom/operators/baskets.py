"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_partitions


def products_bought_together(items: DataFrame, block_rows: int = 1024, tasks: int | None = None) -> DataFrame:
    """Every pair of products that some order holds, with order counts.

    Returns ``product_a`` < ``product_b``, ``orders_together``, ``orders_a``
    and ``orders_b``. Repeated lines of a product in an order count once;
    lines without an order or product are left out.

    Pairs are made by a join on the order. An order of n products is cut into
    blocks of about ``block_rows``, and each pair of blocks joins under a key
    of its own, so that no task makes all pairs of a large order. The pairs are
    made in ``tasks`` partitions and counted there before they are shuffled.
    """
    tasks = tasks or shuffle_partitions(items.sparkSession)
    held = items.where("order_id is not null and product_id is not null").select("order_id", "product_id")
    held = held.repartition(tasks, "order_id", "product_id").distinct().checkpoint()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    blocks = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = blocks.select("order_id", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks"))
    placed = held.join(blocks, "order_id").withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("block").alias("i"), other.alias("j"))
    second = placed.select("order_id", F.col("product_id").alias("product_b"), F.col("block").alias("j"), other.alias("i"))
    block_pair = ["order_id", "i", "j"]
    pairs = first.repartition(tasks, *block_pair).join(second.repartition(tasks, *block_pair), block_pair)
    pairs = pairs.where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        named = orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        counted = counted.join(named, f"product_{side}")
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")


def category_trends(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue of every category with its change on the month before.

    ``items`` and ``orders`` hold no repeated rows. Every category that sold
    has a row for each month from the first to the last with any sale.
    ``growth`` is the change over the sales of the month before, NULL when
    those are 0 or missing. NULL is a category of its own.
    """
    month = F.trunc("order_date", "month").alias("month_start")
    dated = orders.where("order_id is not null and order_date is not null").select("order_id", month)
    sold = items.select("order_id", "product_id", F.coalesce(F.expr("quantity * price"), F.lit(0)).alias("revenue"))
    # per product first, so that best sellers are summed before the join
    by_product = sold.join(dated, "order_id").groupBy("product_id", "month_start").agg(F.sum("revenue").alias("revenue"))
    monthly = by_product.join(products.select("product_id", "category"), "product_id")
    monthly = monthly.groupBy("category", "month_start").agg(F.sum("revenue").cast("decimal(36,2)").alias("sales")).checkpoint()
    span = monthly.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    every = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("interval 1 month")))
    calendar = monthly.select(F.col("category").alias("name")).distinct().select("name", every.alias("month"))
    same = calendar["name"].eqNullSafe(monthly["category"]) & (calendar["month"] == monthly["month_start"])
    total = F.coalesce("sales", F.lit(0)).cast("decimal(36,2)").alias("total_sales")
    full = calendar.join(monthly, same, "left").select(F.col("name").alias("category"), F.col("month").alias("month_start"), total)
    # one row per month in each window
    before = F.expr("lag(total_sales) over (partition by category order by month_start)")
    change = F.col("total_sales") - F.col("before")
    return full.withColumn("before", before).select(
        "category",
        "month_start",
        "total_sales",
        change.cast("decimal(37,2)").alias("sales_change"),
        (change.cast("double") / F.nullif(F.col("before").cast("double"), F.lit(0.0))).alias("growth"),
    )
