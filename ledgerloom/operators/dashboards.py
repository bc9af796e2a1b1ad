"""Tables behind dashboards: sales by every choice of dimensions, and how
many users come back."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_partitions

DIMENSIONS = {"month": "month_start", "category": "category", "supplier": "supplier_id"}


def _in_every_level(lines: DataFrame, *kept: str) -> DataFrame:
    """Each row once per choice of dimensions, named by ``level``; the
    dimensions not chosen are NULL."""
    types = {column: lines.schema[column].dataType for column in DIMENSIONS.values()}
    levels = []
    for chosen in product((True, False), repeat=len(DIMENSIONS)):
        names = [name for name, used in zip(DIMENSIONS, chosen) if used]
        values = [
            (F.col(column) if used else F.lit(None).cast(types[column])).alias(column)
            for column, used in zip(DIMENSIONS.values(), chosen)
        ]
        levels.append(F.struct(F.lit("+".join(names) or "total").alias("level"), *values))
    return lines.select(*kept, F.explode(F.array(*levels)).alias("_at")).select(*kept, "_at.*")


def sales_cube(products: DataFrame, orders: DataFrame, items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Revenue, orders and buyers for every choice of month, category and
    supplier, with all subtotals.

    ``items`` and ``orders`` hold no repeated rows. ``level`` names the chosen
    dimensions, joined by ``+``, or is ``total``; the others are NULL. A NULL
    category or supplier is a value of its own, which ``level`` tells apart
    from a subtotal.

    All lines of an order meet in one of ``tasks`` partitions, which counts it
    once in each cell; buyers likewise. Only these counts are then added up,
    so no ids are shuffled for each level.
    """
    tasks = tasks or shuffle_partitions(items.sparkSession)
    month = F.trunc("order_date", "month").alias("month_start")
    dated = orders.where("order_id is not null and order_date is not null").select("order_id", "user_id", month)
    sold = items.select("order_id", "product_id", F.coalesce(F.expr("quantity * price"), F.lit(0)).alias("revenue"))
    lines = (
        sold.join(products.select("product_id", "category", "supplier_id"), "product_id")
        .repartition(tasks, "order_id")
        .join(dated.repartition(tasks, "order_id"), "order_id")
    )
    cell = ["level", *DIMENSIONS.values()]
    by_order = _in_every_level(lines, "order_id", "revenue").groupBy("order_id", *cell).agg(F.sum("revenue").alias("revenue"))
    bought = lines.where("user_id is not null").select("user_id", *DIMENSIONS.values())
    by_user = _in_every_level(bought.repartition(tasks, "user_id").distinct(), "user_id").distinct()
    counted = by_order.select(*cell, "revenue", F.lit(1).alias("orders"), F.lit(0).alias("buyers")).unionByName(
        by_user.select(*cell, F.lit(0).alias("revenue"), F.lit(0).alias("orders"), F.lit(1).alias("buyers"))
    )
    return counted.groupBy(*cell).agg(
        F.sum("revenue").cast("decimal(36,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("buyers").alias("buyers"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the users who first ordered in a month, how many order in each
    month from then to the last with any order.

    Orders without an id, user or date are left out; a user counts once a
    month, so repeated rows make no difference.
    """
    complete = orders.where("order_id is not null and user_id is not null and order_date is not null")
    # a user's months are at most those of the calendar
    users = complete.groupBy("user_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = (
        users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .checkpoint()
    )
    last = active.agg(F.max("order_month").alias("last")).scalar()
    cohorts = active.where("cohort_month = order_month").select(
        "cohort_month",
        F.col("active_users").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("order_month"),
    )
    full = cohorts.join(active, ["cohort_month", "order_month"], "left").fillna(0, ["active_users"])
    retention = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return full.select("cohort_month", "order_month", "cohort_size", "active_users", retention)
