"""Daily demand forecast per product from order history.

The forecast for every day of the horizon is the product's expected daily
demand: its mean daily units over the year before the cutoff, days without
sales included. Most products sell on few days, where a median would say
that nothing ever sells and a short window would miss most sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.copies import distinct_lines, distinct_orders


def mean_daily_units(
    orders: DataFrame, items: DataFrame, cutoff: str, window_days: int = 365
) -> DataFrame:
    """``product_id, units``: the mean daily units of each product sold
    before ``cutoff``, over the ``window_days`` days before it.

    Units are the positive line quantities; non-positive or NULL quantities
    add nothing. One aggregation gives both the products and their units, and
    a best-selling product is one row per map task in the shuffle.
    """
    start = (dt.date.fromisoformat(cutoff) - dt.timedelta(days=window_days)).isoformat()
    dated = distinct_orders(orders.select("order_id", "order_date")).where(
        F.col("order_id").isNotNull() & (F.col("order_date") < F.lit(cutoff).cast("date"))
    )
    lines = distinct_lines(items.select("order_item_id", "order_id", "product_id", "quantity")).where(
        F.col("product_id").isNotNull()
    )
    sold = (F.col("order_date") >= F.lit(start).cast("date")) & (F.col("quantity") > 0)
    units = F.sum(F.when(sold, F.col("quantity").cast("bigint")).otherwise(F.lit(0)))
    return lines.join(dated, "order_id").groupBy("product_id").agg((units / F.lit(float(window_days))).alias("units"))


def demand_forecast(
    orders: DataFrame,
    items: DataFrame,
    cutoff: str = "2024-12-04",
    horizon_end: str = "2024-12-31",
    window_days: int = 365,
) -> DataFrame:
    """Forecast daily units for each product sold before ``cutoff``, for every
    day from ``cutoff`` to ``horizon_end``: ``product_id, forecast_date, units``."""
    horizon = F.sequence(F.lit(cutoff).cast("date"), F.lit(horizon_end).cast("date"))
    return mean_daily_units(orders, items, cutoff, window_days).select(
        "product_id", F.explode(horizon).alias("forecast_date"), "units"
    )


def restock_plan(
    suppliers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    cutoff: str = "2024-12-04",
    horizon_end: str = "2024-12-31",
    window_days: int = 365,
) -> DataFrame:
    """Per supplier, the products whose forecast demand from ``cutoff`` to
    ``horizon_end`` exceeds their stock, with the shortfall.

    ``forecast_units`` is the mean daily units times the days of the
    horizon (both ends included); a NULL or negative stock counts as nothing on hand.
    Products of no known supplier are left out. The forecast is one row per
    product, so the joins with the catalogue and the supplier list see one
    row per product and per supplier.
    """
    days = (dt.date.fromisoformat(horizon_end) - dt.date.fromisoformat(cutoff)).days + 1
    demand = mean_daily_units(orders, items, cutoff, window_days).select(
        "product_id", (F.col("units") * F.lit(float(max(days, 0)))).alias("forecast_units")
    )
    on_hand = F.greatest(F.col("stock_quantity").cast("double"), F.lit(0.0))
    return (
        products.where(F.col("supplier_id").isNotNull())
        .select("product_id", "product_name", "stock_quantity", "supplier_id")
        .join(demand, "product_id")
        .where(F.col("forecast_units") > on_hand)
        .join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            "product_id",
            "product_name",
            "stock_quantity",
            "forecast_units",
            (F.col("forecast_units") - on_hand).alias("shortfall"),
        )
    )
