"""Approximate distinct counts with bounded error and fixed memory.

Every partial aggregate is a sketch of bounded size, merged map-side and after
the shuffle, so a hot group costs no more memory than that. Repeated rows
never change an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.copies import distinct_orders


def approx_customer_count(customers: DataFrame, rsd: float = 0.02, buckets: int = 64) -> DataFrame:
    """Estimated number of distinct non-NULL customer ids, within 2%.

    Ids are split into ``buckets`` disjoint hash buckets, each gets its own
    small HyperLogLog++ sketch (``approx_count_distinct``, relative standard deviation ``rsd``), and
    the bucket estimates are summed. Independent bucket errors average out,
    so the total's relative deviation is about ``rsd / sqrt(buckets)``
    (0.25% by default), while every sketch stays small: one sketch at that
    accuracy would need tens of thousands of registers.
    """
    per_bucket = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy(F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).alias("_bucket"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("_estimate"))
    )
    return per_bucket.agg(F.coalesce(F.sum("_estimate"), F.lit(0)).cast("bigint").alias("total_customers"))


def approx_distinct_buyers_per_product(orders: DataFrame, items: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated distinct users who bought each product, within 10%.

    Lines join orders on ``order_id``; unknown orders and NULL users drop
    out. Each product gets a theta sketch of ``2**log_size`` hashes: it keeps
    every user's hash up to that number, so smaller counts are exact, and
    samples them beyond it with a relative standard deviation of
    ``2**(-log_size / 2)`` (1.6% by default).
    """
    buyers = distinct_orders(orders.select("order_id", "user_id")).where(
        F.col("order_id").isNotNull() & F.col("user_id").isNotNull()
    )
    lines = items.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return (
        lines.join(buyers, "order_id")
        .groupBy("product_id")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_size)).cast("bigint").alias("distinct_buyers"))
    )
