"""Shop change jobs: stock allocation, sign-ups, catalogue appends, deletes
and the name-ordered product layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import changes, inventory
from ledgerloom.plans.versions import TableVersion, output_folder, write_version
from ledgerloom.sources import read_table
from ledgerloom.session import shuffle_partitions


def _allocate(version: TableVersion) -> tuple[DataFrame, DataFrame]:
    """Outcome per order and the products after it, both written."""
    items = version.read("order_items")
    requests = inventory.stock_requests(version.read("shop_orders"), items)
    outcomes, products = inventory.allocate_stock(version.read("products"), items, requests)
    return version.write(outcomes, "outcomes"), version.replace(products, "products")


def update_stock(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Allocate stock to every order that has lines, in ascending order id.

    Writes ``products`` (stock after all accepted orders) and ``outcomes``
    into a new run folder, so a rerun never subtracts an order twice.
    """
    version = TableVersion(spark, source, "update_stock", out)
    outcomes, _ = _allocate(version)
    version.publish()
    return outcomes


def fulfil_orders(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Serve all orders from stock in ascending order id and report what was
    allocated, refused and lost per product.

    The new version has the stock left; refused orders are written as
    ``refused`` with their reason. A rerun starts from the same stock again.
    """
    version = TableVersion(spark, source, "fulfil_orders", out)
    items = version.read("order_items")
    outcomes, products = _allocate(version)
    version.write(outcomes.where("status = 'rejected'"), "refused")
    report = version.write(inventory.fulfilment(products, items, outcomes), "report")
    version.publish()
    return report


def add_customers(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Insert sign-up requests unless the username is taken; appends users."""
    version = TableVersion(spark, source, "add_customers", out)
    judged = version.write(
        changes.add_customers(
            read_table(spark, source, "shop_users"), read_table(spark, source, "signup_requests")
        ),
        "outcomes",
    )
    version.append(
        judged.where(F.col("status") == "inserted").select("user_id", "username", "email"),
        "shop_users",
    )
    version.publish()
    return judged.select("seq", "status", "user_id")


def add_products(
    spark: SparkSession, source: str, requests: DataFrame, out: str | None = None
) -> DataFrame:
    """Append catalogue products with explicit ids from ``requests``
    (``seq`` plus the six product columns)."""
    version = TableVersion(spark, source, "add_products", out)
    judged = version.write(
        changes.add_products(
            read_table(spark, source, "products"), read_table(spark, source, "suppliers"), requests
        ),
        "outcomes",
    )
    version.append(
        judged.where(F.col("status") == "accepted").select(
            "product_id", "product_name", "category", "price", "stock_quantity", "supplier_id"
        ),
        "products",
    )
    version.publish()
    return judged.select("seq", "status", "reason")


def delete_orders(
    spark: SparkSession, source: str, condition: Column | None = None, out: str | None = None
) -> DataFrame:
    """Delete orders matching ``condition`` (default: NULL order id)."""
    version = TableVersion(spark, source, "delete_orders", out)
    left = version.replace(changes.delete_orders(read_table(spark, source, "shop_orders"), condition), "shop_orders")
    version.publish()
    return left


def cluster_products_by_name(
    spark: SparkSession, source: str, out: str | None = None, files: int | None = None
) -> DataFrame:
    """Write products ordered by name, one name range per file.

    Range partitioning on ``product_name`` (NULLs last) gives each file a
    name range that overlaps no other file's, and sorting inside each file
    makes Parquet's per-file and per-row-group min/max statistics tight, so
    a filter on one name skips every file whose range excludes it.
    """
    folder = output_folder(spark, "cluster_products_by_name", out)
    products = read_table(spark, source, "products")
    by_name = F.col("product_name").asc_nulls_last()
    laid_out = products.repartitionByRange(files or shuffle_partitions(spark), by_name).sortWithinPartitions(
        by_name, "product_id"
    )
    return write_version(laid_out, folder, "products")



ADD_CUSTOMERS_SQL = """
WITH firsts AS (
  SELECT username, MIN(seq) AS seq FROM signup_requests
  WHERE username IS NOT NULL GROUP BY username
),
inserted AS (
  SELECT seq FROM firsts
  WHERE username NOT IN (SELECT username FROM shop_users WHERE username IS NOT NULL)
  UNION ALL
  SELECT seq FROM signup_requests WHERE username IS NULL
),
numbered AS (
  SELECT seq, (SELECT COALESCE(MAX(user_id), 0) FROM shop_users)
              + row_number() OVER (ORDER BY seq) AS user_id
  FROM inserted
)
SELECT r.seq, CASE WHEN n.user_id IS NOT NULL THEN 'inserted' ELSE 'skipped' END AS status,
  CAST(n.user_id AS BIGINT) AS user_id
FROM signup_requests r LEFT JOIN numbered n ON r.seq = n.seq
"""

DELETE_ORDERS_SQL = "SELECT * FROM shop_orders WHERE NOT COALESCE(order_id IS NULL, false)"

CLUSTER_PRODUCTS_BY_NAME_SQL = "SELECT * FROM products"
