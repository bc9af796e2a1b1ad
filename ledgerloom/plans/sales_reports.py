"""Shop report jobs: read the tables under ``source`` and run one report.

Each ``*_SQL`` constant is the same report written in plain SQL over views
named after the tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import baskets, dashboards, forecast, sales, sketches
from ledgerloom.operators.copies import distinct_lines, distinct_orders
from ledgerloom.plans.sqlparts import DISTINCT_LINES as LINES
from ledgerloom.plans.sqlparts import DISTINCT_ORDERS as ORDERS
from ledgerloom.plans.sqlparts import half_up_mean
from ledgerloom.plans.versions import output_folder
from ledgerloom.session import tasks_for
from ledgerloom.sources import read_table


def _t(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


def sales_cube(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Sales for every choice of month, category and supplier, written with a
    folder per level, so that one level is read alone."""
    items = _t(spark, source, "order_items")
    tasks = tasks_for(items)
    cube = dashboards.sales_cube(
        _t(spark, source, "products"),
        distinct_orders(_t(spark, source, "shop_orders")),
        distinct_lines(items.repartition(tasks, "order_item_id")),
        tasks,
    )
    path = f"{output_folder(spark, 'sales_cube', out)}/sales_cube"
    cube.write.mode("errorifexists").partitionBy("level").parquet(path)
    return spark.read.schema(cube.schema).parquet(path).select(*cube.columns)


SALES_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month_start) = 0 THEN 'month' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(supplier_id) = 0 THEN 'supplier' END), ''), 'total') AS level,
  month_start, category, supplier_id, coalesce(SUM(quantity * price), 0) AS revenue,
  COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT user_id) AS buyers
FROM (
  SELECT date_trunc('month', o.order_date)::DATE AS month_start, p.category, p.supplier_id, i.quantity, i.price,
    order_id, o.user_id
  FROM {LINES} i JOIN {ORDERS} o USING (order_id) JOIN products p USING (product_id) WHERE o.order_date IS NOT NULL
)
GROUP BY CUBE (month_start, category, supplier_id)
"""


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return dashboards.customer_retention(_t(spark, source, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS order_month FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT user_id, MIN(order_month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
months AS (
  SELECT c.cohort_month, c.cohort_size, m.order_month
  FROM sizes c JOIN (SELECT unnest(generate_series((SELECT MIN(order_month) FROM active),
    (SELECT MAX(order_month) FROM active), INTERVAL 1 MONTH))::DATE AS order_month) m ON m.order_month >= c.cohort_month
)
SELECT m.cohort_month, m.order_month, m.cohort_size, COUNT(a.user_id) AS active_users,
  COUNT(a.user_id) / m.cohort_size AS retention
FROM months m LEFT JOIN (active JOIN cohorts USING (user_id)) a
  ON a.cohort_month = m.cohort_month AND a.order_month = m.order_month
GROUP BY m.cohort_month, m.order_month, m.cohort_size
"""


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    items = _t(spark, source, "order_items")
    return baskets.products_bought_together(items, tasks=tasks_for(items))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), orders AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
  any_value(oa.n) AS orders_a, any_value(ob.n) AS orders_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders oa ON oa.product_id = a.product_id JOIN orders ob ON ob.product_id = b.product_id
GROUP BY 1, 2
"""


def category_sales_trends(spark: SparkSession, source: str) -> DataFrame:
    return baskets.category_trends(
        _t(spark, source, "products"),
        distinct_orders(_t(spark, source, "shop_orders")),
        distinct_lines(_t(spark, source, "order_items")),
    )


CATEGORY_SALES_TRENDS_SQL = f"""
WITH sold AS (
  SELECT p.category, date_trunc('month', o.order_date)::DATE AS month_start, SUM(i.quantity * i.price) AS sales
  FROM {LINES} i JOIN {ORDERS} o USING (order_id) JOIN products p USING (product_id)
  WHERE o.order_date IS NOT NULL GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(MIN(month_start), MAX(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sold
), filled AS (
  SELECT c.category, m.month_start, CAST(COALESCE(s.sales, 0) AS DECIMAL(36,2)) AS total_sales
  FROM (SELECT DISTINCT category FROM sold) c CROSS JOIN months m
  LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.month_start = m.month_start
)
SELECT *, total_sales - lag(total_sales) OVER w AS sales_change,
  CAST(total_sales - lag(total_sales) OVER w AS DOUBLE) / NULLIF(CAST(lag(total_sales) OVER w AS DOUBLE), 0) AS growth
FROM filled WINDOW w AS (PARTITION BY category ORDER BY month_start)
"""


def products_by_category(spark: SparkSession, source: str) -> DataFrame:
    return sales.products_by_category(_t(spark, source, "products"))


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    return sales.customer_order_history(
        _t(spark, source, "shop_users"), _t(spark, source, "shop_orders"), _t(spark, source, "order_items")
    )


def orders_by_customer(spark: SparkSession, source: str, user_id: int = 1) -> DataFrame:
    return sales.orders_by_customer(
        _t(spark, source, "shop_orders"),
        _t(spark, source, "order_items"),
        _t(spark, source, "products"),
        user_id,
    )


def product_order_frequency(spark: SparkSession, source: str) -> DataFrame:
    return sales.product_order_frequency(_t(spark, source, "products"), _t(spark, source, "order_items"))


def low_stock_products(spark: SparkSession, source: str, threshold: int = 10) -> DataFrame:
    return sales.low_stock_products(_t(spark, source, "products"), threshold)


def top_category(spark: SparkSession, source: str, n: int = 1) -> DataFrame:
    return sales.top_category(_t(spark, source, "products"), _t(spark, source, "order_items"), n)


def order_product_listing(spark: SparkSession, source: str) -> DataFrame:
    return sales.order_product_listing(
        _t(spark, source, "shop_users"),
        _t(spark, source, "shop_orders"),
        _t(spark, source, "order_items"),
        _t(spark, source, "products"),
    )


def order_line_details(spark: SparkSession, source: str) -> DataFrame:
    return sales.order_line_details(
        _t(spark, source, "shop_orders"),
        _t(spark, source, "shop_users"),
        _t(spark, source, "order_items"),
        _t(spark, source, "products"),
    )


def supplier_products(spark: SparkSession, source: str) -> DataFrame:
    return sales.supplier_products(_t(spark, source, "suppliers"), _t(spark, source, "products"))


def supplier_sales(spark: SparkSession, source: str) -> DataFrame:
    return sales.supplier_sales(
        _t(spark, source, "suppliers"), _t(spark, source, "products"), _t(spark, source, "order_items")
    )


def never_ordered_products(spark: SparkSession, source: str) -> DataFrame:
    return sales.never_ordered_products(_t(spark, source, "products"), _t(spark, source, "order_items"))


def average_order_amount(spark: SparkSession, source: str) -> DataFrame:
    return sales.average_order_amount(
        _t(spark, source, "shop_users"), _t(spark, source, "shop_orders"), _t(spark, source, "order_items")
    )


def above_average_customers(spark: SparkSession, source: str) -> DataFrame:
    return sales.above_average_customers(
        _t(spark, source, "shop_users"), _t(spark, source, "shop_orders"), _t(spark, source, "order_items")
    )


def product_rank_in_category(spark: SparkSession, source: str) -> DataFrame:
    return sales.product_rank_in_category(_t(spark, source, "products"), _t(spark, source, "order_items"))


def daily_running_sales(spark: SparkSession, source: str) -> DataFrame:
    return sales.daily_running_sales(_t(spark, source, "shop_orders"), _t(spark, source, "order_items"))


def top_customers(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    return sales.top_customers(
        _t(spark, source, "shop_users"),
        _t(spark, source, "shop_orders"),
        _t(spark, source, "order_items"),
        n,
    )


def sales_report(
    spark: SparkSession,
    source: str,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
    as_of: str | None = None,
) -> DataFrame:
    return sales.sales_report(
        _t(spark, source, "shop_orders"),
        _t(spark, source, "order_items"),
        _t(spark, source, "products"),
        start,
        end,
        as_of,
    )


def monthly_sales_reports(spark: SparkSession, source: str) -> DataFrame:
    return sales.monthly_sales_reports(
        _t(spark, source, "shop_orders"), _t(spark, source, "order_items"), _t(spark, source, "products")
    )


def active_products(spark: SparkSession, source: str) -> DataFrame:
    return sales.active_products(_t(spark, source, "products"))


def approx_distinct_buyers_per_product(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_distinct_buyers_per_product(
        _t(spark, source, "shop_orders"), _t(spark, source, "order_items")
    )


def inventory_demand_forecast(
    spark: SparkSession, source: str, cutoff: str = "2024-12-04", horizon_end: str = "2024-12-31"
) -> DataFrame:
    """Daily units per product for the days from ``cutoff`` to ``horizon_end``,
    trained only on orders dated before ``cutoff``."""
    return forecast.demand_forecast(
        _t(spark, source, "shop_orders"), _t(spark, source, "order_items"), cutoff, horizon_end
    )


def supplier_restock_plan(
    spark: SparkSession, source: str, cutoff: str = "2024-12-04", horizon_end: str = "2024-12-31"
) -> DataFrame:
    """Per supplier, products whose forecast demand over the horizon exceeds stock."""
    return forecast.restock_plan(
        _t(spark, source, "suppliers"),
        _t(spark, source, "products"),
        _t(spark, source, "shop_orders"),
        _t(spark, source, "order_items"),
        cutoff,
        horizon_end,
    )


def user_spend_summary(spark: SparkSession, source: str) -> DataFrame:
    return sales.user_spend_summary(
        _t(spark, source, "shop_users"), _t(spark, source, "shop_orders"), _t(spark, source, "order_items")
    )


_REVENUE = "oi.quantity * oi.price"
_LIST_VALUE = "oi.quantity * p.price"
_USER_LINES = f"""
shop_users u JOIN {ORDERS} o ON u.user_id = o.user_id JOIN {LINES} oi ON o.order_id = oi.order_id
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT product_name, category, stock_quantity FROM products
ORDER BY category ASC NULLS LAST, stock_quantity DESC NULLS FIRST
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT u.user_id, u.username, o.order_id, o.order_date,
  CAST(SUM({_REVENUE}) AS DECIMAL(36,2)) AS order_total
FROM {_USER_LINES}
GROUP BY u.user_id, u.username, o.order_id, o.order_date
ORDER BY o.order_date DESC NULLS FIRST
"""

ORDERS_BY_CUSTOMER_SQL = f"""
SELECT o.order_id, o.order_date, p.product_name, oi.quantity,
  CAST({_LIST_VALUE} AS DECIMAL(26,2)) AS total_amount
FROM {ORDERS} o JOIN {LINES} oi ON o.order_id = oi.order_id
JOIN products p ON oi.product_id = p.product_id
WHERE o.user_id = 1
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, product_name, stock_quantity FROM products
WHERE stock_quantity < 10 ORDER BY stock_quantity ASC
"""

TOP_CATEGORY_SQL = f"""
SELECT p.category, CAST(SUM({_REVENUE}) AS DECIMAL(36,2)) AS total_sales
FROM products p JOIN {LINES} oi ON p.product_id = oi.product_id
GROUP BY p.category ORDER BY total_sales DESC NULLS FIRST, p.category ASC NULLS LAST LIMIT 1
"""

ORDER_PRODUCT_LISTING_SQL = f"""
SELECT o.order_id, u.user_id, oi.product_id, p.category, p.product_name
FROM {_USER_LINES} JOIN products p ON oi.product_id = p.product_id
ORDER BY u.user_id
"""

SUPPLIER_PRODUCTS_SQL = """
SELECT s.supplier_id, s.name AS supplier_name, p.product_id, p.product_name
FROM suppliers s JOIN products p ON s.supplier_id = p.supplier_id
ORDER BY s.name ASC NULLS LAST, p.product_name ASC NULLS LAST
"""

NEVER_ORDERED_PRODUCTS_SQL = """
SELECT p.product_name, p.category FROM products p
WHERE p.product_id NOT IN (SELECT product_id FROM order_items)
"""

AVERAGE_ORDER_AMOUNT_SQL = f"""
WITH ot AS (SELECT order_id, SUM(quantity * price) AS total FROM {LINES} l GROUP BY order_id)
SELECT u.user_id, u.username, {half_up_mean('ot.total', 'DECIMAL(38,6)')} AS average_order_amount
FROM shop_users u JOIN {ORDERS} o ON u.user_id = o.user_id JOIN ot ON ot.order_id = o.order_id
GROUP BY u.user_id, u.username ORDER BY average_order_amount DESC NULLS FIRST
"""

ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH s AS (
  SELECT u.user_id, SUM({_REVENUE}) AS total_spend FROM {_USER_LINES} GROUP BY u.user_id
)
SELECT user_id, CAST(total_spend AS DECIMAL(36,2)) AS total_spend FROM s
WHERE total_spend * (SELECT COUNT(total_spend) FROM s) > (SELECT SUM(total_spend) FROM s)
"""

PRODUCT_RANK_IN_CATEGORY_SQL = f"""
WITH t AS (
  SELECT p.product_id, p.product_name, p.category, SUM({_REVENUE}) AS total_sale
  FROM {LINES} oi JOIN products p ON oi.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category
)
SELECT product_name, category,
  CAST(rank() OVER (PARTITION BY category ORDER BY total_sale DESC NULLS FIRST) AS INTEGER) AS rank
FROM t
"""

DAILY_RUNNING_SALES_SQL = f"""
WITH d AS (
  SELECT o.order_date, SUM({_REVENUE}) AS daily
  FROM {ORDERS} o JOIN {LINES} oi ON o.order_id = oi.order_id GROUP BY o.order_date
)
SELECT order_date, CAST(daily AS DECIMAL(36,2)) AS daily_sales,
  CAST(SUM(daily) OVER (ORDER BY order_date ASC NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM d ORDER BY order_date ASC NULLS LAST
"""

_REPORT_MEASURES = f"""
  CAST(SUM({_LIST_VALUE}) AS DECIMAL(36,2)) AS total_sales,
  CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
  {half_up_mean(_LIST_VALUE, 'DECIMAL(30,6)')} AS average_order_value
"""

MONTHLY_SALES_REPORTS_SQL = f"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, {_REPORT_MEASURES}
FROM {ORDERS} o JOIN {LINES} oi ON o.order_id = oi.order_id
JOIN products p ON oi.product_id = p.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
"""

ACTIVE_PRODUCTS_SQL = "SELECT * FROM products WHERE stock_quantity > 0"

USER_SPEND_SUMMARY_SQL = f"""
WITH ot AS (SELECT order_id, SUM(quantity * price) AS total FROM {LINES} l GROUP BY order_id),
s AS (
  SELECT u.user_id, u.username, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
    CAST(SUM(ot.total) AS DECIMAL(36,2)) AS total_spent,
    {half_up_mean('ot.total', 'DECIMAL(38,6)')} AS average_order_amount
  FROM shop_users u JOIN {ORDERS} o ON u.user_id = o.user_id JOIN ot ON ot.order_id = o.order_id
  GROUP BY u.user_id, u.username
)
SELECT user_id, username, order_count, total_spent, average_order_amount,
  CAST(rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS INTEGER) AS spend_rank
FROM s
"""
