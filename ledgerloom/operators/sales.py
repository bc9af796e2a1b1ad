"""Shop reports: revenue, customers, suppliers and the catalogue.

Revenue is ``quantity * order_items.price`` unless a report says catalogue
price. Lines are de-duplicated by ``order_item_id`` and orders by whole row.
Revenue reports aggregate lines per order or per product *before* joining
orders, users or products, so a best-selling product or a heavy buyer is
absorbed by map-side partial aggregation and each join sees one row per
order or product. Sorted listings add the row's ids as trailing sort keys so
that range partitioning can split a hot user or order across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_revenue
from ledgerloom.operators.copies import distinct_lines, distinct_orders
from ledgerloom.operators.ordering import descending_rank

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "price",
    "stock_quantity",
    "supplier_id",
]


def _order_totals(items: DataFrame) -> DataFrame:
    """Revenue per order id (NULL when every line's revenue is NULL)."""
    return (
        distinct_lines(
            items.where(F.col("order_id").isNotNull()).select(
                "order_item_id", "order_id", "quantity", "price"
            )
        )
        .groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("order_total"))
    )


def _product_totals(items: DataFrame) -> DataFrame:
    """Revenue and line count per product id."""
    return (
        distinct_lines(
            items.where(F.col("product_id").isNotNull()).select(
                "order_item_id", "product_id", "quantity", "price"
            )
        )
        .groupBy("product_id")
        .agg(F.sum(line_revenue()).alias("total_sale"), F.count(F.lit(1)).alias("order_count"))
    )


def _known_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return distinct_orders(orders).where(F.col("order_id").isNotNull()).select("order_id", *columns)


def _user_order_totals(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order row with a known user and at least one line."""
    return (
        _order_totals(items)
        .join(_known_orders(orders, "user_id", "order_date"), "order_id")
        .join(users.select("user_id", "username"), "user_id")
    )


def _user_spend(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Total spend per user with at least one joined line."""
    per_user = (
        _order_totals(items)
        .join(_known_orders(orders, "user_id").where(F.col("user_id").isNotNull()), "order_id")
        .groupBy("user_id")
        .agg(F.sum("order_total").cast("decimal(36,2)").alias("total_spend"))
    )
    return per_user.join(users.select("user_id", "username"), "user_id")


def products_by_category(products: DataFrame) -> DataFrame:
    """Catalogue by category (NULL last), then stock descending (NULL first)."""
    return products.select("product_name", "category", "stock_quantity").orderBy(
        F.col("category").asc_nulls_last(),
        F.col("stock_quantity").desc_nulls_first(),
        F.col("product_name").asc_nulls_last(),
    )


def customer_order_history(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order of a known user with its total revenue, newest first."""
    return (
        _user_order_totals(users, orders, items)
        .select(
            "user_id",
            "username",
            "order_id",
            "order_date",
            F.col("order_total").cast("decimal(36,2)").alias("order_total"),
        )
        .orderBy(F.col("order_date").desc_nulls_first(), "order_id", "user_id")
    )


def orders_by_customer(
    orders: DataFrame, items: DataFrame, products: DataFrame, user_id: int = 1
) -> DataFrame:
    """One user's order lines priced at the catalogue price."""
    own = _known_orders(orders, "order_date", "user_id").where(F.col("user_id") == F.lit(user_id))
    # only the user's lines reach the shuffle that removes repeats
    lines = distinct_lines(
        items.select("order_item_id", "order_id", "product_id", "quantity").join(
            own.select("order_id"), "order_id", "left_semi"
        )
    )
    catalogue = products.select("product_id", "product_name", F.col("price").alias("list_price"))
    return (
        lines.join(own, "order_id")
        .join(catalogue, "product_id")
        .select(
            "order_id",
            "order_date",
            "product_name",
            "quantity",
            (F.col("quantity") * F.col("list_price")).alias("total_amount"),
        )
    )


def product_order_frequency(products: DataFrame, items: DataFrame) -> DataFrame:
    """Lines per product (not units, not orders), most first."""
    return (
        _product_totals(items)
        .join(products.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "order_count")
        .orderBy(F.col("order_count").desc(), "product_id")
    )


def low_stock_products(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products with stock strictly below ``threshold``, lowest first."""
    return (
        products.where(F.col("stock_quantity") < threshold)
        .select("product_id", "product_name", "stock_quantity")
        .orderBy("stock_quantity", "product_id")
    )


def _category_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    return (
        _product_totals(items)
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("total_sale").cast("decimal(36,2)").alias("total_sales"))
    )


def top_category(products: DataFrame, items: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` categories with the most revenue."""
    return (
        _category_sales(products, items)
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("category").asc_nulls_last())
        .limit(n)
    )


def order_product_listing(
    users: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per line of a known order, user and product, by user."""
    lines = distinct_lines(items.select("order_item_id", "order_id", "product_id"))
    return (
        lines.join(_known_orders(orders, "user_id"), "order_id")
        .join(users.select("user_id"), "user_id")
        .join(products.select("product_id", "category", "product_name"), "product_id")
        .orderBy("user_id", "order_id", "order_item_id")
        .select("order_id", "user_id", "product_id", "category", "product_name")
    )


def order_line_details(
    orders: DataFrame, users: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalised order lines with user, product and line revenue, by order."""
    lines = distinct_lines(
        items.select("order_item_id", "order_id", "product_id", "quantity", "price")
    )
    return (
        lines.join(_known_orders(orders, "user_id", "order_date"), "order_id")
        .join(users.select("user_id", "username"), "user_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .orderBy("order_id", "order_item_id")
        .select(
            "order_id",
            "order_date",
            "user_id",
            "username",
            "product_id",
            "product_name",
            "quantity",
            "price",
            line_revenue().alias("total_amount"),
        )
    )


def supplier_products(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Products of each known supplier, by supplier name then product name."""
    return (
        products.select("product_id", "product_name", "supplier_id")
        .join(suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id")
        .orderBy(
            F.col("supplier_name").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(),
            "product_id",
        )
        .select("supplier_id", "supplier_name", "product_id", "product_name")
    )


def supplier_sales(suppliers: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per supplier, largest first (NULL first)."""
    per_supplier = (
        _product_totals(items)
        .join(products.select("product_id", "supplier_id"), "product_id")
        .groupBy("supplier_id")
        .agg(F.sum("total_sale").cast("decimal(36,2)").alias("total_sales"))
    )
    return (
        per_supplier.join(
            suppliers.select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id"
        )
        .select("supplier_id", "supplier_name", "total_sales")
        .orderBy(F.col("total_sales").desc_nulls_first(), "supplier_id")
    )


def never_ordered_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products on no order line, under ``NOT IN`` rules.

    One NULL ``product_id`` among the lines empties the result. Instead of
    the null-aware anti-join Spark would plan for ``NOT IN`` (which
    broadcasts the line side), this anti-joins the distinct ordered ids and
    filters on a scalar that says whether any line has a NULL id.
    """
    ordered = items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    has_null_id = items.agg(
        F.max(F.col("product_id").isNull().cast("int")).alias("has_null_id")
    ).scalar()
    return (
        products.select("product_id", "product_name", "category")
        .join(ordered, "product_id", "left_anti")
        .where(F.coalesce(has_null_id, F.lit(0)) == 0)
        .select("product_name", "category")
    )


def average_order_amount(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each user's mean order total, highest first (NULL first)."""
    return (
        _user_order_totals(users, orders, items)
        .groupBy("user_id", "username")
        .agg(F.avg("order_total").alias("average_order_amount"))
        .orderBy(F.col("average_order_amount").desc_nulls_first(), "user_id")
    )


def above_average_customers(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Users whose spend is strictly above the mean spend of buying users.

    The comparison ``spend * n > sum`` is exact; comparing with a rounded
    mean could misjudge a spend within a rounding step of the mean. The
    per-user spend is checkpointed once; the sum and count come from one
    aggregate row over it, so the spend pipeline runs a single time.
    """
    spend = _user_spend(users, orders, items).select("user_id", "total_spend").checkpoint()
    stats = spend.agg(
        F.sum("total_spend").alias("spend_sum"), F.count("total_spend").alias("spend_n")
    )
    spend_sum = stats.select("spend_sum").scalar()
    spend_n = stats.select("spend_n").scalar()
    return spend.where(F.col("total_spend") * spend_n > spend_sum).select("user_id", "total_spend")


def product_rank_in_category(products: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue rank of each sold product within its category, with gaps.

    Ranked through range partitioning on (category, revenue) rather than a
    window partitioned by category, so one large category is not one task.
    """
    ranked = _product_totals(items).join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    return descending_rank(ranked, "total_sale", "rank", within="category").select(
        "product_name", "category", "rank"
    )


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order date (NULL date is one row)."""
    return (
        _order_totals(items)
        .join(_known_orders(orders, "order_date"), "order_id")
        .groupBy("order_date")
        .agg(F.sum("order_total").cast("decimal(36,2)").alias("daily_sales"))
    )


def with_running_total(days: DataFrame) -> DataFrame:
    """Add the running total over dates, NULL date last.

    The window has no partition key, but it runs on one row per date, which
    is bounded by the calendar, not by the data volume.
    """
    over_dates = Window.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "order_date",
        "daily_sales",
        F.sum("daily_sales").over(over_dates).cast("decimal(38,2)").alias("running_total"),
    ).orderBy(F.col("order_date").asc_nulls_last())


def daily_running_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per order date and its running total over dates."""
    return with_running_total(daily_sales(orders, items))


def top_customers(users: DataFrame, orders: DataFrame, items: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` users who spent the most (NULL first), ties by user id."""
    return (
        _user_spend(users, orders, items)
        .select("user_id", "username", F.col("total_spend").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("user_id").asc())
        .limit(n)
    )


def _catalogue_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    lines = distinct_lines(items.select("order_item_id", "order_id", "product_id", "quantity"))
    catalogue = products.select("product_id", F.col("price").alias("list_price"))
    return lines.join(orders, "order_id").join(catalogue, "product_id").withColumn(
        "line_value", F.col("quantity") * F.col("list_price")
    )


def _report_measures() -> list:
    return [
        F.sum("line_value").alias("total_sales"),
        F.countDistinct("order_id").alias("total_orders"),
        F.avg("line_value").alias("average_order_value"),
    ]


def sales_report(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
    as_of: str | None = None,
) -> DataFrame:
    """Totals at catalogue price for orders dated within ``[start, end]``.

    One row, or none when no line is selected. ``average_order_value`` is
    the mean line value. ``as_of`` defaults to the current date.
    """
    report_date = F.lit(as_of).cast("date") if as_of else F.current_date()
    selected = _known_orders(orders, "order_date").where(
        F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return (
        _catalogue_lines(selected, items, products)
        .groupBy(report_date.alias("report_date"))
        .agg(*_report_measures())
    )


def monthly_sales_reports(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue-price sales report for every calendar month with lines."""
    dated = _known_orders(orders, "order_date").where(F.col("order_date").isNotNull())
    return (
        _catalogue_lines(dated, items, products)
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(*_report_measures())
    )


def active_products(products: DataFrame, view_name: str | None = "active_products") -> DataFrame:
    """Products with stock above 0, registered as a temporary view."""
    view = products.where(F.col("stock_quantity") > 0).select(*PRODUCT_COLUMNS)
    if view_name:
        view.createOrReplaceTempView(view_name)
    return view


def user_spend_summary(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per user: orders, total spend, mean order total and spend rank."""

    per_user = (
        _user_order_totals(users, orders, items)
        .groupBy("user_id", "username")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("order_total").cast("decimal(36,2)").alias("total_spent"),
            F.avg("order_total").alias("average_order_amount"),
        )
    )
    return descending_rank(per_user, "total_spent", "spend_rank").select(
        "user_id", "username", "order_count", "total_spent", "average_order_amount", "spend_rank"
    )
