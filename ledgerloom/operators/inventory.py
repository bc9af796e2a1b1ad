"""All-or-nothing stock allocation of orders in order-id sequence.

An order is accepted only if every product it names still has stock for the
order's summed demand; otherwise it changes nothing. Orders span products,
so no single key partitions the work, and a rejected order must not consume
stock for later ones. The allocation therefore cuts the orders into blocks of
neighbouring ids and judges all blocks at once, in rounds. A block's task
walks its orders in sequence and knows for each product

* what is left after the earlier orders that are already accepted;
* what the earlier orders that are still open could take of that.

An order is rejected when it cannot fit whatever the open orders do, and
accepted when it fits whatever they do. Nothing before the first block is
open, so every round decides at least one block; in practice it decides about
half of all open orders. Only open orders go on to the next round, where
neighbouring blocks that have become small are joined. Each round is a
checkpoint, so lineage stays short and an executor loss replays one round only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerloom.operators.copies import distinct_orders
from ledgerloom.session import shuffle_partitions, tasks_for

ACCEPTED, REJECTED = "accepted", "rejected"
BAD_QUANTITY, INSUFFICIENT_STOCK = "bad_quantity", "insufficient_stock"

# What a round says: an order's demand of a product that is still open, what
# the orders accepted in a block take of a product, or why an order is rejected.
OPEN, TAKEN = "open", "taken"
_JUDGED = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("demand", LongType()),
        StructField("free", LongType()),
        StructField("block", IntegerType()),
        StructField("verdict", StringType()),
    ]
)


def stock_requests(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One request per distinct non-NULL order id of ``orders`` that has a line."""
    with_lines = items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        distinct_orders(orders.select("order_id"))
        .where(F.col("order_id").isNotNull())
        .join(with_lines, "order_id", "left_semi")
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines that name an order and a product, each once. Copies share their
    order id, so lines that are spread by order are not moved again."""
    named = F.col("product_id").isNotNull() & F.col("order_id").isNotNull()
    return lines.where(named).dropDuplicates(["order_id", "order_item_id"])


def _walk_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the orders of one block, given in ascending order id."""
    schema = to_arrow_schema(_JUDGED)
    taken, wanted = defaultdict(int), defaultdict(int)
    block, out = None, []

    def judged() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    def rows() -> Iterator[tuple]:
        nonlocal block
        for batch in batches:
            if batch.num_rows:
                block = batch.column("block")[0].as_py()
                names = ("order_id", "product_id", "demand", "free", "rivals")
                yield from zip(*(batch.column(n).to_numpy(zero_copy_only=False).tolist() for n in names))

    for order, pairs in groupby(rows(), itemgetter(0)):
        pairs = list(pairs)
        reason, certain = None, True
        for _, product, demand, free, rivals in pairs:
            if demand == 0:
                reason = BAD_QUANTITY
                break
            left = free - taken[product]
            if left < demand:
                reason = INSUFFICIENT_STOCK
            elif left - rivals - wanted[product] < demand:
                certain = False
        if reason:
            out.append((order, None, None, None, block, reason))
        elif certain:
            for _, product, demand, _, _ in pairs:
                taken[product] += demand
        else:
            for _, product, demand, free, _ in pairs:
                out.append((order, product, demand, free - taken[product], block, OPEN))
                wanted[product] += demand
        if len(out) >= 10_000:
            yield judged()
            out = []
    out += [(None, product, demand, None, block, TAKEN) for product, demand in taken.items() if demand]
    if out:
        yield judged()


def _joined_blocks(judged: DataFrame, blocks: int, block_rows: int) -> tuple[list[int], bool]:
    """The next block of each of the ``blocks``, and whether any pair is open.

    Neighbours are joined while they have at most ``block_rows`` open pairs.
    """
    still_open = dict(judged.where(F.col("verdict") == OPEN).groupBy("block").count().collect())
    joined, block, held = [], 0, 0
    for old in range(blocks):
        rows = still_open.get(old, 0)
        if held and held + rows > block_rows:
            block, held = block + 1, 0
        held += rows
        joined.append(block)
    return joined, bool(still_open)


def _judge(judged: DataFrame, joined: list[int]) -> DataFrame:
    """One more round over the pairs that ``judged`` leaves open."""
    is_open = F.col("verdict") == OPEN
    next_block = F.lit(joined)[F.col("block")]
    sums = (
        judged.where(is_open | (F.col("verdict") == TAKEN))
        .groupBy("product_id", "block")
        .agg(
            F.sum(F.when(is_open, F.col("demand"))).alias("_open"),
            F.sum(F.when(~is_open, F.col("demand"))).alias("_taken"),
        )
        .withColumn("_next", next_block)
    )
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_next = product.orderBy("_next").rangeBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "product_id",
        "block",
        F.coalesce(F.sum("_taken").over(earlier), F.lit(0)).alias("_taken"),
        F.coalesce(F.sum("_open").over(earlier_next), F.lit(0)).alias("rivals"),
    )
    return (
        judged.where(is_open)
        .join(before, ["product_id", "block"])
        .select(
            "order_id",
            "product_id",
            "demand",
            (F.col("free") - F.col("_taken")).alias("free"),
            "rivals",
            next_block.alias("block"),
        )
        .repartitionById(joined[-1] + 1, "block")
        .sortWithinPartitions("order_id")
        .mapInArrow(_walk_orders, _JUDGED)
    )


def fulfilment(products: DataFrame, items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What the orders of one allocation run took from each product.

    ``products`` has the stock after the run. Returns ``units_allocated``,
    ``units_refused`` (positive quantities of refused orders), their
    ``lost_revenue`` (a NULL price adds nothing) and ``closing_stock`` for
    every product.
    """
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "price")
    lines = _distinct_lines(lines.repartition(shuffle_partitions(items.sparkSession), "order_id"))
    lines = lines.join(outcomes.select("order_id", "status"), "order_id")
    served, refused = "status = 'accepted'", "status = 'rejected' and quantity > 0"
    sums = lines.groupBy("product_id").agg(
        F.expr(f"sum(case when {served} then quantity end)").alias("units_allocated"),
        F.expr(f"sum(case when {refused} then quantity end)").alias("units_refused"),
        F.expr(f"sum(case when {refused} then quantity * price end)").cast("decimal(36,2)").alias("lost_revenue"),
    )
    return (
        products.select("product_id", F.col("stock_quantity").alias("closing_stock"))
        .join(sums, "product_id", "left")
        .select(
            "product_id",
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("units_allocated", "units_refused")),
            F.coalesce("lost_revenue", F.lit(0)).cast("decimal(36,2)").alias("lost_revenue"),
            "closing_stock",
        )
    )


def allocate_stock(
    products: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    block_rows: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Allocate stock to ``requests`` (column ``order_id``) in ascending order id.

    Returns ``(outcomes, products_after)``: ``order_id, status, reason`` per
    request, and ``products`` with ``stock_quantity`` lowered by the demand
    of accepted orders. An order with a NULL or non-positive line quantity
    is ``bad_quantity``; one that does not fit is ``insufficient_stock``.
    Lines with a NULL product are ignored; products with NULL stock and
    unknown products always fit and never change.

    Each task of a round judges a block of about ``block_rows`` pairs of an
    order and a product.
    """
    requests = requests.select("order_id").checkpoint()  # read for the demand and for the outcomes
    quantity = F.col("quantity")
    bad = F.max(quantity.isNull() | (quantity <= 0))
    blocks = tasks_for(items, block_rows)
    lines = items.select("order_item_id", "order_id", "product_id", "quantity").repartitionByRange(blocks, "order_id")
    lines = lines.withColumn("block", F.spark_partition_id())
    # A demand of 0 marks a bad quantity.
    demand = (
        _distinct_lines(lines)
        .groupBy("order_id", "product_id")
        .agg(F.when(bad, 0).otherwise(F.sum("quantity")).alias("demand"), F.first("block").alias("block"))
    )
    stock = products.select("product_id", F.col("stock_quantity").cast("bigint").alias("free"))
    judged = (
        demand.join(requests, "order_id", "left_semi")
        .join(stock, "product_id", "left")
        .where(F.col("free").isNotNull() | (F.col("demand") == 0))
        .select("order_id", "product_id", "demand", F.coalesce("free", F.lit(0)).alias("free"), "block", F.lit(OPEN).alias("verdict"))
        .checkpoint()
    )
    rounds: list[DataFrame] = []
    joined, any_open = _joined_blocks(judged, blocks, block_rows)
    while any_open or not rounds:
        judged = _judge(judged, joined).checkpoint()
        rounds.append(judged)
        joined, any_open = _joined_blocks(judged, joined[-1] + 1, block_rows)

    verdicts = reduce(DataFrame.unionByName, rounds)
    rejected = verdicts.where(F.col("verdict").isin(BAD_QUANTITY, INSUFFICIENT_STOCK))
    reasons = rejected.select("order_id", F.col("verdict").alias("reason"))
    outcomes = requests.join(reasons, "order_id", "left").select(
        "order_id", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED).alias("status"), "reason"
    )
    taken = verdicts.where(F.col("verdict") == TAKEN).groupBy("product_id").agg(F.sum("demand").alias("_taken"))
    products_after = (
        products.join(taken, "product_id", "left")
        .withColumn(
            "stock_quantity",
            F.when(F.col("_taken").isNotNull(), (F.col("stock_quantity") - F.col("_taken")).cast("int"))
            .otherwise(F.col("stock_quantity")),
        )
        .drop("_taken")
        .select(*products.columns)
    )
    return outcomes, products_after
