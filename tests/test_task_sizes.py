"""Jobs over large tables keep their tasks small: rows are spread by the size
of the table, and whole rows are not multiplied or moved more than needed."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import validation
from ledgerloom.operators.baskets import products_bought_together
from ledgerloom.operators.dashboards import sales_cube
from ledgerloom.operators.inventory import allocate_stock
from ledgerloom.operators.ledger import post_requests
from ledgerloom.operators.validation import flag_rules
from ledgerloom.schemas import ORDER_ITEMS, PRODUCTS, SCHEMAS, SHOP_ORDERS
from ledgerloom.session import tasks_for
from tests.models import post_model


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _lines(spark):
    rows = [(1, 1, 1, 2, Decimal("3.00")), (2, 1, 2, 1, Decimal("4.00")), (3, 2, 1, 1, None), (4, 9, 7, 1, None)]
    return spark.createDataFrame(rows, ORDER_ITEMS)


def test_tasks_follow_the_size_of_a_table(spark):
    fewest = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == fewest
    assert tasks_for(spark.range(1001), rows=10) == max(fewest, 101)


def test_sales_cube_counts_ids_before_it_adds_up_levels(spark, capsys):
    products = spark.createDataFrame([(1, "a", "x", None, 1, 5), (2, "b", None, None, 1, 5)], PRODUCTS)
    orders = spark.createDataFrame([(1, 7, dt.date(2024, 1, 5)), (2, 7, dt.date(2024, 2, 5))], SHOP_ORDERS)
    cube = sales_cube(products, orders, _lines(spark), tasks=3)
    assert "Expand" not in _plan(cube, capsys)
    by_level = {}
    for r in cube.collect():
        by_level.setdefault(r["level"], []).append((r["revenue"], r["orders"], r["buyers"]))
    assert by_level["total"] == [(Decimal("10.00"), 2, 1)]
    assert sorted(by_level["category"]) == [(Decimal("4.00"), 1, 1), (Decimal("6.00"), 2, 1)]
    assert len(by_level) == 8


def test_pairs_do_not_depend_on_the_number_of_tasks(spark):
    for tasks in (1, 3):
        pairs = products_bought_together(_lines(spark), block_rows=1, tasks=tasks)
        assert [tuple(r) for r in pairs.collect()] == [(1, 2, 1, 2, 1)]


def test_reference_checks_do_not_move_whole_rows(spark, capsys):
    products = spark.createDataFrame([(1, "a", "x", None, 1, 5), (2, "b", None, None, 1, 5)], PRODUCTS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = flag_rules(_lines(spark), "order_item_id", references=[("product_id", products, "product_id")])
        assert "SortMergeJoin" not in _plan(flagged, capsys)
        rules = {r["order_item_id"]: r["rules"] for r in flagged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rules == {1: [], 2: [], 3: [], 4: ["orphan:product_id"]}


def test_stock_after_many_rounds_is_added_up_once(spark, capsys):
    # Two products that every order needs, so that many orders
    # can be decided only after those before them.
    products = spark.createDataFrame([(1, "a", "x", None, 10, 5), (2, "b", "x", None, 3, 5)], PRODUCTS)

    def after(quantities):
        rows = [(i, i, 1 + i % 2, q, None) for i, q in enumerate(quantities, 1)]
        rows += [(100 + i, i, 2 - i % 2, 1, None) for i in range(1, len(quantities) + 1)]
        lines = spark.createDataFrame(rows, ORDER_ITEMS)
        return allocate_stock(products, lines, lines.select("order_id").distinct())

    def sums(df):
        return _plan(df, capsys).count("sum(")

    _, short = after([1])
    outcomes, long = after([9, 9, 4, 3, 2, 2, 1, 1])
    assert sums(long) == sums(short)
    left = {1: 10, 2: 3}
    expected = {}
    for i, q in enumerate([9, 9, 4, 3, 2, 2, 1, 1], 1):
        need = {1 + i % 2: q, 2 - i % 2: 1}
        expected[i] = "accepted" if all(left[p] >= n for p, n in need.items()) else "rejected"
        if expected[i] == "accepted":
            left = {p: left[p] - need[p] for p in left}
    assert {r["order_id"]: r["status"] for r in outcomes.collect()} == expected
    assert {r["product_id"]: r["stock_quantity"] for r in long.collect()} == left


def _chain(spark, quantities):
    """Two products that every order needs, so that an order can be decided
    only after those before it; and what each order gets."""
    products = spark.createDataFrame([(1, "a", "x", None, 40, 5), (2, "b", "x", None, 30, 5)], PRODUCTS)
    rows, left, expected = [], {1: 40, 2: 30}, {}
    for i, q in enumerate(quantities, 1):
        need = {1 + i % 2: q, 2 - i % 2: 1}
        rows += [(10 * i + p, i, p, n, None) for p, n in need.items()]
        fits = all(left[p] >= n for p, n in need.items())
        expected[i] = "accepted" if fits else "rejected"
        left = {p: left[p] - need[p] * fits for p in left}
    return products, spark.createDataFrame(rows, ORDER_ITEMS), expected, left


def test_a_chain_of_orders_is_decided_block_by_block(spark, monkeypatch):
    frame = type(spark.range(0))
    checkpoint, made = frame.checkpoint, []
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: made.append(1) or checkpoint(df, *a))

    def checkpoints(quantities, **how):
        made.clear()
        products, lines, expected, left = _chain(spark, quantities)
        outcomes, after = allocate_stock(products, lines, lines.select("order_id").distinct(), **how)
        assert {r["order_id"]: r["status"] for r in outcomes.collect()} == expected
        assert {r["product_id"]: r["stock_quantity"] for r in after.collect()} == left
        return len(made)

    long = [9, 12, 11, 9, 8, 9, 7, 5, 6, 4, 5, 3, 4, 2, 3, 2, 1, 2, 1, 1]
    assert checkpoints(long) == checkpoints([1])
    checkpoints(long, block_rows=6)  # many blocks give the same


def test_references_are_looked_up_in_tasks_sized_by_the_table(spark, monkeypatch):
    monkeypatch.setattr(validation, "tasks_for", lambda table: 23)
    frame = type(spark.range(0))
    checkpoint, parts = frame.checkpoint, []
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: parts.append(df.rdd.getNumPartitions()) or checkpoint(df, *a))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        products = spark.createDataFrame([(1, "a", "x", None, 1, 5)], PRODUCTS)
        flag_rules(_lines(spark), "order_item_id", references=[("product_id", products, "product_id")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert parts == [23]


def test_a_busy_account_is_sorted_in_many_tasks(spark, monkeypatch):
    seqs = range(1, 401)
    kinds = ["Deposit", "Withdrawal", "Purchase", None, "Withdrawal", "Gift"]
    feed = [(i, None if i % 50 == 0 else 1 + (i % 4 == 0) * (i % 7), None, Decimal(i * 37 % 90), kinds[i % 6], None) for i in seqs]
    accounts = [(i, 1, "Checking", Decimal(10 * i), "Active", None, None, None) for i in range(1, 6)]
    accounts[3] = (4, 1, "Checking", None, "Active", None, None, None)
    requests, known = spark.createDataFrame(feed, SCHEMAS["settlement_requests"]), spark.createDataFrame(accounts, SCHEMAS["accounts"])
    expected = post_model([r.asDict() for r in known.collect()], [r.asDict() for r in requests.collect()])
    frame = type(spark.range(0))
    checkpoint, largest = frame.checkpoint, []

    def measured(df, *a):
        kept = checkpoint(df, *a)
        largest.append(max(kept.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()))
        return kept

    monkeypatch.setattr(frame, "checkpoint", measured)
    for tasks in (1, 9):
        got = post_requests(known, requests, tasks=tasks).collect()
        assert {r.seq: (r.status, r.reason, r.balance_after) for r in got} == expected
    assert largest[0] == 405 and largest[1] < 100


def test_orders_to_allocate_are_worked_out_once(spark):
    products, lines, expected, _ = _chain(spark, [9, 12, 11, 9])
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    requests = lines.select("order_id").distinct().mapInArrow(counted, "order_id long")
    outcomes, after = allocate_stock(products, lines, requests)
    assert {r["order_id"]: r["status"] for r in outcomes.collect()} == expected
    after.collect()
    assert seen.value == len(expected)
