"""Guarded posting, stock allocation, ids and validated appends."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import changes, inventory, ledger
from ledgerloom.plans import ledger_jobs as lj
from ledgerloom.plans import shop_jobs as sj
from ledgerloom.schemas import ACCOUNTS, ORDER_ITEMS, POSTING_REQUESTS, PRODUCTS
from tests.models import post_model, rows, stock_model
from tests.oracle import assert_same

D = Decimal


def _accounts(spark, balances):
    return spark.createDataFrame(
        [(aid, None, "Checking", bal, "Active", None, None, None) for aid, bal in balances], ACCOUNTS
    )


POSTING_CASE = [
    # seq, type, amount, guarded outcome, withdrawals-only outcome
    (1, "Withdrawal", D("80.00"), ("accepted", D("20.00")), ("accepted", D("20.00"))),
    (2, "Purchase", D("50.00"), ("rejected", D("20.00")), ("accepted", D("-30.00"))),
    (3, "Transfer", D("20.00"), ("accepted", D("0.00")), ("accepted", D("-50.00"))),
    (4, "Deposit", D("5.00"), ("accepted", D("5.00")), ("accepted", D("-45.00"))),
    (5, "Withdrawal", D("5.01"), ("rejected", D("5.00")), ("rejected", D("-45.00"))),
    (6, "Deposit", D("-10.00"), ("accepted", D("-5.00")), ("accepted", D("-55.00"))),
    (7, None, D("1.00"), ("accepted", D("-5.00")), ("accepted", D("-56.00"))),
    (8, "Withdrawal", None, ("accepted", None), ("accepted", None)),
    (9, "Withdrawal", D("999.00"), ("accepted", None), ("accepted", None)),
]


@pytest.mark.parametrize("policy,pick", [(ledger.GUARDED, 3), (ledger.WITHDRAWALS_ONLY, 4)])
def test_posting_hand_case(spark, policy, pick):
    accounts = _accounts(spark, [(1, D("100.00"))])
    # Requests arrive out of seq order and split over partitions on purpose.
    reqs = spark.createDataFrame(
        [(seq, 1, dt.date(2024, 1, 1), amt, kind, None) for seq, kind, amt, *_ in reversed(POSTING_CASE)],
        POSTING_REQUESTS,
    ).repartition(3)
    posted = ledger.post_requests(accounts, reqs, policy)
    got = {r["seq"]: (r["status"], r["balance_after"]) for r in posted.collect()}
    assert got == {case[0]: case[pick] for case in POSTING_CASE}
    closing = ledger.closing_balances(accounts, posted).collect()
    assert closing[0]["balance"] is None


def test_posting_static_rejections(spark):
    accounts = _accounts(spark, [(1, D("10.00"))])
    reqs = spark.createDataFrame(
        [
            (1, 99, None, D("1.00"), "Deposit", None),
            (2, 1, None, D("1.00"), "Refund", None),
            (3, None, None, D("1.00"), "Withdrawal", None),
            (4, 1, None, D("10.00"), "Withdrawal", None),
        ],
        POSTING_REQUESTS,
    )
    got = {r["seq"]: (r["status"], r["reason"], r["balance_after"]) for r in ledger.post_requests(accounts, reqs).collect()}
    assert got == {
        1: ("rejected", "unknown_account", None),
        2: ("rejected", "invalid_type", D("10.00")),
        3: ("accepted", None, None),
        4: ("accepted", None, D("0.00")),
    }


@pytest.mark.parametrize("policy,job", [("guarded", lj.post_transactions), ("withdrawals_only", lj.new_transactions)])
def test_posting_matches_sequential_model(spark, sf001, policy, job):
    expected = post_model(rows(sf001, "accounts"), rows(sf001, "posting_requests"), policy)
    got = {r["seq"]: (r["status"], r["reason"], r["balance_after"]) for r in job(spark, sf001).collect()}
    assert got == expected


def test_stock_hand_case(spark):
    products = spark.createDataFrame(
        [(1, "A", "c", D("1.00"), 10, None), (2, "B", "c", D("1.00"), 5, None)], PRODUCTS
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, 6, D("1.00")),
            (2, 1, 2, 6, D("1.00")),
            (3, 2, 1, 7, D("1.00")),
            (4, 3, 1, 2, D("1.00")),
            (5, 3, 1, 2, D("1.00")),
            (6, 4, 1, 3, D("1.00")),
            (7, 4, 2, 5, D("1.00")),
        ],
        ORDER_ITEMS,
    )
    requests = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "order_id bigint")
    outcomes, after = inventory.allocate_stock(products, items, requests)
    got = {r["order_id"]: r["status"] for r in outcomes.collect()}
    assert got == {1: "rejected", 2: "accepted", 3: "rejected", 4: "accepted"}
    assert {r["product_id"]: r["stock_quantity"] for r in after.collect()} == {1: 0, 2: 0}


def test_stock_matches_sequential_model(spark, sf001):
    expected, final = stock_model(rows(sf001, "products"), rows(sf001, "shop_orders"), rows(sf001, "order_items"))
    got = {r["order_id"]: (r["status"], r["reason"]) for r in sj.update_stock(spark, sf001).collect()}
    assert got == expected


def test_stock_rounds_match_sequential_model(spark, sf001):
    """The distributed rounds alone, and rounds with an early exact finish."""
    products = spark.read.parquet(f"{sf001}/products.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    outcomes, after = inventory.allocate_stock(
        products, items, inventory.stock_requests(orders, items)
    )
    expected, final = stock_model(rows(sf001, "products"), rows(sf001, "shop_orders"), rows(sf001, "order_items"))
    assert {r["order_id"]: (r["status"], r["reason"]) for r in outcomes.collect()} == expected
    assert {r["product_id"]: r["stock_quantity"] for r in after.collect()} == final


def test_assign_ids_matches_sql(spark, sf001):
    assert_same(lj.assign_ids(spark, sf001), sf001, lj.ASSIGN_IDS_SQL)


def test_add_transactions_matches_sql(spark, sf001):
    assert_same(lj.add_transactions(spark, sf001), sf001, lj.ADD_TRANSACTIONS_SQL)


def test_set_overdraft_limits_matches_sql(spark, sf001):
    assert_same(lj.set_overdraft_limits(spark, sf001), sf001, lj.SET_OVERDRAFT_LIMITS_SQL)


def test_assign_branches_matches_sql(spark, sf001):
    assert_same(lj.assign_branches(spark, sf001), sf001, lj.ASSIGN_BRANCHES_SQL)


def test_add_customers_matches_sql(spark, sf001):
    assert_same(sj.add_customers(spark, sf001), sf001, sj.ADD_CUSTOMERS_SQL)


def test_delete_orders_matches_sql(spark, odd):
    assert_same(sj.delete_orders(spark, odd), odd, sj.DELETE_ORDERS_SQL)


def test_overdraft_last_request_wins(spark):
    accounts = _accounts(spark, [(1, D("1.00")), (2, D("1.00"))])
    reqs = spark.createDataFrame(
        [(1, 1, D("500.00")), (2, 1, D("1000.99")), (3, 7, D("5.00")), (4, None, D("9.00"))],
        "seq bigint, account_id bigint, new_limit decimal(15,2)",
    )
    got = {r["account_id"]: (r["overdraft_limit"], r["changed"]) for r in changes.set_overdraft_limits(accounts, reqs).collect()}
    assert got == {1: (1000, True), 2: (None, False)}


def test_dedupe_customers_hand_case(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, None, None), (4, None, None), (5, "ann", "Lee")],
        "customer_id bigint, first_name string, last_name string",
    )
    accounts = spark.createDataFrame([(10, 2)], "account_id bigint, customer_id bigint")
    got = {tuple(r) for r in changes.dedupe_customers(customers, accounts).collect()}
    assert got == {(2, 1, True), (4, 3, False)}


def test_add_customers_hand_case(spark):
    users = spark.createDataFrame([(1, "ann", None)], "user_id bigint, username string, email string")
    reqs = spark.createDataFrame(
        [(1, "ann", None), (2, "bo", None), (3, "bo", None), (4, None, None), (5, None, None)],
        "seq bigint, username string, email string",
    )
    got = {r["seq"]: (r["status"], r["user_id"]) for r in changes.add_customers(users, reqs).collect()}
    assert got == {1: ("skipped", None), 2: ("inserted", 2), 3: ("skipped", None), 4: ("inserted", 3), 5: ("inserted", 4)}


def test_audit_rows_number_after_existing(spark):
    txns = spark.createDataFrame(
        [(13, 1, dt.date(2024, 1, 2), D("120.00"), "Deposit", None)] * 2
        + [(14, None, None, D("5.00"), "Deposit", None)],
        "transaction_id bigint, account_id bigint, transaction_date date, amount decimal(15,2), "
        "transaction_type string, description string",
    )
    updated, old = changes.update_transactions(
        txns, F.col("amount") < 200, {"amount": F.lit("500.00").cast("decimal(15,2)")}
    )
    audit = spark.createDataFrame([(7,)], "audit_id bigint")
    entries = changes.audit_rows(old, "clerk", "2024-05-01 10:00:00", audit).orderBy("audit_id").collect()
    assert [(e["audit_id"], e["transaction_id"], e["amount"]) for e in entries] == [
        (8, 13, D("120.00")),
        (9, 14, D("5.00")),
    ]
    assert entries[0]["transaction_date"] == dt.datetime(2024, 1, 2)
    assert entries[1]["account_id"] is None and entries[0]["modified_by"] == "clerk"
    assert {r["amount"] for r in updated.collect()} == {D("500.00")}


def _hot_feed():
    """A feed where account 1 holds a third of the requests and keeps
    running its balance close to zero, so rejections fall in many chunks;
    the other requests are spread over 40 small accounts."""
    kinds = ("Deposit", "Withdrawal", "Purchase", "Transfer", "Withdrawal")
    feed = []
    for seq in range(1, 1201):
        if seq % 3 == 0:
            account = 1
            kind = kinds[(seq // 3) % len(kinds)]
            amount = D((seq * 37) % 900) / 10 + D("0.50")
        else:
            account = 2 + seq % 40
            kind = kinds[seq % len(kinds)]
            amount = D((seq * 13) % 400) / 10
        feed.append((seq, account, dt.date(2024, 1, 1), amount, kind, None))
    # A few odd requests: unknown account, NULL account, NULL amount, bad type.
    feed += [
        (1201, 999, dt.date(2024, 1, 2), D("5.00"), "Deposit", None),
        (1202, None, dt.date(2024, 1, 2), D("5.00"), "Withdrawal", None),
        (1203, 5, dt.date(2024, 1, 2), None, "Withdrawal", None),
        (1204, 1, dt.date(2024, 1, 2), D("1.00"), "Refund", None),
    ]
    return feed


def test_posting_hot_account_matches_sequential_model(spark):
    balances = [(1, D("40.00"))] + [(a, D("100.00")) for a in range(2, 42)]
    accounts = _accounts(spark, balances)
    feed = _hot_feed()
    requests = spark.createDataFrame(feed, POSTING_REQUESTS)
    expected = post_model(
        [{"account_id": a, "balance": b} for a, b in balances],
        [
            {"seq": s, "account_id": a, "transaction_type": k, "amount": m}
            for s, a, _, m, k, _ in feed
        ],
    )
    posted = ledger.post_requests(accounts, requests, ledger.GUARDED)
    got = {r["seq"]: (r["status"], r["reason"], r["balance_after"]) for r in posted.collect()}
    assert got == expected
    hot_rejections = sum(
        1 for s, a, *_ in feed if a == 1 and expected[s][1] == "insufficient_funds"
    )
    assert hot_rejections > 20


def _hot_product_shop():
    """Orders where product 1 appears on a third of all lines and its stock
    runs out part way, next to 30 ordinary products; a few lines have a
    NULL product, a zero quantity or an unknown product."""
    products = [(1, "hot", "c", D("1.00"), 500, None)] + [
        (p, f"p{p}", "c", D("1.00"), 60, None) for p in range(2, 32)
    ]
    items = []
    line = 0
    for order in range(1, 301):
        line += 1
        items.append((line, order, 1, 1 + order % 4, D("1.00")))
        for k in range(2):
            line += 1
            items.append((line, order, 2 + (order * 7 + k * 11) % 30, 1 + (order + k) % 5, D("1.00")))
    items += [
        (line + 1, 301, None, 3, D("1.00")),
        (line + 2, 302, 5, 0, D("1.00")),
        (line + 3, 303, 999, 2, D("1.00")),
    ]
    return products, items


def test_stock_hot_product_matches_sequential_model(spark):
    product_rows, item_rows = _hot_product_shop()
    products = spark.createDataFrame(product_rows, PRODUCTS)
    items = spark.createDataFrame(item_rows, ORDER_ITEMS)
    order_ids = sorted({it[1] for it in item_rows})
    requests = spark.createDataFrame([(o,) for o in order_ids], "order_id bigint")
    expected, final = stock_model(
        [{"product_id": p[0], "stock_quantity": p[4]} for p in product_rows],
        [{"order_id": o} for o in order_ids],
        [
            {"order_item_id": i[0], "order_id": i[1], "product_id": i[2], "quantity": i[3]}
            for i in item_rows
        ],
    )
    outcomes, after = inventory.allocate_stock(products, items, requests)
    got = {r["order_id"]: (r["status"], r["reason"]) for r in outcomes.collect()}
    assert got == expected
    assert {r["product_id"]: r["stock_quantity"] for r in after.collect()} == final
    assert sum(1 for s, _ in expected.values() if s == "rejected") > 20


def test_declared_reader_keeps_stored_values(spark, tmp_path):
    from decimal import Decimal

    from ledgerloom.sources.tables import read_declared

    folder = str(tmp_path / "accounts.parquet")
    spark.sql("select 1L account_id").write.mode("append").parquet(folder)
    spark.sql("select 2L account_id, cast(77 as decimal(15,2)) balance").write.mode("append").parquet(folder)
    got = {r.account_id: r for r in read_declared(spark, str(tmp_path), "accounts").collect()}
    assert got[2].balance == Decimal("77.00") and got[1].balance is None
