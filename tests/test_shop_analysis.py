"""Merged customers, order fulfilment and large baskets."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.baskets import products_bought_together
from ledgerloom.plans import cleaning, shop_jobs
from ledgerloom.schemas import ORDER_ITEMS
from ledgerloom.sources import read_table
from tests.models import rows, stock_model
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_merge_keeps_every_owner(spark, source, tmp_path):
    first = str(tmp_path / "1")
    assert_same(cleaning.merge_duplicate_customers(spark, source, out=first), source, cleaning.MERGE_DUPLICATE_CUSTOMERS_SQL)
    known = {r["customer_id"] for r in rows(source, "bank_customers")}
    left = {r.customer_id for r in read_table(spark, first, "bank_customers").collect()}
    owners = [r.customer_id for r in read_table(spark, first, "accounts").collect()]
    assert len(owners) == len(rows(source, "accounts")) and not left & set(owners) & (known - left)
    assert not (set(owners) & known) - left
    assert cleaning.merge_duplicate_customers(spark, first, out=str(tmp_path / "2")).count() == 0


def test_fulfilment_equals_the_model(spark, source):
    products, items = rows(source, "products"), rows(source, "order_items")
    outcomes, stock = stock_model(products, rows(source, "shop_orders"), items)
    expected = {p["product_id"]: [0, 0, 0, stock[p["product_id"]]] for p in products}
    for line in {i["order_item_id"]: i for i in items}.values():
        row, quantity = expected.get(line["product_id"]), line["quantity"] or 0
        if row and line["order_id"] in outcomes:
            served = outcomes[line["order_id"]][0] == "accepted"
            row[0] += quantity * served
            if not served and quantity > 0:
                row[1] += quantity
                row[2] += quantity * (line["price"] or 0)
    got = shop_jobs.fulfil_orders(spark, source).collect()
    assert {r[0]: list(r)[1:] for r in got} == expected


def test_large_orders_are_cut_into_blocks(spark):
    # one order of 60 products, and a second that shares two of them
    lines = [(i, 1, i % 60, 1, None) for i in range(90)] + [(100, 2, 7, 1, None), (101, 2, 8, None, None), (102, None, 9, 1, None)]
    got = products_bought_together(spark.createDataFrame(lines, ORDER_ITEMS), block_rows=9)
    expected = {(a, b, 1 + ((a, b) == (7, 8)), 1 + (a in (7, 8)), 1 + (b in (7, 8))) for b in range(60) for a in range(b)}
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert got.where(F.col("product_a") >= F.col("product_b")).count() == 0
