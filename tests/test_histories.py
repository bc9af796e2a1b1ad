"""Change history, sales cube, retention and groups of customers."""

from decimal import Decimal

import pytest

from ledgerloom.operators.dashboards import customer_retention, sales_cube
from ledgerloom.plans import finance_reports as fr
from ledgerloom.plans import ledger_recovery as recovery
from ledgerloom.plans import sales_reports as sr
from ledgerloom.sources import read_table
from tests.models import rows
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (recovery.transaction_change_history, recovery.TRANSACTION_CHANGE_HISTORY_SQL),
        (sr.sales_cube, sr.SALES_CUBE_SQL),
        (sr.customer_retention, sr.CUSTOMER_RETENTION_SQL),
    ],
)
def test_equals_reference_sql(spark, source, job, sql):
    assert_same(job(spark, source), source, sql)


def test_no_orders_give_no_rows(spark, sf001):
    products, orders, items = (read_table(spark, sf001, t) for t in ("products", "shop_orders", "order_items"))
    assert customer_retention(orders.limit(0)).count() == 0
    assert sales_cube(products, orders.limit(0), items).count() == 0


def test_customer_groups_equal_union_find(spark, source):
    customers = rows(source, "bank_customers")
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    holders = {}
    for c in customers:
        first, last, *rest = ((c[k] or "").lower().strip(" ") for k in ("first_name", "last_name", "email", "phone_number", "address"))
        for key in [("name", first, last) if first and last else None, *((i, v) if v else None for i, v in enumerate(rest))]:
            if key:
                a, b = find(c["customer_id"]), find(holders.setdefault(key, c["customer_id"]))
                parent[max(a, b)] = min(a, b)
    size, balance = {}, {}
    for node in parent:
        size[find(node)] = size.get(find(node), 0) + 1
    for a in rows(source, "accounts"):
        if a["customer_id"] in parent:
            group = find(a["customer_id"])
            balance[group] = balance.get(group, Decimal(0)) + (a["balance"] or 0)
    expected = {n: (find(n), size[find(n)], balance.get(find(n), 0)) for n in parent}
    got = fr.connected_customers(spark, source).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r)[1:] for r in got} == expected
