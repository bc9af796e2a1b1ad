"""Reports against their rules worked out row by row in plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerloom.plans import finance_reports as fr
from ledgerloom.plans import sales_reports as sr
from tests.models import rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def once(source, table):
    """Rows of a table, exact copies counted once."""
    return list({tuple(r.items()): r for r in rows(source, table)}.values())


def by(source, table, key):
    return {r[key]: r for r in once(source, table)}


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def times(quantity, price):
    return None if quantity is None or price is None else quantity * price


def found(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_ledger_reports(spark, source):
    accounts, branches = by(source, "accounts", "account_id"), by(source, "branches", "branch_id")
    customers, moves = by(source, "bank_customers", "customer_id"), once(source, "bank_transactions")
    withdrawals = [t for t in moves if t["transaction_type"] == "Withdrawal"]

    first = sorted(withdrawals, key=lambda t: (t["amount"] is None, -(t["amount"] or 0), t["transaction_id"]))[:5]
    assert [r.transaction_id for r in fr.largest_withdrawals(spark, source).collect()] == [t["transaction_id"] for t in first]

    held = Counter(branches[a["branch_id"]]["branch_name"] for a in accounts.values() if a["branch_id"] in branches)
    assert found(fr.accounts_per_branch(spark, source), "branch_name", "account_count") == Counter(held.items())

    large = Counter(t["account_id"] for t in withdrawals if t["account_id"] in accounts and (t["amount"] or 0) > 500)
    often = Counter((a, n) for a, n in large.items() if n > 3)
    assert found(fr.frequent_large_withdrawals(spark, source), "account_id", "large_withdrawals") == often

    busy, flows = Counter(), defaultdict(list)
    for t in moves:
        account = accounts.get(t["account_id"])
        if account and account["branch_id"] in branches:
            busy[branches[account["branch_id"]]["branch_name"]] += 1
        if account and account["customer_id"] in customers:
            flows[account["customer_id"]].append(t)
    busiest = min(busy.items(), key=lambda b: (-b[1], b[0]))
    assert found(fr.most_active_branch(spark, source), "branch_name", "total_transactions") == Counter([busiest])

    def flow(moved, kind):
        return total(t["amount"] if t["transaction_type"] == kind else 0 for t in moved)

    expected = Counter((c, flow(m, "Deposit"), flow(m, "Withdrawal")) for c, m in flows.items())
    assert found(fr.customer_cash_flow(spark, source), "customer_id", "total_deposits", "total_withdrawals") == expected


def test_shop_reports(spark, source):
    products, suppliers = by(source, "products", "product_id"), by(source, "suppliers", "supplier_id")
    users, lines = by(source, "shop_users", "user_id"), once(source, "order_items")
    orders = defaultdict(list)
    for order in once(source, "shop_orders"):
        if order["order_id"] is not None:
            orders[order["order_id"]].append(order)

    named, sold = Counter(), defaultdict(list)
    for line in lines:
        if line["product_id"] in products:
            named[line["product_id"]] += 1
            supplier = products[line["product_id"]]["supplier_id"]
            if supplier in suppliers:
                sold[supplier].append(times(line["quantity"], line["price"]))
    assert found(sr.product_order_frequency(spark, source), "product_id", "order_count") == Counter(named.items())
    expected = Counter((s, total(v)) for s, v in sold.items())
    assert found(sr.supplier_sales(spark, source), "supplier_id", "total_sales") == expected

    details, spent, listed, seen = Counter(), defaultdict(list), [], set()
    for line in lines:
        for order in orders.get(line["order_id"], ()):
            value, product = times(line["quantity"], line["price"]), products.get(line["product_id"])
            if order["user_id"] in users:
                spent[order["user_id"]].append(value)
                if product:
                    details[order["order_id"], order["user_id"], line["product_id"], line["quantity"], value] += 1
            if product and order["order_date"] and date(2024, 1, 1) <= order["order_date"] <= date(2024, 12, 31):
                listed.append(times(line["quantity"], product["price"]))
                seen.add(order["order_id"])
    columns = ["order_id", "user_id", "product_id", "quantity", "total_amount"]
    assert found(sr.order_line_details(spark, source), *columns) == details

    best = sorted(((u, total(v)) for u, v in spent.items()), key=lambda x: (x[1] is not None, -(x[1] or 0), x[0]))[:3]
    assert [(r.user_id, r.total_spent) for r in sr.top_customers(spark, source).collect()] == best

    known = [v for v in listed if v is not None]
    mean = (Decimal(sum(known)) / len(known)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    report = found(sr.sales_report(spark, source), "total_sales", "total_orders", "average_order_value")
    assert report == Counter([(sum(known), len(seen), mean)])
