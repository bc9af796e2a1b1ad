"""Plain sequential models of the guarded routines, used as brute-force checks."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq

TYPES = ("Deposit", "Withdrawal", "Transfer", "Purchase")
DEBITS = ("Withdrawal", "Purchase", "Transfer")


def rows(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def post_model(accounts: list[dict], requests: list[dict], policy: str = "guarded") -> dict:
    """seq -> (status, reason, balance_after), one request at a time in seq order."""
    balance = {a["account_id"]: a["balance"] for a in accounts}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        acc, kind, amount = r["account_id"], r["transaction_type"], r["amount"]
        if acc is not None and acc not in balance:
            out[r["seq"]] = ("rejected", "unknown_account", None)
            continue
        if kind is not None and kind not in TYPES:
            out[r["seq"]] = ("rejected", "invalid_type", None if acc is None else balance[acc])
            continue
        if acc is None:
            out[r["seq"]] = ("accepted", None, None)
            continue
        b = balance[acc]
        if policy == "guarded":
            debit, guarded = kind in DEBITS, kind in DEBITS
        else:
            debit, guarded = kind != "Deposit", kind == "Withdrawal"
        if guarded and b is not None and amount is not None and b - amount < 0:
            out[r["seq"]] = ("rejected", "insufficient_funds", b)
            continue
        if kind == "Deposit" or debit:
            sign = Decimal(1) if kind == "Deposit" else Decimal(-1)
            b = None if b is None or amount is None else b + sign * amount
        balance[acc] = b
        out[r["seq"]] = ("accepted", None, b)
    return out


def stock_model(products: list[dict], orders: list[dict], items: list[dict]):
    """order_id -> (status, reason) and the final stock, one order at a time."""
    stock = {p["product_id"]: p["stock_quantity"] for p in products}
    lines = {}
    for it in items:
        lines[it["order_item_id"]] = it
    by_order: dict[int, list[dict]] = {}
    for it in lines.values():
        by_order.setdefault(it["order_id"], []).append(it)
    requests = sorted({o["order_id"] for o in orders if o["order_id"] is not None} & set(by_order))
    out = {}
    for oid in requests:
        demand: dict[int, int] = {}
        bad = False
        for it in by_order[oid]:
            if it["product_id"] is None:
                continue
            q = it["quantity"]
            if q is None or q <= 0:
                bad = True
                continue
            demand[it["product_id"]] = demand.get(it["product_id"], 0) + q
        if bad:
            out[oid] = ("rejected", "bad_quantity")
            continue
        fits = all(stock.get(p) is None or stock[p] - d >= 0 for p, d in demand.items())
        if not fits:
            out[oid] = ("rejected", "insufficient_stock")
            continue
        for p, d in demand.items():
            if stock.get(p) is not None:
                stock[p] -= d
        out[oid] = ("accepted", None)
    return out, stock
