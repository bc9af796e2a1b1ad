"""Jobs that post, load, restore and close the ledger, against plain models."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ledger_jobs as lj
from ledgerloom.plans import ledger_recovery as recovery
from ledgerloom.plans.exports import current_export
from ledgerloom.schemas import DEBIT_TYPES, TRANSACTION_TYPES
from ledgerloom.sources import read_table
from tests.models import post_model, rows
from tests.oracle import assert_same


@pytest.fixture(params=["sf001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_settlements_equal_the_model(spark, source, tmp_path):
    expected = post_model(rows(source, "accounts"), rows(source, "settlement_requests"))
    got = lj.post_settlements(spark, source, str(tmp_path / "out")).collect()
    assert {r.seq: (r.status, r.reason, r.balance_after) for r in got} == expected
    before = rows(source, "bank_transactions")
    start = max(r["transaction_id"] for r in before)
    after = read_table(spark, str(tmp_path / "out"), "bank_transactions").where(F.col("transaction_id") > start)
    accepted = sorted(seq for seq, (status, *_) in expected.items() if status == "accepted")
    feed = {r["seq"]: r for r in rows(source, "settlement_requests")}
    assert [(r.transaction_id, r.account_id, r.amount) for r in after.orderBy("transaction_id").collect()] == [
        (start + i, feed[seq]["account_id"], feed[seq]["amount"]) for i, seq in enumerate(accepted, 1)
    ]


def day_model(accounts, requests):
    balance = {a["account_id"]: a["balance"] for a in accounts}
    days = defaultdict(list)
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["account_id"] in balance and r["transaction_type"] in (None, *TRANSACTION_TYPES):
            days[r["account_id"], r["transaction_date"]].append(r)
    out = {}
    for (account, day), batch in sorted(days.items(), key=lambda d: (d[0][0], d[0][1] is None, d[0][1] or 0)):
        b, posted = balance[account], True
        for r in batch:
            kind, amount = r["transaction_type"], r["amount"]
            if kind in DEBIT_TYPES and b is not None and amount is not None and b - amount < 0:
                posted = False
                break
            if kind is not None:
                b = None if b is None or amount is None else b + amount if kind == "Deposit" else b - amount
        balance[account] = b if posted else balance[account]
        out[account, day] = (len(batch), "posted" if posted else "rejected", balance[account])
    return out, balance, {r["seq"] for batch in days.values() for r in batch}


def test_daily_batches_equal_the_model(spark, source, tmp_path):
    requests = rows(source, "posting_requests")
    expected, balance, taking_part = day_model(rows(source, "accounts"), requests)
    out = str(tmp_path / "out")
    got = lj.post_daily_batches(spark, source, out=out).collect()
    assert {(r.account_id, r.transaction_date): (r.request_count, r.status, r.balance_after) for r in got} == expected
    assert {r.account_id: r.balance for r in read_table(spark, out, "accounts").collect()} == balance
    added = read_table(spark, out, "bank_transactions").count() - len(rows(source, "bank_transactions"))
    assert added == sum(n for n, status, _ in expected.values() if status == "posted")
    left_out = spark.read.parquet(f"{out}/run-*/left_out").collect()
    assert {r.seq for r in left_out} == {r["seq"] for r in requests} - taking_part
    assert {r.reason for r in left_out} <= {"no_account", "unknown_account", "invalid_type"}


def test_strict_batches_write_nothing(spark, sf001, tmp_path):
    with pytest.raises(lj.RejectedBatches):
        lj.post_daily_batches(spark, sf001, strict=True, out=str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def typed(line):
    """(reason, account, date, amount, type, description) of one line of text."""
    account, day, amount = ((line[c] or "").strip(" ") or None for c in ("account_id", "transaction_date", "amount"))
    kind, description = line["transaction_type"] or None, line["description"] or None
    if account is not None:
        if not re.fullmatch("[0-9]{1,18}", account):
            return "account_id", *[None] * 5
        account = int(account)
    if day is not None:
        try:
            day = dt.date(*map(int, re.fullmatch("([0-9]{4})-([0-9]{2})-([0-9]{2})", day).groups()))
        except (AttributeError, ValueError):
            return "transaction_date", *[None] * 5
    if amount is not None:
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", amount):
            return "amount", *[None] * 5
        with localcontext(prec=200):
            amount = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) >= 10**13:
            return "amount", *[None] * 5
    if kind not in (None, *TRANSACTION_TYPES):
        return "transaction_type", *[None] * 5
    return None, account, day, amount, kind, description


def load_model(lines, start):
    out = {}
    for line in sorted(lines, key=lambda r: r["line_no"]):
        reason, *values = typed(line)
        start += reason is None
        out[line["line_no"]] = (reason, start if reason is None else None, *values)
    return out


LOADED = ["reason", "transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "description"]


def test_text_load_equals_the_model_and_adds_nothing_twice(spark, source, tmp_path):
    start = max(r["transaction_id"] for r in rows(source, "bank_transactions"))
    expected = load_model(rows(source, "raw_transactions"), start)
    first, second = str(tmp_path / "1"), str(tmp_path / "2")
    for before, out in ((source, first), (first, second)):
        got = recovery.load_raw_transactions(spark, before, out=out)
        assert {r.line_no: tuple(r[c] for c in LOADED) for r in got.collect()} == expected
    good = sum(reason is None for reason, *_ in expected.values())
    for out in (first, second):
        assert read_table(spark, out, "bank_transactions").count() == len(rows(source, "bank_transactions")) + good
    assert spark.read.parquet(f"{first}/run-*/quarantined_lines").count() == len(expected) - good
    assert spark.read.parquet(f"{second}/run-*/quarantined_lines").count() == 0


def test_odd_texts(spark):
    # invented values at the edges of each type
    amounts = ["1.005", "-1.005", "0.004", "-0.004", "+07", "9999999999999.994", "9999999999999.995", "1" * 14]
    amounts += ["0" * 60 + "1.5", "1." + "9" * 60, ".5", "5.", "1,000", "1e3", "\t1", "1\n", "--1", " ", "٣"]
    days = ["2024-02-29", "2023-02-29", "0000-01-01", "0001-01-01", "9999-12-31", "2024-1-1", "2024-01-01 ", "2024-01-01\n"]
    accounts = ["0", "9" * 18, "9" * 19, "+1", " 7 ", "7 7", "", None]
    kinds = ["Deposit", "Deposit ", "deposit", "", None]
    lines = [("1", "2024-01-01", a, "Deposit", "x") for a in amounts] + [("1", d, "1", "Deposit", "") for d in days]
    lines += [(a, None, "1", "Purchase", " ") for a in accounts] + [("1", None, None, k, None) for k in kinds]
    lines = [(i, *line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(lines, recovery.SCHEMAS["raw_transactions"])
    got = {r[0]: tuple(r)[1:] for r in recovery.typed_transactions(frame).collect()}
    names = recovery.SCHEMAS["raw_transactions"].fieldNames()
    assert got == {line[0]: typed(dict(zip(names, line))) for line in lines}


def test_restored_transactions(spark, source, tmp_path):
    out = str(tmp_path / "out")
    restored = recovery.restore_transactions_from_audit(spark, source, now="2025-01-02 00:00:00", out=out)
    assert_same(restored, source, recovery.RESTORED_TRANSACTIONS_SQL)
    last = max(r["audit_id"] for r in rows(source, "transaction_audit"))
    added = read_table(spark, out, "transaction_audit").where(F.col("audit_id") > last).collect()
    changed = {r.transaction_id for r in restored.where("restored").collect()}
    assert sorted(r.audit_id for r in added) == list(range(last + 1, last + 1 + len(changed)))
    before = {r["transaction_id"]: r for r in rows(source, "bank_transactions")}
    assert {r.transaction_id: (r.account_id, r.amount) for r in added} == {
        i: (before[i]["account_id"], before[i]["amount"]) for i in changed
    }
    # undoing the restore gives the first state again
    again = recovery.restore_transactions_from_audit(spark, out, "2025-01-01 00:00:00", out=str(tmp_path / "again"))
    assert {r.transaction_id: r.amount for r in again.collect()} == {i: r["amount"] for i, r in before.items()}


def test_closing_run_posts_nothing_twice(spark, source, tmp_path):
    outcomes = post_model(rows(source, "accounts"), rows(source, "posting_requests"))
    feed = {r["seq"]: r["account_id"] for r in rows(source, "posting_requests")}
    counts, closing = defaultdict(lambda: [0, 0]), {}
    for seq in sorted(outcomes):
        counts[feed[seq]][outcomes[seq][0] == "rejected"] += 1
        closing[feed[seq]] = outcomes[seq][2]
    limits = {r["account_id"]: r["new_limit"] for r in sorted(rows(source, "limit_requests"), key=lambda r: r["seq"])}
    expected = {}
    for a in rows(source, "accounts"):
        i, limit = a["account_id"], a["overdraft_limit"]
        if i in limits:
            limit = None if limits[i] is None else int(limits[i])
        expected[i] = (a["balance"], *counts[i], closing.get(i, a["balance"]), limit)
    first, second = str(tmp_path / "1"), str(tmp_path / "2")
    assert {r[0]: tuple(r)[1:] for r in lj.close_ledger(spark, source, out=first).collect()} == expected
    again = {r[0]: tuple(r)[1:] for r in lj.close_ledger(spark, first, out=second).collect()}
    assert again == {i: (after, 0, 0, after, limit) for i, (_, _, _, after, limit) in expected.items()}
    total = len(rows(source, "bank_transactions")) + sum(s == "accepted" for s, *_ in outcomes.values())
    assert {read_table(spark, out, "bank_transactions").count() for out in (first, second)} == {total}
    _, manifest = current_export(spark, f"{first}/{next(d for d in os.listdir(first) if d.startswith('run-'))}/backup")
    assert manifest.where("table_name = 'bank_transactions'").first().row_count == total
