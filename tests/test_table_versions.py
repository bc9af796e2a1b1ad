"""Change jobs write table versions that the next job can start from."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import ledger_jobs as lj
from ledgerloom.plans import shop_jobs as sj
from ledgerloom.plans.versions import TableVersion
from ledgerloom.schemas import SCHEMAS
from ledgerloom.sources import read_table


def test_second_posting_continues_balances_and_ids(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    accepted = lj.post_transactions(spark, sf0001, out=first).where("status = 'accepted'").count()
    outcomes = lj.post_transactions(spark, first, out=second)
    before, after = (read_table(spark, folder, "bank_transactions") for folder in (sf0001, second))
    assert after.count() == before.count() + accepted + outcomes.where("status = 'accepted'").count()
    old = before.agg(F.max("transaction_id")).first()[0]
    new = [r[0] for r in after.where(F.col("transaction_id") > old).select("transaction_id").collect()]
    assert sorted(new) == list(range(old + 1, old + 1 + after.count() - before.count()))

    # an account's first accepted deposit starts from the balance the first run left
    opening = {r["account_id"]: r["balance"] for r in read_table(spark, first, "accounts").collect()}
    requests = {r["seq"]: r for r in read_table(spark, sf0001, "posting_requests").collect()}
    seen, checked = set(), 0
    for r in outcomes.orderBy("seq").collect():
        request = requests[r["seq"]]
        account = request["account_id"]
        if account in opening and account not in seen and request["transaction_type"] == "Deposit":
            if opening[account] is not None and request["amount"] is not None:
                assert r["balance_after"] == opening[account] + request["amount"]
                checked += 1
        seen.add(account)
    assert checked


def test_second_audited_update_continues_the_audit_table(spark, sf0001, tmp_path):
    one = read_table(spark, sf0001, "bank_transactions").agg(F.min("transaction_id")).first()[0]
    for i, source in enumerate([sf0001, str(tmp_path / "0")]):
        lj.update_transactions_with_audit(
            spark, source, F.col("transaction_id") == one, {"amount": F.lit(i + 1).cast("decimal(15,2)")},
            "clerk", "2025-01-01 00:00:00", out=str(tmp_path / str(i)),
        )
    audit = read_table(spark, str(tmp_path / "1"), "transaction_audit").orderBy("audit_id").collect()
    assert [r["audit_id"] for r in audit] == [1, 2]
    assert audit[1]["amount"] == 1


def test_versions_have_the_declared_columns(spark, sf0001, tmp_path):
    lj.set_overdraft_limits(spark, sf0001, out=str(tmp_path / "limits"))
    [folder] = [f for f in os.listdir(tmp_path / "limits") if f.startswith("run-")]
    stored = spark.read.parquet(str(tmp_path / "limits" / folder / "accounts"))
    assert stored.columns == SCHEMAS["accounts"].fieldNames()


def test_second_sign_up_finds_the_names_taken(spark, sf0001, tmp_path):
    first = str(tmp_path / "first")
    added = sj.add_customers(spark, sf0001, out=first).where("status = 'inserted'").count()
    assert read_table(spark, first, "shop_users").count() == read_table(spark, sf0001, "shop_users").count() + added
    unnamed = read_table(spark, sf0001, "signup_requests").where("username is null").count()
    again = sj.add_customers(spark, first, out=str(tmp_path / "second"))
    assert again.where("status = 'inserted'").count() == unnamed


def test_stopped_run_is_invisible_and_can_be_repeated(spark, sf0001, tmp_path):
    out = str(tmp_path / "orders")
    stopped = TableVersion(spark, sf0001, "delete_orders", out)
    stopped.replace(read_table(spark, sf0001, "shop_orders").limit(1), "shop_orders")
    left = sj.delete_orders(spark, sf0001, out=out).count()
    assert read_table(spark, out, "shop_orders").count() == left > 1
    with pytest.raises(FileExistsError):
        sj.delete_orders(spark, sf0001, out=out)
