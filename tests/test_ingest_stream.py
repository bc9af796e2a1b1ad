"""The ingest stream on hand-built transactions, with an accounts table too
large to broadcast."""

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import ACCOUNTS, BANK_TRANSACTIONS
from ledgerloom.streaming import ledger_streams as ls

DAY = dt.date(2024, 1, 1)


def test_ingest_joins_accounts_that_do_not_fit_a_broadcast(spark, tmp_path):
    incoming, ledger, quarantine, checkpoint = (
        str(tmp_path / name) for name in ("incoming", "ledger", "quarantine", "checkpoint")
    )
    # Made-up rows: a good one, its late copy, an unknown account, an unknown type.
    accounts = spark.createDataFrame([(1, 10, "Savings", Decimal("1.00"), "Active", DAY, 1, None)], ACCOUNTS)
    good = (1, 1, DAY, Decimal("5.00"), "Deposit", "first")
    first = [good, (2, 9, DAY, Decimal("5.00"), "Deposit", None), (3, None, DAY, None, None, None)]
    second = [good, (4, 1, DAY, Decimal("5.00"), "Refund", None)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for arriving in (first, second):
            spark.createDataFrame(arriving, BANK_TRANSACTIONS).write.mode("append").parquet(incoming)
            ls.ingest_transactions(spark, incoming, accounts, ledger, quarantine, checkpoint)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["transaction_id"] for r in ls.ledger_rows(spark, ledger).collect()) == [1, 3]
    bad = {r["transaction_id"]: r["rule"] for r in spark.read.parquet(quarantine).collect()}
    assert bad == {2: "orphan:account_id", 4: "domain:transaction_type"}
