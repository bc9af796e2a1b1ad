"""The posting stream on hand-built requests arriving in two runs with a
restart between them: rejections, NULL balances and a late request that
arrives with a seq below the last one applied to its account."""

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import ACCOUNTS, POSTING_REQUESTS
from ledgerloom.streaming import ledger_streams as ls

DAY = dt.date(2024, 1, 1)


def _accounts(spark):
    # Made-up accounts: one funded, one empty, one with a NULL balance.
    rows = [
        (1, 10, "Savings", Decimal("100.00"), "Active", DAY, 1, None),
        (2, 11, "Checking", Decimal("0.00"), "Active", DAY, 1, None),
        (3, 12, "Checking", None, "Active", DAY, 2, None),
    ]
    return spark.createDataFrame(rows, ACCOUNTS)


def _request(seq, account, kind, amount):
    return (seq, account, DAY, None if amount is None else Decimal(amount), kind, None)


FIRST = [
    _request(1, 1, "Withdrawal", "30.00"),
    _request(2, 1, "Withdrawal", "100.00"),
    _request(3, 2, "Deposit", "10.00"),
    _request(4, 99, "Deposit", "5.00"),
    _request(5, None, "Deposit", "5.00"),
    _request(6, 1, "Refund", "1.00"),
    _request(7, 3, "Deposit", "5.00"),
]
SECOND = [
    _request(8, 1, "Deposit", "20.00"),
    _request(0, 1, "Deposit", "1000.00"),
    _request(9, 2, "Withdrawal", "10.00"),
    _request(10, 2, "Purchase", "1.00"),
]
EXPECTED = {
    1: ("accepted", None, Decimal("70.00")),
    2: ("rejected", "insufficient_funds", Decimal("70.00")),
    3: ("accepted", None, Decimal("10.00")),
    4: ("rejected", "unknown_account", None),
    5: ("accepted", None, None),
    6: ("rejected", "invalid_type", Decimal("70.00")),
    7: ("accepted", None, None),
    0: ("rejected", "out_of_order", Decimal("70.00")),
    8: ("accepted", None, Decimal("90.00")),
    9: ("accepted", None, Decimal("0.00")),
    10: ("rejected", "insufficient_funds", Decimal("0.00")),
}


def test_stream_outcomes_across_a_restart(spark, tmp_path):
    incoming, outcomes, posted, checkpoint = (
        str(tmp_path / name) for name in ("incoming", "outcomes", "posted", "checkpoint")
    )
    accounts = _accounts(spark)

    def run():
        ls.post_transactions_continuously(
            spark, incoming, accounts, outcomes, posted, checkpoint, max_files_per_trigger=1
        )

    spark.createDataFrame(FIRST, POSTING_REQUESTS).coalesce(1).write.mode("append").parquet(incoming)
    run()
    spark.createDataFrame(SECOND, POSTING_REQUESTS).coalesce(1).write.mode("append").parquet(incoming)
    run()
    run()

    got = {r["seq"]: (r["status"], r["reason"], r["balance_after"]) for r in ls.posting_outcomes(spark, outcomes).collect()}
    assert got == EXPECTED
    accepted = sorted(r["seq"] for r in spark.read.parquet(posted).select("seq").collect())
    assert accepted == sorted(s for s, v in EXPECTED.items() if v[0] == "accepted")
