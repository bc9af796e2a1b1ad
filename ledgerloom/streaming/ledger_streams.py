"""Continuous ledger jobs over arriving transaction and request files.

Copies of a transaction may arrive however late, so each job de-duplicates
on ``transaction_id`` with streaming state and no watermark: the state is
keyed by the id, spread over all state-store partitions, and filters run
before the de-duplication so only the rows a job keeps are remembered. The
seen ids live on local disk and in the checkpoint, not in executor memory
(see ``ledgerloom.streaming.sinks``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.operators.changes import audit_rows
from ledgerloom.operators.ledger import GUARDED, NO_ACCOUNT, REFUSED, judge_requests, money, move_balance
from ledgerloom.schemas import BANK_TRANSACTIONS, TRANSACTION_TYPES, ddl
from ledgerloom.streaming.sinks import (
    for_each_batch,
    latest_per_key,
    read_batches,
    run,
    write_batch,
)
from ledgerloom.sources import stream_table

TRANSACTION_COLUMNS = (
    "transaction_id, account_id, transaction_date, amount, transaction_type, description"
)


def route_suspect_transactions(
    spark: SparkSession,
    incoming: str,
    review_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each transaction with no date or a negative amount to the
    review sink exactly once, however often its copies arrive."""
    suspects = (
        stream_table(spark, incoming, "bank_transactions", max_files_per_trigger)
        .where(F.col("transaction_date").isNull() | (F.col("amount") < 0))
        .dropDuplicates(["transaction_id"])
    )
    run(suspects.writeStream.format("parquet").option("path", review_sink).outputMode("append"), checkpoint, trigger)


def count_transactions_per_account(
    spark: SparkSession,
    incoming: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep distinct transaction counts per account current.

    Each micro-batch writes the accounts whose counts changed; the current
    table is the newest row per account (``current_counts``).
    """
    counts = (
        stream_table(spark, incoming, "bank_transactions", max_files_per_trigger)
        .select("transaction_id", "account_id")
        .dropDuplicates(["transaction_id"])
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("total_transactions"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        for_each_batch(lambda df, batch_id: write_batch(df, sink, batch_id))
    )
    run(writer, checkpoint, trigger)


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of every account written by ``count_transactions_per_account``."""
    return latest_per_key(
        read_batches(spark, sink, "account_id bigint, total_transactions bigint"), "account_id"
    )


ALERT_SCHEMA = "account_id bigint, large_withdrawals bigint, alert boolean"
ALERT_STATE = "large_withdrawals bigint, alerted boolean"


def _alert_counts(count_over: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, alerted = state.get if state.exists else (0, False)
        for batch in batches:
            count += len(batch)
        newly = count > count_over and not alerted
        state.update((count, alerted or newly))
        if count > count_over:
            yield pd.DataFrame({"account_id": [key[0]], "large_withdrawals": [count], "alert": [newly]})

    return update


def alert_large_withdrawals(
    spark: SparkSession,
    incoming: str,
    accounts: DataFrame,
    sink: str,
    alerts_sink: str,
    checkpoint: str,
    amount_over: int = 500,
    count_over: int = 3,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Alert once per account, in the batch where its count of withdrawals
    above ``amount_over`` passes ``count_over``; keep the counts current.

    Per-account state is ``(count, alerted)``; only matching withdrawals of
    known accounts reach it.
    """
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    large = (
        stream_table(spark, incoming, "bank_transactions", max_files_per_trigger)
        .where((F.col("transaction_type") == "Withdrawal") & (F.col("amount") > amount_over))
        .select("transaction_id", "account_id")
        .dropDuplicates(["transaction_id"])
        .join(known, "account_id")
    )
    counted = large.groupBy("account_id").applyInPandasWithState(
        _alert_counts(count_over), ALERT_SCHEMA, ALERT_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def emit(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("account_id", "large_withdrawals"), sink, batch_id)
        write_batch(df.where(F.col("alert")).select("account_id", "large_withdrawals"), alerts_sink, batch_id)

    run(counted.writeStream.outputMode("update").foreachBatch(for_each_batch(emit)), checkpoint, trigger)


def current_large_withdrawals(spark: SparkSession, sink: str) -> DataFrame:
    """Accounts past the threshold with their newest count."""
    return latest_per_key(
        read_batches(spark, sink, "account_id bigint, large_withdrawals bigint"), "account_id"
    )


def ingest_transactions(
    spark: SparkSession,
    incoming: str,
    accounts: DataFrame,
    ledger_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Validate arriving transactions, append good rows to the ledger and
    bad rows (with the failed rule) to the quarantine.

    A transaction id already ingested is dropped however late its copy
    arrives; late dates are accepted.
    """
    known = (
        accounts.select("account_id")
        .where(F.col("account_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    checked = (
        stream_table(spark, incoming, "bank_transactions", max_files_per_trigger)
        .join(known, "account_id", "left")
        .withColumn(
            "rule",
            F.when(
                F.col("account_id").isNotNull() & F.col("_known").isNull(), F.lit("orphan:account_id")
            ).when(
                F.col("transaction_type").isNotNull() & ~F.col("transaction_type").isin(*TRANSACTION_TYPES),
                F.lit("domain:transaction_type"),
            ),
        )
        .drop("_known")
        # Last, because Spark cannot cache a micro-batch that ends in a sorted join.
        .dropDuplicates(["transaction_id"])
    )
    columns = [c.strip() for c in TRANSACTION_COLUMNS.split(",")]

    def emit(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where(F.col("rule").isNull()).select(*columns), ledger_sink, batch_id)
        write_batch(df.where(F.col("rule").isNotNull()).select(*columns, "rule"), quarantine_sink, batch_id)

    run(checked.writeStream.outputMode("append").foreachBatch(for_each_batch(emit)), checkpoint, trigger)


def ledger_rows(spark: SparkSession, ledger_sink: str) -> DataFrame:
    """The ingested ledger: every good row written by ``ingest_transactions``."""
    return read_batches(spark, ledger_sink, ddl(BANK_TRANSACTIONS)).drop("batch_id")


def audit_old_rows(
    spark: SparkSession,
    incoming: str,
    audit_sink: str,
    checkpoint: str,
    actor: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Log an audit row for each arriving old transaction row that a
    correction would update (negative amounts), once per transaction id.

    ``audit_id`` is unique: the batch id in the high bits, a consecutive
    number within the batch below. ``modified_at`` is the batch's run time.
    """
    old_rows = (
        stream_table(spark, incoming, "bank_transactions", max_files_per_trigger)
        .where(F.col("amount") < 0)
        .dropDuplicates(["transaction_id"])
    )

    def emit(df: DataFrame, batch_id: int) -> None:
        entries = audit_rows(df, actor, F.localtimestamp(), None)
        shifted = entries.withColumn("audit_id", F.col("audit_id") + F.lit(batch_id << 40))
        write_batch(shifted, audit_sink, batch_id)

    run(old_rows.writeStream.outputMode("append").foreachBatch(for_each_batch(emit)), checkpoint, trigger)


AUDIT_COLUMNS = (
    "audit_id bigint, transaction_id bigint, account_id bigint, transaction_type string, "
    "amount decimal(15,2), transaction_date timestamp_ntz, branch_id bigint, notes string, "
    "modified_by string, modified_at timestamp_ntz"
)


def audit_log(spark: SparkSession, audit_sink: str) -> DataFrame:
    """Every audit row written by ``audit_old_rows``."""
    return read_batches(spark, audit_sink, AUDIT_COLUMNS).drop("batch_id")


POSTING_OUTPUT = (
    "seq bigint, account_id bigint, transaction_date date, amount decimal(15,2), "
    "transaction_type string, description string, reason string, after bigint"
)
# JSON rows of account, balance in cents (or null) and last applied seq.
POSTING_STATE = "accounts string"
# Neighbouring account ids that share a state row and are posted by one call.
ACCOUNTS_PER_STATE = 256


def _posting_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one micro-batch onto the balances of a group of accounts.

    The cost of a call and of its state row is shared by all accounts of the
    group, of which there are at most ``ACCOUNTS_PER_STATE``.
    """
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable", ignore_index=True)
    accounts = {a: (balance, last) for a, balance, last in json.loads(state.get[0])} if state.exists else {}
    columns = ("seq", "account_id", "opening", "effect", "cents", "reason")
    numbers = {"account_id", "opening", "cents"}
    reasons, after = [], []
    for seq, account, opening, effect, cents, reason in zip(
        *(_whole_numbers(rows[c]) if c in numbers else rows[c].tolist() for c in columns)
    ):
        balance = None
        if effect != NO_ACCOUNT:
            balance, last = accounts.get(account, (opening, None))
            if last is not None and seq <= last:
                reason = "out_of_order"
            else:
                if effect != REFUSED:
                    accepted, balance = move_balance(balance, effect, cents)
                    reason = None if accepted else "insufficient_funds"
                accounts[account] = (balance, seq)
        reasons.append(reason)
        after.append(balance)
    if accounts:
        state.update((json.dumps([(a, *kept) for a, kept in accounts.items()]),))
    out = rows.drop(columns=["opening", "effect", "cents", "known", "group"])
    yield out.assign(reason=pd.Series(reasons, dtype=object), after=pd.Series(after, dtype="Int64"))


def _whole_numbers(column: pd.Series) -> list[int | None]:
    """The values of a bigint column, which pandas holds as floats if some are NULL."""
    return [None if value is None or value != value else int(value) for value in column.tolist()]


def post_transactions_continuously(
    spark: SparkSession,
    incoming: str,
    accounts: DataFrame,
    outcomes_sink: str,
    transactions_sink: str,
    checkpoint: str,
    policy: str = GUARDED,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Guarded posting over arriving request files.

    Each account's balance and last applied ``seq`` are checkpointed state
    (no timeout: balances never expire). Within a micro-batch an account's
    requests are applied in ``seq`` order; a request whose ``seq`` is not
    above the last one applied to its account is ``out_of_order``. Outcomes
    go to ``outcomes_sink`` and accepted requests to ``transactions_sink``,
    one folder per batch, so a retried batch replaces its own output.
    """
    # Requests without a known account have no state and are spread by seq.
    group = F.when(F.col("known"), F.floor(F.col("account_id") / ACCOUNTS_PER_STATE)).otherwise(
        F.lit(-1) - F.floor(F.col("seq") / 4096)
    )
    incoming_requests = stream_table(spark, incoming, "posting_requests", max_files_per_trigger)
    judged = judge_requests(accounts, incoming_requests, policy).withColumn("group", group)
    posted = (
        judged.groupBy("group")
        .applyInPandasWithState(_posting_state, POSTING_OUTPUT, POSTING_STATE, "append", GroupStateTimeout.NoTimeout)
        .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
        .withColumn("balance_after", money("after"))
        .drop("after")
    )

    def emit(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("seq", "status", "reason", "balance_after"), outcomes_sink, batch_id)
        write_batch(
            df.where(F.col("status") == "accepted").drop("status", "reason", "balance_after"),
            transactions_sink,
            batch_id,
        )

    run(posted.writeStream.outputMode("append").foreachBatch(for_each_batch(emit)), checkpoint, trigger)


def posting_outcomes(spark: SparkSession, outcomes_sink: str) -> DataFrame:
    """Every outcome written by ``post_transactions_continuously``."""
    return read_batches(
        spark, outcomes_sink, "seq bigint, status string, reason string, balance_after decimal(15,2)"
    ).drop("batch_id")
