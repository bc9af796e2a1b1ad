"""Guarded posting: apply transaction requests one at a time per account.

A rejected debit must not count towards later balances, so an account's
requests are a true sequential fold and no running-sum window gives the
right verdicts. Accounts are independent, though, so the fold is
distributed by account:

1. accounts and requests are range-partitioned together by account and
   ``seq`` and sorted, each account's opening balance before its requests. A
   busy account spans several partitions;
2. an account that spans partitions is walked once, only for its balance at
   the start of each of them. That walk is sequential, so one task does it,
   over packed columns of some ten bytes a request;
3. all partitions are then walked side by side, keeping only the current
   account's balance as state.

Cutting a busy account into chunks that are judged side by side does not
replace the second step: as a function from opening to closing balance, a chunk
of guarded debits has more pieces than requests, so it costs more than the walk.

Two policies exist. ``guarded`` rejects a Withdrawal, Purchase or Transfer
that would overdraw, and a NULL type moves nothing. ``withdrawals_only``
rejects only an overdrawing Withdrawal, and every type but Deposit
subtracts. In both, exactly 0 passes, a NULL balance or amount passes and
makes the balance NULL from then on, and negative amounts are not checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from ledgerloom.schemas import DEBIT_TYPES, TRANSACTION_TYPES
from ledgerloom.session import tasks_for

GUARDED = "guarded"
WITHDRAWALS_ONLY = "withdrawals_only"

def apply_request(
    balance: Decimal | None, kind: str | None, amount: Decimal | None, policy: str
) -> tuple[bool, Decimal | None]:
    """One request against one balance: (accepted, balance after).

    Types are already validated; ``kind`` is one of the allowed types or
    None.
    """
    if policy == GUARDED:
        debit = kind in DEBIT_TYPES
        guarded = debit
    else:
        debit = kind != "Deposit"
        guarded = kind == "Withdrawal"
    if guarded and balance is not None and amount is not None and balance - amount < 0:
        return False, balance
    if kind == "Deposit":
        return True, None if balance is None or amount is None else balance + amount
    if debit:
        return True, None if balance is None or amount is None else balance - amount
    return True, balance


# What a row does to its account's balance: a request moves it, an account opens it.
NO_MOVE, CREDIT, DEBIT, GUARDED_DEBIT, REFUSED, NO_ACCOUNT, OPENING = range(7)


def _effect(policy: str) -> Column:
    """The effect code of a request. One of an invalid type is refused."""
    kind = F.col("transaction_type")
    effect = F.when(~kind.isin(*TRANSACTION_TYPES), REFUSED).when(kind == "Deposit", CREDIT)
    if policy == GUARDED:
        return effect.when(kind.isin(*DEBIT_TYPES), GUARDED_DEBIT).otherwise(NO_MOVE)
    return effect.when(kind == "Withdrawal", GUARDED_DEBIT).otherwise(DEBIT)


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("bigint")


def judge_requests(accounts: DataFrame, requests: DataFrame, policy: str) -> DataFrame:
    """Requests with the static rejection ``reason``, ``known`` (whether the
    account exists), and ``effect``, ``cents`` and ``opening`` (the account's
    balance in cents) for the walk."""
    opening = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", _cents("balance").alias("opening"), F.lit(True).alias("known")
    )
    joined = requests.join(opening, "account_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    reason = F.when(F.col("account_id").isNotNull() & ~F.col("known"), "unknown_account").when(
        ~F.col("transaction_type").isin(*TRANSACTION_TYPES), "invalid_type"
    )
    effect = F.when(~F.col("known"), NO_ACCOUNT).otherwise(_effect(policy))
    return joined.withColumns({"reason": reason, "effect": effect, "cents": _cents("amount")})


def money(cents: str) -> Column:
    return (F.col(cents).cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast("decimal(15,2)")


def move_balance(balance: int | None, effect: int, cents: int | None) -> tuple[bool, int | None]:
    """One valid request against one balance: (accepted, balance after)."""
    if effect == NO_MOVE:
        return True, balance
    if balance is None or cents is None:
        return True, None
    if effect == CREDIT:
        return True, balance + cents
    if effect == GUARDED_DEBIT and balance < cents:
        return False, balance
    return True, balance - cents


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(n).to_pylist() for n in names))


_PACKED = "account_id long, chunk int, part int, effects array<tinyint>, cents array<bigint>"
_CARRIED = "chunk int, carried_account long, carried_balance long"


def _pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch and account, with the account's effects and cents in order."""
    for part, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        accounts = batch.column("account_id").to_numpy()
        first = np.flatnonzero(np.append(True, accounts[1:] != accounts[:-1]))
        ends = pa.array(np.append(first, len(accounts)), pa.int32())
        yield pa.RecordBatch.from_pydict(
            {
                "account_id": batch.column("account_id").take(pa.array(first)),
                "chunk": batch.column("chunk").take(pa.array(first)),
                "part": pa.array([part] * len(first), pa.int32()),
                "effects": pa.ListArray.from_arrays(ends, batch.column("effect")),
                "cents": pa.ListArray.from_arrays(ends, batch.column("cents")),
            }
        )


def _walk_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The balance that an account brings into each chunk after its first."""
    current, chunk, known, balance = None, None, False, None
    for batch in batches:
        carried: dict[str, list] = {"chunk": [], "carried_account": [], "carried_balance": []}
        for account, piece, effects, cents in zip(*(batch.column(n) for n in ("account_id", "chunk", "effects", "cents"))):
            account, piece = account.as_py(), piece.as_py()
            if account != current:
                current, known = account, False
            elif piece != chunk and known:
                for column, value in zip(carried.values(), (piece, account, balance)):
                    column.append(value)
            chunk = piece
            for effect, amount in zip(effects.values.to_pylist(), cents.values.to_pylist()):
                if effect == OPENING:
                    known, balance = True, amount
                elif known and effect != REFUSED:
                    _, balance = move_balance(balance, effect, amount)
        types = (pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, c), t in zip(carried.items(), types)})


def _carried_balances(ranged: DataFrame) -> DataFrame:
    """Per chunk, the account that continues from the chunk before and its
    balance there; at most one row per chunk."""
    ends = ranged.groupBy("chunk").agg(F.array(F.min("account_id"), F.max("account_id")).alias("ends"))
    spanning = (
        ends.select("chunk", F.explode("ends").alias("account_id"))
        .groupBy("account_id")
        .agg(F.countDistinct("chunk").alias("chunks"))
        .where("chunks > 1")
    )
    return (
        ranged.select("account_id", "chunk", "effect", "cents")
        .join(F.broadcast(spanning.select("account_id")), "account_id", "left_semi")
        .mapInArrow(_pack_requests, _PACKED)
        .repartition("account_id")
        .sortWithinPartitions("account_id", "chunk", "part")
        .mapInArrow(_walk_packed, _CARRIED)
    )


def _walk_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcome and balance of every request of one chunk, in the order given."""
    current, balance, started = None, None, False
    for batch in batches:
        if batch.num_rows and not started:
            current, balance = (batch.column(n)[0].as_py() for n in ("carried_account", "carried_balance"))
            started = True
        known, refused, after = [], [], []
        for account, effect, cents in _columns(batch, "account_id", "effect", "cents"):
            if effect == OPENING:
                current, balance = account, cents
            exists = account is not None and account == current
            accepted = True
            if exists and effect not in (OPENING, REFUSED):
                accepted, balance = move_balance(balance, effect, cents)
            known.append(exists)
            refused.append(not accepted)
            after.append(balance if exists else None)
        kept = batch.drop_columns(["cents", "chunk", "carried_account", "carried_balance"])
        for name, column, kind in (("known", known, pa.bool_()), ("refused", refused, pa.bool_()), ("after", after, pa.int64())):
            kept = kept.append_column(name, pa.array(column, kind))
        yield kept.filter(pc.not_equal(kept.column("effect"), OPENING))


def post_requests(accounts: DataFrame, requests: DataFrame, policy: str = GUARDED, tasks: int | None = None) -> DataFrame:
    """Outcome of every request applied in ``seq`` order per account.

    Returns the request columns plus ``status``, ``reason`` and
    ``balance_after`` (NULL for NULL or unknown accounts). The requests are
    spread over ``tasks`` tasks, by default as many as their number needs.
    """
    moves = requests.withColumns({"effect": _effect(policy).cast("tinyint"), "cents": _cents("amount")})
    openings = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.lit(OPENING).cast("tinyint").alias("effect"), _cents("balance").alias("cents")
    )
    order = ["account_id", F.col("effect") != OPENING, "seq"]
    # Checkpointed, so that both walks see the same chunks.
    ranged = (
        moves.unionByName(openings, allowMissingColumns=True)
        .repartitionByRange(tasks or tasks_for(requests), *order)
        .sortWithinPartitions(*order)
        .withColumn("chunk", F.spark_partition_id())
        .checkpoint()
    )
    kept = ranged.drop("cents", "chunk").schema
    schema = StructType(
        [*kept, StructField("known", BooleanType()), StructField("refused", BooleanType()), StructField("after", LongType())]
    )
    walked = ranged.join(F.broadcast(_carried_balances(ranged)), "chunk", "left").mapInArrow(_walk_requests, schema)
    reason = (
        F.when(F.col("account_id").isNotNull() & ~F.col("known"), "unknown_account")
        .when(F.col("effect") == REFUSED, "invalid_type")
        .when(F.col("refused"), "insufficient_funds")
    )
    return walked.select(
        *requests.columns,
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        money("after").alias("balance_after"),
    )


_BATCH_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("transaction_date", DateType()),
        StructField("request_count", LongType()),
        StructField("posted", BooleanType()),
        StructField("after", LongType()),
    ]
)


def _walk_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per account and day: whether all its requests fit, and the
    balance after it. A day that does not fit gives back the balance before."""
    schema = to_arrow_schema(_BATCH_SCHEMA)
    key, before, balance, count, fits = None, None, None, 0, True
    done: list[tuple] = []
    for batch in batches:
        for account, day, opening, effect, cents in _columns(batch, "account_id", "transaction_date", "opening", "effect", "cents"):
            if key != (account, day):
                if key is not None:
                    balance = balance if fits else before
                    done.append((*key, count, fits, balance))
                if key is None or account != key[0]:
                    balance = opening
                key, before, count, fits = (account, day), balance, 0, True
            count += 1
            if fits:
                fits, balance = move_balance(balance, effect, cents)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if key is not None:
        done = [(*key, count, fits, balance if fits else before)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)


def post_days(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post each account's requests of one day together, or none of them.

    Days apply in date order, a NULL date last, and within a day requests go
    by ``seq``. If one would overdraw the account, the day is rejected and
    the balance is again what it was before. Returns one row per account and
    day (``account_id``, ``transaction_date``, ``request_count``, ``status``
    posted or rejected, ``balance_after``) and the requests that take no part,
    with their ``reason``: ``no_account``, ``unknown_account`` or
    ``invalid_type``.
    """
    judged = judge_requests(accounts, requests, GUARDED)
    reason = F.when(F.col("account_id").isNull(), "no_account").otherwise(F.col("reason"))
    taking_part = judged.where(F.col("known") & F.col("reason").isNull())
    walked = (
        taking_part.select("account_id", "transaction_date", "seq", "opening", "effect", "cents")
        .repartition("account_id")
        .sortWithinPartitions("account_id", F.col("transaction_date").asc_nulls_last(), "seq")
        .mapInArrow(_walk_days, _BATCH_SCHEMA)
    )
    days = walked.select(
        "account_id",
        "transaction_date",
        "request_count",
        F.when(F.col("posted"), "posted").otherwise("rejected").alias("status"),
        money("after").alias("balance_after"),
    )
    left_out = judged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return days, left_out


def closing_balances(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with the balance after their last request; others unchanged."""
    last = (
        outcomes.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by("balance_after", "seq").alias("_closing"), F.max(F.lit(True)).alias("_posted"))
    )
    tasks = tasks_for(accounts)
    joined = accounts.repartition(tasks, "account_id").join(last.repartition(tasks, "account_id"), "account_id", "left")
    return joined.withColumn(
        "balance",
        F.when(F.col("_posted").isNotNull(), F.col("_closing")).otherwise(F.col("balance")),
    ).drop("_closing", "_posted").select(*accounts.columns)


OUTCOME_COLUMNS = ["seq", "status", "reason", "balance_after"]
