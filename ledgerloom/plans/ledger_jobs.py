"""Ledger change jobs: posting, validated appends, audited updates, limits
and branch assignment.

Each job reads the tables under ``source``, writes their next version under
``out`` (a fresh run folder by default) and returns the per-request or
per-row outcome. ``out`` can be the ``source`` of the next job. Outputs depend
only on the inputs, and a run that stopped midway leaves nothing that readers
see, so it can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import changes, ledger
from ledgerloom.operators.ordering import consecutive_ids, max_or_zero
from ledgerloom.plans.exports import export_tables
from ledgerloom.plans.versions import TableVersion
from ledgerloom.schemas import FINANCE_TABLES, SCHEMAS
from ledgerloom.session import tasks_for
from ledgerloom.sources import read_table, table_folders


def _append_transactions(version: TableVersion, accepted: DataFrame, date: Column | None = None) -> None:
    """Add accepted requests to the ledger under consecutive ids in ``seq``
    order, after the largest id that it has."""
    largest = max_or_zero(read_table(version.spark, version.source, "bank_transactions"), "transaction_id")
    ids = consecutive_ids(accepted.select("seq"), ["seq"], "transaction_id", largest)
    columns = SCHEMAS["bank_transactions"].fieldNames()
    dated = accepted if date is None else accepted.withColumn("transaction_date", date)
    numbered = dated.repartition(tasks_for(ids), "seq").join(ids, "seq")
    version.append(numbered.select(*columns), "bank_transactions")


def _post(
    spark: SparkSession,
    source: str,
    out: str | None,
    job: str,
    policy: str = ledger.GUARDED,
    feed: str = "posting_requests",
    as_of: str | None = None,
) -> DataFrame:
    version = TableVersion(spark, source, job, out)
    accounts = read_table(spark, source, "accounts")
    outcomes = version.write(ledger.post_requests(accounts, read_table(spark, source, feed), policy), "outcomes")
    version.replace(ledger.closing_balances(accounts, outcomes), "accounts")
    date = F.lit(as_of).cast("date") if as_of else None
    _append_transactions(version, outcomes.where(F.col("status") == "accepted"), date)
    version.publish()
    return outcomes.select(*ledger.OUTCOME_COLUMNS)


def post_transactions(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Apply posting requests with the overdraft guard on debits.

    The new version has the closing balances in ``accounts`` and the accepted
    requests, under new consecutive ids, added to ``bank_transactions``.
    """
    return _post(spark, source, out, "post_transactions")


def new_transactions(
    spark: SparkSession, source: str, as_of: str = "2025-01-01", out: str | None = None
) -> DataFrame:
    """The alternative posting routine: only overdrawing withdrawals are
    rejected and every type but Deposit subtracts. Accepted rows are dated
    ``as_of``."""
    return _post(spark, source, out, "new_transactions", ledger.WITHDRAWALS_ONLY, as_of=as_of)


def post_settlements(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Post the settlement feed, in which one account holds a third of all
    requests, like ``post_transactions``."""
    return _post(spark, source, out, "post_settlements", feed="settlement_requests")


class RejectedBatches(RuntimeError):
    """A strict run met a batch that would overdraw its account."""


def post_daily_batches(spark: SparkSession, source: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Post each account's requests of one day together, or none of them.

    The new version has the closing balances and the requests of all posted
    days; those that take no part are written as ``left_out`` with their
    reason. With ``strict``, a rejected day raises ``RejectedBatches`` before
    anything is written.
    """
    version = TableVersion(spark, source, "post_daily_batches", out)
    accounts = read_table(spark, source, "accounts")
    requests = read_table(spark, source, "posting_requests")
    days, left_out = ledger.post_days(accounts, requests)
    if strict:
        days = days.checkpoint()
        rejected = days.where(F.col("status") == "rejected").count()
        if rejected:
            raise RejectedBatches(f"{rejected} of the daily batches would overdraw their account")
    days = version.write(days, "batches")
    version.write(left_out, "left_out")
    day = F.struct(F.col("transaction_date").isNull(), "transaction_date")
    last = days.groupBy("account_id").agg(F.max_by("balance_after", day).alias("closing"), F.lit(True).alias("posted"))
    closing = F.when(F.col("posted"), F.col("closing")).otherwise(F.col("balance"))
    version.replace(
        accounts.join(last, "account_id", "left").withColumn("balance", closing).select(*accounts.columns), "accounts"
    )
    posted = days.where(F.col("status") == "posted").select("account_id", F.col("transaction_date").alias("day"))
    valid = requests.join(left_out.select("seq"), "seq", "left_anti")
    same_day = (valid["account_id"] == posted["account_id"]) & valid["transaction_date"].eqNullSafe(posted["day"])
    _append_transactions(version, valid.join(posted, same_day, "left_semi"))
    version.publish()
    return days


POSTED = "posted_requests"  # requests that a closing run has decided


def close_ledger(spark: SparkSession, source: str, backup: str | None = None, out: str | None = None) -> DataFrame:
    """Post every pending request, apply the overdraft limits and report each
    account's balances and request counts.

    All tables of the new version appear together when the run ends. They
    list the requests decided, so the next run, which starts from them, posts
    only new ones. Rejected requests are written as ``rejected`` with their
    reason, and the closed tables are exported to ``backup`` (by default,
    beside the run's other outputs).
    """
    version = TableVersion(spark, source, "close_ledger", out)
    accounts = read_table(spark, source, "accounts")
    requests = read_table(spark, source, "posting_requests")
    decided = version.read(POSTED)
    if decided is not None:
        requests = requests.join(decided, "seq", "left_anti")
    outcomes = version.write(ledger.post_requests(accounts, requests), "outcomes")
    version.append(outcomes.select("seq"), POSTED)
    version.write(outcomes.where("status = 'rejected'"), "rejected")
    closed = changes.set_overdraft_limits(
        ledger.closing_balances(accounts, outcomes), read_table(spark, source, "limit_requests")
    )
    closed = version.replace(closed.select(*accounts.columns), "accounts")
    _append_transactions(version, outcomes.where("status = 'accepted'"))
    export_tables(spark, {t: version.read(t) for t in FINANCE_TABLES}, backup or f"{version.folder}/backup")
    counts = outcomes.groupBy("account_id").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"), F.count_if(F.col("status") == "rejected").alias("rejected")
    )
    report = (
        closed.select("account_id", F.col("balance").alias("closing_balance"), "overdraft_limit")
        .join(accounts.select("account_id", F.col("balance").alias("opening_balance")), "account_id")
        .join(counts, "account_id", "left")
        .fillna(0, ["accepted", "rejected"])
        .select("account_id", "opening_balance", "accepted", "rejected", "closing_balance", "overdraft_limit")
    )
    report = version.write(report, "report")
    version.publish()
    return report


def add_transactions(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Validated append of posting requests without moving any balance."""
    version = TableVersion(spark, source, "add_transactions", out)
    judged = version.write(
        changes.add_transactions(
            read_table(spark, source, "accounts"),
            read_table(spark, source, "bank_transactions"),
            read_table(spark, source, "posting_requests"),
        ),
        "outcomes",
    )
    version.append(changes.appended_transactions(judged), "bank_transactions")
    version.publish()
    return judged.select("seq", "status", "reason", "transaction_id")


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Transaction ids for every posting request: after the current maximum,
    in ascending ``seq``, without gaps."""
    transactions = read_table(spark, source, "bank_transactions")
    requests = read_table(spark, source, "posting_requests").select("seq")
    return consecutive_ids(
        requests, ["seq"], "transaction_id", max_or_zero(transactions, "transaction_id")
    ).select("seq", "transaction_id")


def update_transactions_with_audit(
    spark: SparkSession,
    source: str,
    condition: Column | None = None,
    assignments: dict[str, Column] | None = None,
    actor: str | None = None,
    now: str | None = None,
    audit_source: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Conditional update that logs each matched row's old values.

    Defaults: transaction 13 gets amount 500.00. New entries are
    added to the audit table that earlier updates of ``source`` wrote, or to
    that of the folder ``audit_source``, and continue its ids.
    """
    version = TableVersion(spark, source, "update_transactions_with_audit", out)
    if condition is None:
        condition = F.col("transaction_id") == F.lit(13)
    if assignments is None:
        assignments = {"amount": F.lit("500.00").cast("decimal(15,2)")}
    transactions = read_table(spark, source, "bank_transactions")
    updated, old_rows = changes.update_transactions(transactions, condition, assignments)
    version.replace(updated, "bank_transactions")
    logged = version.tables.get("transaction_audit", [])
    if audit_source:
        logged = table_folders(spark, audit_source, "transaction_audit")
    existing = spark.read.schema(SCHEMAS["transaction_audit"]).parquet(*logged) if logged else None
    entries = version.append(changes.audit_rows(old_rows, actor, now, existing), "transaction_audit", logged)
    version.publish()
    return entries


def set_overdraft_limits(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Apply the limit requests; writes the new accounts version."""
    version = TableVersion(spark, source, "set_overdraft_limits", out)
    result = changes.set_overdraft_limits(
        read_table(spark, source, "accounts"), read_table(spark, source, "limit_requests")
    )
    version.replace(result.select(*SCHEMAS["accounts"].fieldNames()), "accounts")
    version.publish()
    return result.select("account_id", "overdraft_limit", "changed")


def assign_branches(
    spark: SparkSession,
    source: str,
    lo: int = 83,
    hi: int = 122,
    n: int = 5,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Repeatable pseudo-random branches for an id range; writes the new accounts."""
    version = TableVersion(spark, source, "assign_branches", out)
    result = changes.assign_branches(read_table(spark, source, "accounts"), lo, hi, n, seed)
    written = version.replace(result, "accounts")
    version.publish()
    return written.select("account_id", "branch_id")


ASSIGN_BRANCHES_SQL = """
SELECT account_id,
  CASE WHEN account_id BETWEEN 83 AND 122
       THEN CAST(('0x' || substr(md5('0:' || CAST(account_id AS VARCHAR)), 1, 8))::UBIGINT % 5 + 1
                 AS BIGINT)
       ELSE branch_id END AS branch_id
FROM accounts
"""

SET_OVERDRAFT_LIMITS_SQL = """
WITH last AS (
  SELECT account_id, arg_max(new_limit, seq) AS new_limit
  FROM limit_requests WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT a.account_id,
  CASE WHEN l.account_id IS NOT NULL THEN CAST(trunc(l.new_limit) AS INTEGER)
       ELSE a.overdraft_limit END AS overdraft_limit,
  l.account_id IS NOT NULL AS changed
FROM accounts a LEFT JOIN last l ON a.account_id = l.account_id
"""

ASSIGN_IDS_SQL = """
SELECT seq, CAST((SELECT COALESCE(MAX(transaction_id), 0) FROM bank_transactions)
                 + row_number() OVER (ORDER BY seq) AS BIGINT) AS transaction_id
FROM posting_requests
"""

ADD_TRANSACTIONS_SQL = """
WITH judged AS (
  SELECT r.seq,
    CASE WHEN r.account_id IS NOT NULL AND a.account_id IS NULL THEN 'unknown_account'
         WHEN r.transaction_type IS NOT NULL
              AND r.transaction_type NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'Purchase')
         THEN 'invalid_type' END AS reason
  FROM posting_requests r LEFT JOIN accounts a ON r.account_id = a.account_id
)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN CAST(
    (SELECT COALESCE(MAX(transaction_id), 0) FROM bank_transactions)
    + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) AS BIGINT) END AS transaction_id
FROM judged
"""
