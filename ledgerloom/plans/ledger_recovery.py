"""Bring transactions into the ledger from text, and back to an earlier state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators import changes
from ledgerloom.operators.copies import distinct_transactions
from ledgerloom.operators.ordering import consecutive_ids, max_or_zero
from ledgerloom.operators.textual import iso_date, money, one_of, whole_number
from ledgerloom.plans.versions import TableVersion
from ledgerloom.schemas import SCHEMAS, TRANSACTION_TYPES
from ledgerloom.sources import read_table, table_folders

LOADED = "loaded_lines"  # what became of every line, by export


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Lines of text as transactions: ``line_no``, ``reason`` and the typed
    columns. ``reason`` names the first invalid column; such a line has no
    other values."""
    checked = {
        "account_id": whole_number("account_id"),
        "transaction_date": iso_date("transaction_date"),
        "amount": money("amount"),
        "transaction_type": one_of("transaction_type", TRANSACTION_TYPES),
    }
    reason = F.coalesce(*(F.when(invalid, name) for name, (_, invalid) in checked.items()))
    values = {name: value for name, (value, _) in checked.items()} | {"description": F.nullif("description", F.lit(""))}
    good = reason.isNull()
    return raw.select("line_no", reason.alias("reason"), *(F.when(good, v).alias(name) for name, v in values.items()))


def load_raw_transactions(
    spark: SparkSession, source: str, export: str = "raw_transactions", out: str | None = None
) -> DataFrame:
    """Load a text export of transactions; returns what became of each line.

    The new version has the good lines, under consecutive ids in ``line_no``
    order, in ``bank_transactions``, and the bad ones with their original text
    and reason in ``quarantined_lines``. It also lists every line loaded,
    under the name ``export``: a later load of that export, from this version
    on, takes only lines that are new and reports the others as they were
    loaded.
    """
    version = TableVersion(spark, source, "load_raw_transactions", out)
    raw = read_table(spark, source, "raw_transactions")
    known = version.read(LOADED)
    new = raw
    if known is not None:
        known = known.where(F.col("export") == export).drop("export")
        new = raw.join(known.select("line_no"), "line_no", "left_anti")
    typed = version.write(typed_transactions(new), "typed_lines")
    start = max_or_zero(read_table(spark, source, "bank_transactions"), "transaction_id")
    ids = consecutive_ids(typed.where("reason is null").select("line_no"), ["line_no"], "transaction_id", start)
    columns = SCHEMAS["bank_transactions"].fieldNames()
    loaded = version.append(
        typed.join(ids, "line_no", "left").select(F.lit(export).alias("export"), "line_no", "reason", *columns), LOADED
    ).drop("export")
    version.append(loaded.where("reason is null").select(*columns), "bank_transactions")
    bad = loaded.where("reason is not null").select("line_no", "reason")
    version.append(new.join(bad, "line_no").withColumn("export", F.lit(export)), "quarantined_lines")
    version.publish()
    return loaded if known is None else known.join(raw.select("line_no"), "line_no", "left_semi").unionByName(loaded)


def transaction_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Every audited update of a transaction: who made it, when, and each
    value before and after.

    An audit row holds the values before its update. Those after it are the
    next audit row's, or after the last update, the transaction's current
    ones (NULL if it is gone). ``changed`` lists the columns that differ.
    """
    values = ["account_id", "transaction_date", "amount", "transaction_type"]
    audit = read_table(spark, source, "transaction_audit").withColumn("transaction_date", F.to_date("transaction_date"))
    current = read_table(spark, source, "bank_transactions").select("transaction_id", *values)
    # only audited transactions are compared, and they come last in their history
    current = distinct_transactions(current.join(audit.select("transaction_id"), "transaction_id", "left_semi"))
    states = audit.select("audit_id", "transaction_id", "modified_by", "modified_at", *values).unionByName(
        current, allowMissingColumns=True
    )
    order = Window.partitionBy("transaction_id").orderBy(F.col("audit_id").asc_nulls_last())
    after = F.lead(F.struct(*values)).over(order)
    updates = states.withColumn("after", after).where("audit_id is not null")
    pairs = [p for c in values for p in (F.col(c).alias(f"old_{c}"), F.col(f"after.{c}").alias(f"new_{c}"))]
    changed = F.concat_ws(",", *(F.when(~F.col(c).eqNullSafe(F.col(f"after.{c}")), c) for c in values))
    return updates.select(
        "audit_id", "transaction_id", "modified_by", "modified_at", *pairs, changed.alias("changed")
    )


TRANSACTION_CHANGE_HISTORY_SQL = """
WITH audited AS (SELECT * REPLACE (CAST(transaction_date AS DATE) AS transaction_date) FROM transaction_audit),
after AS (
  SELECT a.*, n.audit_id IS NULL AS is_last, n.account_id AS n_account, n.transaction_date AS n_date,
    n.amount AS n_amount, n.transaction_type AS n_type
  FROM audited a LEFT JOIN audited n ON n.audit_id = (
    SELECT MIN(x.audit_id) FROM transaction_audit x WHERE x.transaction_id = a.transaction_id AND x.audit_id > a.audit_id)
), pairs AS (
  SELECT a.audit_id, a.transaction_id, a.modified_by, a.modified_at,
    a.account_id AS old_account_id, CASE WHEN is_last THEN t.account_id ELSE n_account END AS new_account_id,
    a.transaction_date AS old_transaction_date,
    CASE WHEN is_last THEN t.transaction_date ELSE n_date END AS new_transaction_date,
    a.amount AS old_amount, CASE WHEN is_last THEN t.amount ELSE n_amount END AS new_amount,
    a.transaction_type AS old_transaction_type,
    CASE WHEN is_last THEN t.transaction_type ELSE n_type END AS new_transaction_type
  FROM after a LEFT JOIN (SELECT DISTINCT * FROM bank_transactions) t USING (transaction_id)
)
SELECT *, concat_ws(',',
  CASE WHEN old_account_id IS DISTINCT FROM new_account_id THEN 'account_id' END,
  CASE WHEN old_transaction_date IS DISTINCT FROM new_transaction_date THEN 'transaction_date' END,
  CASE WHEN old_amount IS DISTINCT FROM new_amount THEN 'amount' END,
  CASE WHEN old_transaction_type IS DISTINCT FROM new_transaction_type THEN 'transaction_type' END) AS changed
FROM pairs
"""


def restore_transactions_from_audit(
    spark: SparkSession,
    source: str,
    moment: str = "2024-07-01 00:00:00",
    actor: str | None = None,
    now: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The transactions as they stood at ``moment``, by undoing later updates.

    A transaction gets the values that its first update after the moment
    found; descriptions are not audited and stay. The new version has the
    transactions restored, and one more audit row for each of them with the
    values it had before this run, so a restore can be undone too.
    """
    version = TableVersion(spark, source, "restore_transactions", out)
    current = distinct_transactions(read_table(spark, source, "bank_transactions"))
    logged = table_folders(spark, source, "transaction_audit")
    audit = spark.read.schema(SCHEMAS["transaction_audit"]).parquet(*logged)
    kept = ["account_id", "transaction_date", "amount", "transaction_type"]
    old = F.struct(*(F.col(c).cast(current.schema[c].dataType).alias(c) for c in kept))
    undone = (
        audit.where(F.col("modified_at") > F.lit(moment).cast("timestamp_ntz"))
        .groupBy("transaction_id")
        .agg(F.min_by(old, F.struct("modified_at", "audit_id")).alias("old"), F.lit(True).alias("restored"))
    )
    joined = current.join(undone, "transaction_id", "left")
    found = F.coalesce("restored", F.lit(False))
    columns = [F.when(found, F.col(f"old.{c}")).otherwise(F.col(c)).alias(c) for c in kept]
    restored = version.write(joined.select("transaction_id", *columns, "description", found.alias("restored")), "restored")
    version.replace(restored.drop("restored"), "bank_transactions")
    before = current.join(restored.where("restored").select("transaction_id"), "transaction_id", "left_semi")
    version.append(changes.audit_rows(before, actor, now, audit), "transaction_audit", logged)
    version.publish()
    return restored


RESTORED_TRANSACTIONS_SQL = """
WITH undone AS (
  SELECT * FROM transaction_audit WHERE modified_at > TIMESTAMP '2024-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY modified_at, audit_id) = 1
)
SELECT t.transaction_id,
  CASE WHEN u.audit_id IS NULL THEN t.account_id ELSE u.account_id END AS account_id,
  CASE WHEN u.audit_id IS NULL THEN t.transaction_date ELSE CAST(u.transaction_date AS DATE) END AS transaction_date,
  CASE WHEN u.audit_id IS NULL THEN t.amount ELSE u.amount END AS amount,
  CASE WHEN u.audit_id IS NULL THEN t.transaction_type ELSE u.transaction_type END AS transaction_type,
  t.description, u.audit_id IS NOT NULL AS restored
FROM (SELECT DISTINCT * FROM bank_transactions) t LEFT JOIN undone u USING (transaction_id)
"""
