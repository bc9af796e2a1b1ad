"""Cleaning steps, conditional updates and validated appends.

The single-row routines of an operational database become bulk operators: a
request table with a unique ``seq`` stands for one call per row in ``seq``
order, an error becomes an outcome row, and no operator changes its input:
each returns the new version and the per-request outcomes. Decisions that
depend on earlier requests (first request per username, first accepted id)
are expressed as minimum-``seq`` aggregates joined back on a unique key, so a
repeated name or id never becomes one oversized task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.copies import distinct_transactions
from ledgerloom.operators.ordering import consecutive_ids, max_or_zero
from ledgerloom.schemas import TRANSACTION_TYPES
from ledgerloom.sources.tables import add_column


def fill_account_status(accounts: DataFrame, value: str = "Active") -> DataFrame:
    """Replace a NULL account status by ``value``; invalid values stay."""
    return accounts.withColumn("account_status", F.coalesce(F.col("account_status"), F.lit(value)))


def fill_transaction_dates(transactions: DataFrame, as_of: str) -> DataFrame:
    """Replace a NULL transaction date by ``as_of``."""
    return transactions.withColumn(
        "transaction_date", F.coalesce(F.col("transaction_date"), F.lit(as_of).cast("date"))
    )


def dedupe_customers(customers: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Customers entered twice under the same exact name, with the id kept.

    Names compare exactly and two NULLs match. Returns one row per removed
    customer: ``customer_id``, ``kept_id`` (smallest id of the name) and
    ``has_accounts`` (whether an account still points at the removed id).
    """
    names = ["first_name", "last_name"]
    kept = customers.groupBy(*names).agg(
        F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    kept = kept.select(*(F.col(c).alias(f"_k_{c}") for c in names), "kept_id")
    cond = None
    for c in names:
        test = customers[c].eqNullSafe(kept[f"_k_{c}"])
        cond = test if cond is None else cond & test
    removed = (
        customers.join(kept, cond)
        .where(F.col("customer_id") != F.col("kept_id"))
        .select("customer_id", "kept_id")
    )
    if accounts is None:
        return removed.withColumn("has_accounts", F.lit(False))
    owners = (
        accounts.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("has_accounts", F.lit(True))
    )
    return removed.join(owners, "customer_id", "left").select(
        "customer_id", "kept_id", F.coalesce(F.col("has_accounts"), F.lit(False)).alias("has_accounts")
    )


def kept_customers(customers: DataFrame, removed: DataFrame) -> DataFrame:
    """Customers left after removing the repeated entries."""
    return customers.join(removed.select("customer_id"), "customer_id", "left_anti")


def merge_customers(customers: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge customers whose names differ only in case or trailing spaces.

    Returns one row per removed customer (``customer_id``, ``kept_id``, the
    smallest id of the name, and ``accounts_moved``) and the accounts with
    those of removed customers handed to the kept one. NULL equals only NULL.
    """
    names = [F.lower(F.rtrim(c)).alias(f"_{c}") for c in ("first_name", "last_name")]
    named = customers.select("customer_id", *names)
    keys = ["_first_name", "_last_name"]
    groups = named.groupBy(*keys).agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select(*(F.col(k).alias(f"{k}_kept") for k in keys), "kept_id")
    same = named[keys[0]].eqNullSafe(groups[f"{keys[0]}_kept"]) & named[keys[1]].eqNullSafe(groups[f"{keys[1]}_kept"])
    removed = named.join(groups, same).where("customer_id <> kept_id").select("customer_id", "kept_id")
    owned = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts_moved"))
    removed = removed.join(owned, "customer_id", "left").fillna(0, ["accounts_moved"]).checkpoint()
    moved = accounts.join(removed.select("customer_id", "kept_id"), "customer_id", "left")
    moved = moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*accounts.columns)
    return removed, moved


def set_overdraft_limits(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply limit requests: the last request per account wins.

    The new limit is truncated toward zero to whole units; a NULL limit sets
    NULL; unknown or NULL accounts change nothing. Adds ``changed``.
    """
    accounts = add_column(accounts, "overdraft_limit", "int")
    last = (
        requests.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max_by("new_limit", "seq").alias("_limit"))
        .withColumn("_changed", F.lit(True))
    )
    joined = accounts.join(last, "account_id", "left")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    return joined.withColumn(
        "overdraft_limit",
        F.when(changed, F.col("_limit").cast("int")).otherwise(F.col("overdraft_limit")),
    ).withColumn("changed", changed).drop("_limit", "_changed")


def md5_branch(account_id: Column, n: int, seed: int) -> Column:
    """Repeatable pseudo-random branch 1..n: the first 8 hex digits of
    ``md5('<seed>:<account_id>')`` read as an unsigned integer, mod n, plus 1."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), account_id.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h % F.lit(n) + F.lit(1)).cast("bigint")


def assign_branches(
    accounts: DataFrame, lo: int = 83, hi: int = 122, n: int = 5, seed: int = 0
) -> DataFrame:
    """Give accounts with ids in ``[lo, hi]`` a repeatable branch 1..n."""
    accounts = add_column(accounts, "branch_id", "bigint")
    in_range = F.col("account_id").between(lo, hi)
    return accounts.withColumn(
        "branch_id", F.when(in_range, md5_branch(F.col("account_id"), n, seed)).otherwise(F.col("branch_id"))
    )


def delete_orders(orders: DataFrame, condition: Column | None = None) -> DataFrame:
    """Orders for which ``condition`` is not true; NULL keeps the row.

    The default deletes cancelled orders, marked by a NULL ``order_id``.
    Repeated rows are kept as they are.
    """
    if condition is None:
        condition = F.col("order_id").isNull()
    return orders.where(~F.coalesce(condition, F.lit(False)))


def update_transactions(
    transactions: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Conditional update. Returns the new version and the matched old rows.

    NULL counts as false. Matched rows are reported distinct by id, changed
    or not, as the audit trigger logs them.
    """
    matched = F.coalesce(condition, F.lit(False))
    updated = transactions.withColumns(
        {col: F.when(matched, value).otherwise(F.col(col)) for col, value in assignments.items()}
    )
    old_rows = distinct_transactions(transactions.where(matched))
    return updated, old_rows


def audit_rows(
    old_rows: DataFrame,
    actor: Column | str | None = None,
    now: Column | str | None = None,
    audit: DataFrame | None = None,
) -> DataFrame:
    """Audit entries for updated transactions, holding their old values.

    ``audit_id`` runs 1, 2, ... in ``transaction_id`` order after the
    largest existing audit id. ``actor`` and ``now`` default to the session
    user and the current local timestamp.
    """
    actor_col = F.current_user() if actor is None else (
        actor if isinstance(actor, Column) else F.lit(actor)
    )
    now_col = F.localtimestamp() if now is None else (
        now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    )
    start = max_or_zero(audit, "audit_id") if audit is not None else 0
    entries = old_rows.select(
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_date"),
        F.lit(None).cast("bigint").alias("branch_id"),
        F.lit(None).cast("string").alias("notes"),
        actor_col.cast("string").alias("modified_by"),
        now_col.cast("timestamp_ntz").alias("modified_at"),
    )
    numbered = consecutive_ids(entries, ["transaction_id"], "audit_id", start)
    return numbered.select(
        "audit_id",
        "transaction_id",
        "account_id",
        "transaction_type",
        "amount",
        "transaction_date",
        "branch_id",
        "notes",
        "modified_by",
        "modified_at",
    )


def request_reasons(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``known_account`` and the static rejection ``reason`` of each request.

    ``unknown_account`` when a non-NULL account matches no account, then
    ``invalid_type`` when a non-NULL type is not exactly an allowed type.
    """
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).withColumn(
        "known_account", F.lit(True)
    )
    joined = requests.join(known, "account_id", "left")
    reason = F.when(
        F.col("account_id").isNotNull() & F.col("known_account").isNull(), F.lit("unknown_account")
    ).when(
        F.col("transaction_type").isNotNull() & ~F.col("transaction_type").isin(*TRANSACTION_TYPES),
        F.lit("invalid_type"),
    )
    return joined.withColumn("reason", reason).withColumn(
        "known_account", F.coalesce(F.col("known_account"), F.lit(False))
    )


def add_transactions(
    accounts: DataFrame, transactions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Validated append without balances: outcome and new id per request.

    Accepted requests take ids after the largest existing transaction id, in
    ``seq`` order, without gaps. The returned frame carries the request
    columns too, so the caller can append the accepted rows.
    """
    judged = request_reasons(requests, accounts).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    accepted = judged.where(F.col("status") == "accepted").select("seq")
    ids = consecutive_ids(
        accepted, ["seq"], "transaction_id", max_or_zero(transactions, "transaction_id")
    )
    return judged.join(ids, "seq", "left")


def appended_transactions(outcomes: DataFrame, date: Column | None = None) -> DataFrame:
    """Ledger rows for accepted requests that carry a ``transaction_id``."""
    return outcomes.where(F.col("status") == "accepted").select(
        "transaction_id",
        "account_id",
        (date if date is not None else F.col("transaction_date")).cast("date").alias("transaction_date"),
        "amount",
        "transaction_type",
        F.lit(None).cast("string").alias("description"),
    )


def add_customers(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert sign-ups unless the exact username exists or was inserted earlier.

    A NULL username never matches, so it is always inserted. New ids follow
    the largest existing ``user_id`` in ``seq`` order. Returns ``seq``,
    ``status`` (inserted or skipped), ``user_id`` and the request columns.
    """
    named = requests.where(F.col("username").isNotNull())
    first = named.groupBy("username").agg(F.min("seq").alias("seq"))
    taken = users.select("username").where(F.col("username").isNotNull()).distinct()
    fresh = first.join(taken, "username", "left_anti").select("seq")
    inserted = fresh.unionByName(requests.where(F.col("username").isNull()).select("seq"))
    ids = consecutive_ids(inserted, ["seq"], "user_id", max_or_zero(users, "user_id"))
    return requests.join(ids, "seq", "left").withColumn(
        "status", F.when(F.col("user_id").isNotNull(), F.lit("inserted")).otherwise(F.lit("skipped"))
    )


def add_products(products: DataFrame, suppliers: DataFrame, requests: DataFrame) -> DataFrame:
    """Append products with explicit ids: unused id and known supplier only.

    In ``seq`` order a request is a ``duplicate_id`` when its id exists or
    was accepted earlier, else ``unknown_supplier`` when its non-NULL
    supplier is unknown. So per new id, the first request with a valid
    supplier is accepted, earlier invalid ones are unknown_supplier and later
    ones are duplicates.
    """
    known_supplier = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull()).distinct()
    existing = products.select("product_id").distinct().withColumn("_exists", F.lit(True))
    flagged = (
        requests.join(
            known_supplier.withColumn("_supplier_ok", F.lit(True)), "supplier_id", "left"
        )
        .withColumn(
            "_valid",
            F.col("supplier_id").isNull() | F.coalesce(F.col("_supplier_ok"), F.lit(False)),
        )
        .join(existing, "product_id", "left")
    )
    winners = (
        flagged.where(F.col("_valid") & F.col("_exists").isNull())
        .groupBy("product_id")
        .agg(F.min("seq").alias("_winner"))
    )
    judged = flagged.join(winners, "product_id", "left")
    reason = (
        F.when(F.col("_exists"), F.lit("duplicate_id"))
        .when(F.col("_winner").isNotNull() & (F.col("seq") > F.col("_winner")), F.lit("duplicate_id"))
        .when(~F.col("_valid"), F.lit("unknown_supplier"))
    )
    return judged.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    ).drop("_supplier_ok", "_valid", "_exists", "_winner")
