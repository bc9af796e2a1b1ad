"""Bank ledger reports.

Each function takes the raw tables as DataFrames and returns the report.
Transactions are de-duplicated by id first. Where a report needs per-account
totals next to account or branch attributes, the transactions are aggregated
per account *before* the join: the partial aggregate absorbs hot accounts
map-side and the join then sees one row per account instead of one per
transaction. ``branches`` is a dimension: it is broadcast once its row count
is checked against a bound, and shuffle-joined above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import month_range, signed_amount
from ledgerloom.operators.copies import distinct_transactions
from ledgerloom.operators.dimensions import broadcast_if_small, fits_broadcast
from ledgerloom.operators.ordering import running_sum

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "address",
    "join_date",
]
ACCOUNT_COLUMNS = [
    "account_id",
    "customer_id",
    "account_type",
    "balance",
    "account_status",
    "created_at",
    "branch_id",
    "overdraft_limit",
]
TRANSACTION_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "description",
]


def all_customers(customers: DataFrame) -> DataFrame:
    """Every customer row, all columns."""
    return customers.select(*CUSTOMER_COLUMNS)


def customers_missing_contact(customers: DataFrame) -> DataFrame:
    """Customers with a NULL address or a NULL email (blank text is present)."""
    return customers.where(F.col("address").isNull() | F.col("email").isNull()).select(
        *CUSTOMER_COLUMNS
    )


def customer_count(customers: DataFrame) -> DataFrame:
    """The exact number of distinct non-NULL customer ids."""
    return customers.agg(F.countDistinct("customer_id").alias("total_customers"))


def accounts_with_customers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with their owner's name; accounts without a known owner drop out."""
    owners = customers.select("customer_id", "first_name", "last_name")
    return accounts.join(owners, "customer_id").select(
        "account_id", "account_type", "balance", "account_status", "first_name", "last_name"
    )


def inactive_or_empty_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose status is exactly ``Inactive`` or whose balance is 0."""
    return accounts.where(
        (F.col("account_status") == "Inactive") | (F.col("balance") == 0)
    ).select(*ACCOUNT_COLUMNS)


def total_balance(accounts: DataFrame) -> DataFrame:
    """Sum of all balances; NULL when no balance is known."""
    return accounts.agg(F.sum("balance").alias("total_balance"))


def average_balance_by_type(accounts: DataFrame) -> DataFrame:
    """Mean balance per exact account type (NULL is a group of its own)."""
    return accounts.groupBy("account_type").agg(F.avg("balance").alias("average_balance"))


def account_transactions(transactions: DataFrame, account_id: int = 1) -> DataFrame:
    """One account's transactions. The filter is applied before the
    de-duplication, so it reaches the Parquet scan."""
    selected = transactions.where(F.col("account_id") == F.lit(account_id))
    return distinct_transactions(selected).select(*TRANSACTION_COLUMNS)


def suspect_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with no date or a negative amount."""
    selected = transactions.where(
        F.col("transaction_date").isNull() | (F.col("amount") < 0)
    )
    return distinct_transactions(selected).select(*TRANSACTION_COLUMNS)


def transactions_per_account(transactions: DataFrame) -> DataFrame:
    """Distinct transactions per account id, NULL being one group."""
    return (
        distinct_transactions(transactions.select("transaction_id", "account_id"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("total_transactions"))
    )


def deposits_in_period(
    transactions: DataFrame, start: str = "2024-01-01", end: str = "2024-01-31"
) -> DataFrame:
    """Sum of ``Deposit`` amounts dated within ``[start, end]``."""
    selected = transactions.where(
        (F.col("transaction_type") == "Deposit")
        & F.col("transaction_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("transaction_id", "amount")
    return distinct_transactions(selected).agg(F.sum("amount").alias("total_deposits"))


def largest_withdrawals(transactions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest withdrawals, NULL amounts last, ties by id."""
    selected = transactions.where(F.col("transaction_type") == "Withdrawal")
    return (
        distinct_transactions(selected)
        .orderBy(F.col("amount").desc_nulls_last(), F.col("transaction_id").asc())
        .limit(n)
        .select(*TRANSACTION_COLUMNS)
    )


def accounts_per_branch(branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts per branch name; branches sharing a name merge."""
    per_branch = accounts.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
        F.count("account_id").alias("account_count")
    )
    names = broadcast_if_small(branches.select("branch_id", "branch_name"))
    return (
        per_branch.join(names, "branch_id")
        .groupBy("branch_name")
        .agg(F.sum("account_count").cast("bigint").alias("account_count"))
    )


def _account_branch(accounts: DataFrame, branches: DataFrame, *branch_columns: str) -> DataFrame:
    """Accounts that sit in a known branch, with the chosen branch columns.

    When the branch list passes the size check it is broadcast, and the
    account side is never shuffled for this join.
    """
    located = broadcast_if_small(branches.select("branch_id", *branch_columns))
    return (
        accounts.where(F.col("branch_id").isNotNull())
        .select("account_id", "branch_id")
        .join(located, "branch_id")
    )


def branch_activity_combinations(
    accounts: DataFrame, transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Distinct (transaction type, account, branch location) triples.

    Pairs of type and account are made distinct before the join, which
    collapses a hot account to a handful of rows. Account and branch ids are
    unique, so the joined triples are distinct already.
    """
    pairs = (
        transactions.where(F.col("account_id").isNotNull())
        .select("transaction_type", "account_id")
        .distinct()
    )
    return pairs.join(_account_branch(accounts, branches, "branch_location"), "account_id").select(
        "transaction_type", "account_id", "branch_location"
    )


def _per_account_counts(transactions: DataFrame) -> DataFrame:
    return (
        distinct_transactions(
            transactions.where(F.col("account_id").isNotNull()).select("transaction_id", "account_id")
        )
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def transactions_per_location(
    transactions: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Distinct transactions per branch location."""
    return (
        _per_account_counts(transactions)
        .join(_account_branch(accounts, branches, "branch_location"), "account_id")
        .groupBy("branch_location")
        .agg(F.sum("n").cast("bigint").alias("total_transactions"))
    )


def _deposit_withdrawal_terms() -> tuple:
    deposit = F.when(F.col("transaction_type") == "Deposit", F.col("amount")).otherwise(F.lit(0))
    withdrawal = F.when(F.col("transaction_type") == "Withdrawal", F.col("amount")).otherwise(
        F.lit(0)
    )
    return deposit, withdrawal


def customer_cash_flow(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Total deposits and withdrawals per customer across their accounts.

    Other types add 0, so a total is NULL only when every term is a NULL
    amount. Sums are taken per account, then per customer, then joined to
    the names: each join sees one row per account or customer.
    """
    deposit, withdrawal = _deposit_withdrawal_terms()
    per_account = (
        distinct_transactions(
            transactions.where(F.col("account_id").isNotNull()).select(
                "transaction_id", "account_id", "transaction_type", "amount"
            )
        )
        .groupBy("account_id")
        .agg(F.sum(deposit).alias("d"), F.sum(withdrawal).alias("w"))
    )
    per_customer = (
        per_account.join(
            accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id"),
            "account_id",
        )
        .groupBy("customer_id")
        .agg(
            F.sum("d").cast("decimal(25,2)").alias("total_deposits"),
            F.sum("w").cast("decimal(25,2)").alias("total_withdrawals"),
        )
    )
    return per_customer.join(
        customers.select("customer_id", "first_name", "last_name"), "customer_id"
    ).select("customer_id", "first_name", "last_name", "total_deposits", "total_withdrawals")


def _transactions_per_branch_name(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    return (
        _per_account_counts(transactions)
        .join(_account_branch(accounts, branches, "branch_name"), "account_id")
        .groupBy("branch_name")
        .agg(F.sum("n").cast("bigint").alias("total_transactions"))
    )


def most_active_branch(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame, n: int = 1
) -> DataFrame:
    """The ``n`` branch names with the most transactions, ties by name."""
    return (
        _transactions_per_branch_name(branches, accounts, transactions)
        .orderBy(F.col("total_transactions").desc(), F.col("branch_name").asc())
        .limit(n)
    )


def frequent_large_withdrawals(
    transactions: DataFrame, accounts: DataFrame, amount_over: int = 500, count_over: int = 3
) -> DataFrame:
    """Known accounts with more than ``count_over`` withdrawals above ``amount_over``."""
    counts = (
        distinct_transactions(
            transactions.where(
                (F.col("transaction_type") == "Withdrawal") & (F.col("amount") > amount_over)
            ).select("transaction_id", "account_id")
        )
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("large_withdrawals"))
        .where(F.col("large_withdrawals") > count_over)
    )
    return counts.join(accounts.select("account_id"), "account_id", "left_semi")


def account_balance(
    transactions: DataFrame, account_id: int = 90, credit_types: Sequence[str] = ("Deposit",)
) -> DataFrame:
    """An account's balance recomputed from its history; always one row."""
    history = distinct_transactions(
        transactions.where(F.col("account_id") == F.lit(account_id)).select(
            "transaction_id", "transaction_type", "amount"
        )
    )
    return history.agg(
        F.lit(account_id).cast("bigint").alias("account_id"),
        F.sum(signed_amount(credit_types=credit_types)).alias("balance"),
    )


def all_account_balances(
    accounts: DataFrame, transactions: DataFrame, credit_types: Sequence[str] = ("Deposit",)
) -> DataFrame:
    """Every account's balance recomputed from its history in one aggregation;
    NULL without an amount. Types other than ``credit_types`` are debits."""
    columns = ["transaction_id", "account_id", "transaction_type", "amount"]
    history = distinct_transactions(transactions.where(F.col("account_id").isNotNull()).select(*columns))
    balances = history.groupBy("account_id").agg(F.sum(signed_amount(credit_types=credit_types)).alias("balance"))
    return accounts.select("account_id").join(balances, "account_id", "left")


def _running_statement(rows: DataFrame, credit_types: Sequence[str]) -> DataFrame:
    """Running signed balance per account in (date, id) order, from zero.

    NULL until the account's first non-NULL amount. The running sum goes
    through range partitioning (``running_sum``), so one hot account, or one
    hot account-day, is spread over many tasks.
    """
    signed = rows.withColumn("signed", signed_amount(credit_types=credit_types))
    return running_sum(
        signed,
        "signed",
        "running_balance",
        ["account_id"],
        [F.col("transaction_date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()],
    ).withColumn("running_balance", F.col("running_balance").cast("decimal(25,2)"))


def monthly_statement(
    transactions: DataFrame,
    account_id: int = 86,
    year: int = 2024,
    month: int = 10,
    credit_types: Sequence[str] = ("Deposit",),
) -> DataFrame:
    """One account's transactions of a month with a running balance from zero."""
    start, stop = month_range(year, month)
    rows = distinct_transactions(
        transactions.where(
            (F.col("account_id") == F.lit(account_id))
            & (F.col("transaction_date") >= F.lit(start).cast("date"))
            & (F.col("transaction_date") < F.lit(stop).cast("date"))
        ).select("transaction_id", "account_id", "transaction_date", "transaction_type", "amount")
    )
    return _running_statement(rows, credit_types).select(
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "running_balance",
    )


def monthly_statement_run(
    transactions: DataFrame,
    year: int = 2024,
    month: int = 10,
    credit_types: Sequence[str] = ("Deposit",),
) -> DataFrame:
    """Statements of every account for one month, each from zero."""
    start, stop = month_range(year, month)
    rows = distinct_transactions(
        transactions.where(
            F.col("account_id").isNotNull()
            & (F.col("transaction_date") >= F.lit(start).cast("date"))
            & (F.col("transaction_date") < F.lit(stop).cast("date"))
        ).select("transaction_id", "account_id", "transaction_date", "transaction_type", "amount")
    )
    return _running_statement(rows, credit_types).select(
        "account_id",
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "running_balance",
    )


def account_reconciliation(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts whose stored balance differs from the signed sum of their history.

    NULL equals NULL and differs from any value.
    """
    history = (
        distinct_transactions(
            transactions.where(F.col("account_id").isNotNull()).select(
                "transaction_id", "account_id", "transaction_type", "amount"
            )
        )
        .groupBy("account_id")
        .agg(F.sum(signed_amount()).alias("history_balance"))
    )
    joined = accounts.select("account_id", F.col("balance").alias("stored_balance")).join(
        history, "account_id", "left"
    )
    return joined.where(~F.col("stored_balance").eqNullSafe(F.col("history_balance"))).select(
        "account_id",
        "stored_balance",
        F.col("history_balance").cast("decimal(25,2)").alias("history_balance"),
        (F.col("stored_balance") - F.col("history_balance")).cast("decimal(26,2)").alias("difference"),
    )


def customer_account_summary(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Per customer: accounts, stored and recomputed balances, and mismatches.

    One row per customer id that is on the customer list and owns at least
    one account. ``stored_balance`` sums the accounts' stored balances,
    ``history_balance`` sums each account's signed history (NULL when none
    of the accounts has any), ``difference`` is their difference and
    ``mismatched_accounts`` counts accounts whose stored balance is distinct
    from their history (the rule of ``account_reconciliation``). When an id
    appears on the customer list with several names, the alphabetically
    first (first name, last name) pair is shown.

    History is summed per account, then per customer, so each shuffle sees
    one row per account or per customer, never one per transaction.
    """
    history = (
        distinct_transactions(
            transactions.where(F.col("account_id").isNotNull()).select(
                "transaction_id", "account_id", "transaction_type", "amount"
            )
        )
        .groupBy("account_id")
        .agg(F.sum(signed_amount()).alias("_history"))
    )
    per_customer = (
        accounts.where(F.col("customer_id").isNotNull())
        .select("account_id", "customer_id", "balance")
        .join(history, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("balance").alias("_stored"),
            F.sum("_history").alias("_recomputed"),
            F.count(F.when(~F.col("balance").eqNullSafe(F.col("_history")), F.lit(1))).alias(
                "mismatched_accounts"
            ),
        )
    )
    names = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("first_name", "last_name")).alias("_name"))
    )
    return per_customer.join(names, "customer_id").select(
        "customer_id",
        F.col("_name.first_name").alias("first_name"),
        F.col("_name.last_name").alias("last_name"),
        F.col("account_count").cast("bigint").alias("account_count"),
        F.col("_stored").cast("decimal(25,2)").alias("stored_balance"),
        F.col("_recomputed").cast("decimal(25,2)").alias("history_balance"),
        (F.col("_stored") - F.col("_recomputed")).cast("decimal(26,2)").alias("difference"),
        F.col("mismatched_accounts").cast("bigint").alias("mismatched_accounts"),
    )


def branch_activity_report(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Per branch id: accounts, transactions, deposits and withdrawals.

    Every branch appears, with zero counts when it has no activity.
    Transactions are summed per account first, then per branch.
    """
    per_account = (
        distinct_transactions(
            transactions.where(F.col("account_id").isNotNull()).select(
                "transaction_id", "account_id", "transaction_type", "amount"
            )
        )
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("transaction_type") == "Deposit", F.col("amount"))).alias("d"),
            F.sum(F.when(F.col("transaction_type") == "Withdrawal", F.col("amount"))).alias("w"),
        )
    )
    # Restricting to known branches first bounds the aggregate by the branch
    # list, so when that list passes the size check so does the aggregate.
    small = fits_broadcast(branches.select("branch_id"))
    per_branch = (
        _account_branch(accounts, branches)
        .join(per_account, "account_id", "left")
        .groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("n").alias("transaction_count"),
            F.sum("d").alias("total_deposits"),
            F.sum("w").alias("total_withdrawals"),
        )
    )
    return (
        branches.select("branch_id", "branch_name")
        .join(F.broadcast(per_branch) if small else per_branch, "branch_id", "left")
        .select(
            "branch_id",
            "branch_name",
            F.coalesce(F.col("account_count"), F.lit(0)).cast("bigint").alias("account_count"),
            F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
            F.col("total_deposits").cast("decimal(25,2)").alias("total_deposits"),
            F.col("total_withdrawals").cast("decimal(25,2)").alias("total_withdrawals"),
        )
    )


def daily_cash_flow(transactions: DataFrame) -> DataFrame:
    """Transaction count and amount per day and exact type."""
    return (
        distinct_transactions(
            transactions.select("transaction_id", "transaction_date", "transaction_type", "amount")
        )
        .groupBy("transaction_date", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
