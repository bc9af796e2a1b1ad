"""Collapse rows that were delivered more than once.

Ledger transactions and order lines may arrive twice with the same id and
the same values; orders may repeat as whole rows. Each report counts such a
copy once. Keying the de-duplication on a unique id spreads the shuffle
evenly, whatever the skew of other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per ``transaction_id``; rows sharing an id are copies."""
    return transactions.dropDuplicates(["transaction_id"])


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per ``order_item_id``; rows sharing an id are copies."""
    return items.dropDuplicates(["order_item_id"])


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with exact repeated rows collapsed (NULL equals NULL)."""
    return orders.distinct()
