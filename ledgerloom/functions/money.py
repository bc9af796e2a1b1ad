"""Money expressions, kept in exact decimals.

``quantity * price`` of an ``int`` and a ``decimal(15,2)`` is a
``decimal(26,2)``; its sum is ``decimal(36,2)`` and its mean
``decimal(30,6)``, rounded half up. No expression here goes through a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Revenue of an order line: quantity times unit price, NULL if either is NULL."""
    return F.col(quantity) * F.col(price)


def signed_amount(
    transaction_type: str = "transaction_type",
    amount: str = "amount",
    credit_types: Sequence[str] = ("Deposit",),
) -> Column:
    """The amount with a plus sign for credit types and a minus sign otherwise.

    Types are compared exactly; a NULL type counts as a debit. A NULL amount
    stays NULL, so sums skip it.
    """
    return F.when(F.col(transaction_type).isin(*credit_types), F.col(amount)).otherwise(
        -F.col(amount)
    )


def month_range(year: int, month: int) -> tuple[str, str]:
    """First day of the month and first day of the next month, as ISO dates.

    Filtering on a half-open date range, instead of ``year()``/``month()``,
    lets the predicate reach the Parquet scan.
    """
    start = f"{year:04d}-{month:02d}-01"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return start, f"{ny:04d}-{nm:02d}-01"
