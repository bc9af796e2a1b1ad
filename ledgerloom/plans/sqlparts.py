"""Pieces shared by the reference SQL constants of the report jobs.

The constants are plain DuckDB SQL over views named after the tables. They
state what each report returns and are used by the tests to check the Spark
jobs on real tables.
"""

from __future__ import annotations

DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM bank_transactions)"
DISTINCT_ORDERS = "(SELECT DISTINCT * FROM shop_orders)"
DISTINCT_LINES = "(SELECT DISTINCT * FROM order_items)"


def half_up_mean(expr: str, result_type: str) -> str:
    """Exact mean of a 2-decimal expression, rounded half up to 6 decimals.

    The sum is taken in whole cents, so no double rounding happens.
    """
    cents = f"SUM(CAST(({expr}) * 100 AS HUGEINT))"
    n = f"COUNT({expr})"
    return (
        f"CAST(CAST(sign({cents}) * ((abs({cents}) * 20000 + {n}) // (2 * NULLIF({n}, 0)))"
        f" AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS {result_type})"
    )
