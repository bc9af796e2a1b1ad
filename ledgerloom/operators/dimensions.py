"""Broadcasting a dimension table only behind a checked size.

The branch list and similar dimensions are small in practice, but nothing in
their schema bounds them. Before a join hint asks Spark to ship a table to
every executor, its row count is checked against a bound; above the bound the
table is joined with an ordinary shuffle join (and adaptive execution may
still pick a broadcast from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is not broadcast; a million narrow rows stay
# well under Spark's 8 GB broadcast limit and a few hundred MB of memory.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (``MAX_BROADCAST_ROWS``
    when not given).

    Counts at most ``max_rows + 1`` rows of the given projection, so the check
    stays cheap however large the table turns out to be.
    """
    bound = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it passes ``fits_broadcast``, else as is."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
