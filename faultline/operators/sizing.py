"""Size checks that guard broadcasts and driver-side lists.

A side is broadcast only after counting it under a limit; beyond the limit the
plan keeps Spark's shuffle join, so nothing unbounded is ever shipped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_rows: int = 10_000):
    """The values of ``column`` as a Python list if there are at most ``max_rows``.

    Returns None when the table is larger, so callers fall back to a join.
    """
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return [r[0] for r in rows]
