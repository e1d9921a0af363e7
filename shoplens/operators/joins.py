"""Join helpers.

Only a side with a proven size bound is hinted for broadcast. For tables whose
size is not bounded by construction (dimensions), ``broadcast_if_bounded``
checks the bound with a limited count before hinting; beyond it the join is
left to the planner, where adaptive execution can still switch to a broadcast
once it has measured the shuffled side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_by_construction(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size a parameter fixes (a top-n, a page flow)."""
    return F.broadcast(df)
