"""Top-n selections.

A global top-n is an ``orderBy().limit()``, which Spark runs as a
``TakeOrderedAndProject``: each task keeps its own n best rows and only those
meet. A per-group top-n filters ``row_number()`` or ``rank()`` at n; Spark
then inserts a partial ``WindowGroupLimit`` before the shuffle, so each map
task forwards at most n rows (plus ties for ``rank``) per group and a hot group
does not send all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (give a total order for determinism)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    keep_ties: bool = False,
) -> DataFrame:
    """Up to ``n`` rows per group, numbered 1.. in ``order``.

    With ``keep_ties`` the number is ``rank()`` (1 + rows strictly before), so
    rows tied at the cut all stay and a group may return more than ``n``.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    number = F.rank() if keep_ties else F.row_number()
    return df.withColumn(rank_col, number.over(window)).where(F.col(rank_col) <= n)
