"""Bounded samples of labelled rows, to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, key: str, most: int, seed: int) -> DataFrame:
    """About ``most`` rows of each class of ``label`` (all, if there are fewer).

    A row is in the sample if the hash of its key is below the class's rate, so
    reruns agree and no rows are sorted or gathered. Null labels are left out.
    The classes must be few: their counts pass through the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    rate = F.lit(0.0)
    for r in counts:
        rate = F.when(F.col(label) == F.lit(r[label]), F.lit(min(1.0, most / r["count"]))).otherwise(rate)
    share = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(F.col(label).isNotNull() & (share < rate))
