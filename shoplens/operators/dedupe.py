"""Removal of re-shipped copies.

The action log and the ad queue re-ship records: rows equal in ``action_id``
(or in ``topic, kafka_partition, kafka_offset``) are exact copies. One row per
key is therefore ``distinct()`` over the projected columns, which Spark runs
as a hash aggregate on those columns (partial aggregation is skipped on its
own where rows barely repeat); keeping one row per key with ``first()`` would
instead sort every row. Only the projected columns are read and shuffled.

When a later window partitions by a coarser key that every copy shares
(``session_id`` for actions), the rows are hash-partitioned by that key first:
the distinct aggregate and the window both accept that partitioning, so the
data crosses the network once. The number of partitions then follows the
number of rows (``TASK_ROWS``), so a longer log means more tasks, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ACTION_KEY = ("action_id",)
AD_RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")
TASK_ROWS = 250_000


def clustered(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """``df`` hash-partitioned by ``columns``, with about ``TASK_ROWS`` of its at most ``rows`` rows in a partition.

    Where that takes no more partitions than there are cores, their number is left to Spark.
    """
    partitions = math.ceil(rows / TASK_ROWS)
    if partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    return df.repartition(partitions, *columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str], cluster_by: Sequence[str] = (),
                    source: DataFrame | None = None) -> DataFrame:
    """One row per ``keys`` for inputs whose rows equal in ``keys`` are copies.

    ``keys`` must be among the columns of ``df``; ``cluster_by`` names
    columns copies share that the next window or aggregate partitions by. With
    it, the rows of ``source`` are counted: the stored table that ``df`` was
    selected from, if counting ``df`` itself would repeat work.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"dedupe key columns missing: {missing}")
    if cluster_by:
        df = clustered(df, cluster_by, (df if source is None else source).count())
    return df.distinct()


def distinct_actions(actions: DataFrame, cluster_by: Sequence[str] = (), source: DataFrame | None = None) -> DataFrame:
    return distinct_by_key(actions, ACTION_KEY, cluster_by, source)


def distinct_ad_records(ads_log: DataFrame) -> DataFrame:
    return distinct_by_key(ads_log, AD_RECORD_KEY)
