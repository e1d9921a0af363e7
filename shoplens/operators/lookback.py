"""Look-back along ordered events: the latest earlier event that matters.

A window over all events of a key would send a crawler's whole history to one task.
The running maximum is therefore taken in time buckets, and over one summary row per
bucket; the two meet in a join that only the rows without an answer in their bucket need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sessions import BUCKET, time_bucket


def with_latest_before(events: DataFrame, by: Sequence[str], order: Sequence[str], wanted: Column, values: Sequence[str],
                       asks: Column) -> DataFrame:
    """The events where ``asks`` holds, with ``latest``: the last earlier event of the same ``by`` where ``wanted`` holds.

    ``order`` (a timestamp first) orders the events of a key without ties. ``latest`` is a struct of
    ``order`` and ``values``, or null. Both conditions may hold for one event; it never precedes itself.
    """
    rows = events.withColumn(BUCKET, time_bucket(F.col(order[0]))).withColumn(
        "_wanted", F.when(wanted, F.struct(*order, *values))).withColumn("_asks", asks)
    rows = rows.where(F.col("_asks") | F.col("_wanted").isNotNull())
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.max("_wanted").over(earlier(Window.partitionBy(*by, BUCKET).orderBy(*order)))
    buckets = rows.groupBy(*by, BUCKET).agg(F.max("_wanted").alias("_past"))
    buckets = buckets.withColumn("_past", F.max("_past").over(earlier(Window.partitionBy(*by).orderBy(BUCKET))))
    found = rows.withColumn("_inside", inside).where("_asks").join(buckets, [*by, BUCKET])
    return found.withColumn("latest", F.coalesce("_inside", "_past")).drop("_inside", "_past", "_wanted", "_asks", BUCKET)
