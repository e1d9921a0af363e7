"""Ordering actions within a session.

Sessions are given by ``session_id``, never derived from time gaps. Within a
session, actions run in ``action_time`` order with ``action_id`` breaking ties
of equal whole-second times.

A window over whole sessions would send every action of one session to one
task, so a crawler's session could hold up a job. The steps are therefore
computed in time buckets (``BUCKET_SECONDS`` of wall-clock time, an hour):

1. a window over (session, bucket) numbers the rows and looks ahead inside
   the bucket;
2. one summary row per (session, bucket) keeps the bucket's row count and its
   first ``K`` rows, ``K`` being the largest look-ahead;
3. a window over the summaries of each session (one row per bucket) gives the
   number of rows in earlier buckets and the first ``K`` rows after the
   bucket;
4. joining the summaries to each bucket's last ``K`` rows fills their
   look-ahead (and, when positions are wanted, every row's position).

Rows are clustered by (session, bucket) once (``cluster_columns``), which both
the dedupe and step 1 accept; only the small summaries move again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
BUCKET = "_bucket"


def time_bucket(time: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Bucket of a wall-clock timestamp_ntz, without any time zone; -1 for an unreadable time."""
    t = time
    secs = (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    )
    return F.coalesce(F.floor(secs / seconds), F.lit(-1).cast("bigint"))


def cluster_columns(by=("session_id",)) -> list[str]:
    """Columns to cluster actions by before ``with_session_steps``."""
    return [*by, BUCKET]


def _ahead_name(value: str, k: int) -> str:
    base = f"next_{value}"
    return base if k == 1 else f"{base}_{k}"


def with_session_steps(actions: DataFrame, offsets: int = 1, by: Sequence[str] = ("session_id",),
                       values: Sequence[str] = ("page_id",), bucket_seconds: int = BUCKET_SECONDS,
                       with_seq: bool = False) -> DataFrame:
    """Adds, for each column of ``values``, the value 1..``offsets`` actions
    ahead in the session (``next_page_id``, ``next_page_id_2``,
    ``next_action_time``) and, with ``with_seq``, ``seq`` (1 for a session's
    first action). ``action_time`` is a timestamp_ntz.

    Only a bucket's last ``offsets`` rows look past its end, so only those rows
    (all rows when positions are wanted) meet the bucket summaries; the others
    keep their in-bucket look-ahead. Actions without a session have no steps and
    are left out; those with an unreadable time come first. ``actions`` may already carry the bucket
    column (see ``cluster_columns``).
    """
    k_max = offsets
    rows = actions
    if BUCKET not in rows.columns:
        rows = rows.withColumn(BUCKET, time_bucket(F.col("action_time"), bucket_seconds))
    # Joining on ``by`` implies these filters; stated here, every branch below shares one scan and shuffle.
    for key in by:
        rows = rows.where(F.col(key).isNotNull())
    parts = [*by, BUCKET]
    local = Window.partitionBy(*parts).orderBy("action_time", "action_id")
    rows = rows.withColumn("_i", F.row_number().over(local)).withColumn("_last", F.lead("_i", 1).over(local).isNull())
    rows = rows.withColumn("_inside", F.lead("_i", k_max).over(local).isNotNull())
    for v in values:
        for k in range(1, k_max + 1):
            rows = rows.withColumn(_ahead_name(v, k), F.lead(v, k).over(local))

    # One summary row per bucket: its size and its first k_max rows.
    heads = F.collect_list(F.when(F.col("_i") <= k_max, F.struct("_i", *values)))
    summary = rows.where((F.col("_i") <= k_max) | F.col("_last")).groupBy(*parts).agg(
        F.max("_i").alias("_n"), F.array_sort(heads).alias("_heads")
    )
    across = Window.partitionBy(*by).orderBy(BUCKET)
    empty = F.array().cast(summary.schema["_heads"].dataType)
    following = [F.coalesce(F.lead("_heads", j).over(across), empty) for j in range(1, k_max + 1)]
    summary = summary.select(
        *parts,
        "_n",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.slice(F.concat(*following), 1, k_max).alias("_ahead"),
    )
    helpers = ["_i", "_last", "_inside", BUCKET]
    target = rows if with_seq else rows.where(~F.col("_inside"))
    fixed = target.join(summary, parts)
    for v in values:
        for k in range(1, k_max + 1):
            # Past the bucket's end, the value comes from the rows that follow it.
            spill = F.col("_i") + k - F.col("_n")
            carried = F.when(spill >= 1, F.get(F.col("_ahead"), (spill - 1).cast("int"))[v])
            name = _ahead_name(v, k)
            fixed = fixed.withColumn(name, F.coalesce(F.col(name), carried))
    if with_seq:
        return fixed.withColumn("seq", (F.col("_before") + F.col("_i")).cast("int")).drop(
            *helpers, "_n", "_before", "_ahead"
        )
    fixed = fixed.drop("_n", "_before", "_ahead")
    return rows.where(F.col("_inside")).unionByName(fixed).drop(*helpers)


def with_next_time(actions: DataFrame, by: Sequence[str] = ("session_id",)) -> DataFrame:
    """Adds ``next_action_time``, the time of the session's following action."""
    return with_session_steps(actions, 1, by, values=("action_time",))
