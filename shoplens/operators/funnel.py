"""Ordered page funnels.

A session reaches step k of a flow if its pages contain flow pages 1..k as a
subsequence in session order (other pages may lie between; the earliest
matching is used). Step k's earliest match is the first action on flow page k
after step k-1's match, so the funnel is k rounds of "join the previous match,
keep later actions on the next page, take the first per session". Each round is
an equi-join and a min-aggregate on ``session_id``; no session's actions are
collected into one list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def funnel_reach(actions: DataFrame, flow: Sequence[int]) -> list[DataFrame]:
    """Per step, the sessions reaching it with the position of their match.

    ``actions`` has ``session_id, page_id, action_time, action_id`` (typed,
    deduped). Returns one DataFrame ``(session_id, pos)`` per step, where
    ``pos`` is the (action_time, action_id) struct of the matching action.
    """
    on_flow = actions.where(F.col("page_id").isin(list(set(flow)))).select(
        "session_id", "page_id", F.struct("action_time", "action_id").alias("pos")
    )
    reached = []
    prev = None
    for page in flow:
        candidates = on_flow.where(F.col("page_id") == page)
        if prev is not None:
            candidates = candidates.join(prev.withColumnRenamed("pos", "prev_pos"), "session_id").where(
                F.col("pos") > F.col("prev_pos")
            )
        prev = candidates.groupBy("session_id").agg(F.min("pos").alias("pos"))
        reached.append(prev)
    return reached
