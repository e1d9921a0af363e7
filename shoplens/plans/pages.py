"""Page and session-path reports.

A jump is two adjacent actions of one session, in (action_time, action_id)
order. Adjacency is taken over all of a session's actions before any page
filter, so 1 -> 9 -> 2 is not a 1 -> 2 jump. Inputs are deduped on
(session_id, action_id), so the shuffle that removes copies is the one the
session window runs on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONDITIONS, Conditions
from shoplens.functions.text import percent_text
from shoplens.operators.funnel import funnel_reach
from shoplens.operators.joins import bounded_by_construction
from shoplens.operators.pagerank import pagerank
from shoplens.operators.ranking import top_n
from shoplens.functions.actions import typed_time
from shoplens.operators.sessions import BUCKET, cluster_columns, time_bucket, with_next_time, with_session_steps
from shoplens.plans.actions import distinct_typed, select_actions
from shoplens.sources.tables import Tables

SESSION_COLUMNS = ["session_id", "page_id", "action_time"]


# ---------------------------------------------------------------- transforms


def with_bucket(raw: DataFrame) -> DataFrame:
    """Raw actions with the time bucket the session steps are computed in."""
    return raw.withColumn(BUCKET, time_bucket(typed_time("action_time")))


def session_actions(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Deduped, typed actions clustered by (session, time bucket) for
    ``with_session_steps``."""
    return distinct_typed(with_bucket(raw), [*SESSION_COLUMNS, *extra], cluster_by=cluster_columns())


def flow_steps(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """Consecutive pairs of a page flow, each pair once: 1,2,3 -> 1-2, 2-3."""
    pairs = sorted(set(zip(flow[:-1], flow[1:])), key=lambda p: (flow.index(p[0]), p))
    rows = [(f"{a}-{b}", int(a), int(b)) for a, b in pairs]
    return spark.createDataFrame(rows, "step string, from_page bigint, to_page bigint")


def jump_counts(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        steps.where(F.col("next_page_id").isNotNull())
        .groupBy(*by, F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("jump_count"))
    )


def conversion(steps: DataFrame, flow_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Single-hop conversion of each flow step over session steps.

    One aggregate gives both numbers: joined to the (bounded) step list on the
    source page, ``count(*)`` is the visits of the source page (a session's last
    action included) and ``count_if(next == to)`` its jumps to the target.
    """
    joined = steps.join(bounded_by_construction(flow_pairs), steps["page_id"] == flow_pairs["from_page"])
    agg = joined.groupBy(*by, "step", "from_page", "to_page").agg(
        F.count_if(F.col("next_page_id") == F.col("to_page")).alias("jump_count"),
        F.count(F.lit(1)).alias("visit_count"),
    )
    return agg.where(F.col("jump_count") > 0).withColumn("rate", F.col("jump_count") / F.col("visit_count"))


# ---------------------------------------------------------------- jobs


def session_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with its position in the session and the page visited next."""
    acts = session_actions(Tables(spark, data_dir).actions())
    return with_session_steps(acts, with_seq=True).select(
        "action_id", "session_id", "page_id", F.col("seq").cast("int"), "next_page_id"
    )


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per page over all actions."""
    acts = distinct_typed(Tables(spark, data_dir).actions(), ["page_id"])
    return acts.groupBy("page_id").agg(F.count(F.lit(1)).alias("visit_count"))


def page_jump_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-to-page transition matrix over all sessions."""
    steps = with_session_steps(session_actions(Tables(spark, data_dir).actions()))
    return jump_counts(steps)


def next_page_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each next page given the current page."""
    counts = page_jump_counts(spark, data_dir)
    out_of = Window.partitionBy("from_page")
    return counts.withColumn("probability", F.col("jump_count") / F.sum("jump_count").over(out_of))


def page_conversion(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """Single-hop conversion rate of each step of the page flow over the filtered actions."""
    t = Tables(spark, data_dir)
    acts = select_actions(with_bucket(t.actions()), t.users(), conditions, SESSION_COLUMNS, cluster_by=cluster_columns())
    return page_conversion_of(acts, conditions.page_flow)


def page_conversion_of(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    steps = with_session_steps(actions)
    conv = conversion(steps, flow_steps(actions.sparkSession, flow))
    return conv.select(
        "step", "from_page", "to_page", "jump_count", "visit_count", "rate", percent_text("jump_count", "visit_count").alias("rate_text")
    )


def page_conversion_by_day(spark: SparkSession, data_dir: str, flow: Sequence[int] = DEFAULT_CONDITIONS.page_flow) -> DataFrame:
    """Single-hop conversion per logged day; sessions are cut at day boundaries."""
    raw = with_bucket(Tables(spark, data_dir).actions().withColumnRenamed("date", "date_text"))
    # A session's actions on each logged day form their own sequence.
    acts = distinct_typed(raw, ["date_text", *SESSION_COLUMNS], cluster_by=cluster_columns())
    steps = with_session_steps(acts, by=("date_text", "session_id"))
    conv = conversion(steps, flow_steps(spark, flow), by=["date_text"])
    return conv.select(
        F.col("date_text").alias("date"), "step", "from_page", "to_page", "jump_count", "visit_count", "rate"
    )


def top_page_paths(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most common three-page paths within sessions."""
    steps = with_session_steps(session_actions(Tables(spark, data_dir).actions()), offsets=2)
    paths = steps.where(F.col("next_page_id_2").isNotNull()).groupBy(
        F.col("page_id").alias("p1"), F.col("next_page_id").alias("p2"), F.col("next_page_id_2").alias("p3")
    ).agg(F.count(F.lit(1)).alias("paths"))
    ranked = top_n(paths, [F.desc("paths"), "p1", "p2", "p3"], n)
    number = Window.orderBy(F.desc("paths"), "p1", "p2", "p3")
    return ranked.withColumn("rank", F.row_number().over(number).cast("int"))


def session_funnel(spark: SparkSession, data_dir: str, flow: Sequence[int] = DEFAULT_CONDITIONS.page_flow) -> DataFrame:
    """Sessions reaching each step of the flow in order (not necessarily adjacent)."""
    acts = session_actions(Tables(spark, data_dir).actions())
    reached = funnel_reach(acts, flow)
    counts = None
    for k, (page, sessions) in enumerate(zip(flow, reached), start=1):
        row = sessions.agg(F.count(F.lit(1)).alias("sessions_reached")).select(
            F.lit(k).alias("step"), F.lit(page).cast("bigint").alias("page_id"), "sessions_reached"
        )
        counts = row if counts is None else counts.unionByName(row)
    prev = F.lag("sessions_reached").over(Window.orderBy("step"))
    rate = F.when(prev > 0, F.col("sessions_reached") / prev)
    return counts.withColumn("rate_from_previous", rate.cast("double"))


def approx_dwell_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of the seconds spent on a page before the next action.

    ``percentile_approx`` keeps a mergeable sketch per page with rank error
    about 1/``accuracy``, so hot pages cost bounded memory.
    """
    acts = with_next_time(session_actions(Tables(spark, data_dir).actions()))
    dwell = acts.where(F.col("next_action_time").isNotNull()).select(
        "page_id",
        F.timestamp_diff("SECOND", F.col("action_time"), F.col("next_action_time")).alias("dwell"),
    )
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    return dwell.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "page_id", "n", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def page_rank_pages(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Pages ranked by weighted PageRank over observed jumps."""
    raw = Tables(spark, data_dir).actions()
    counts = page_jump_counts(spark, data_dir)
    edges = counts.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("jump_count").alias("w"))
    nodes = raw.select(F.col("page_id").alias("node")).distinct()
    ranks = pagerank(edges, nodes, damping=damping)
    position = F.row_number().over(Window.orderBy(F.desc("rank_value"), "page_id")).cast("int")
    return ranks.select(F.col("node").alias("page_id"), "rank_value").withColumn("position", position)
