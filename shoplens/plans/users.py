"""User and session profiles, heavy users and retention.

Per-user and per-session figures are plain aggregates, partially aggregated on
the map side, so a crawler account with a large share of all rows adds map-side
work but not a straggler reduce task. Distinct counts are planned by Spark as
two aggregation levels on (key, value) and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, SEARCH, action_kind
from shoplens.operators.dedupe import clustered
from shoplens.operators.joins import broadcast_if_bounded
from shoplens.operators.ranking import top_n_per_group
from shoplens.plans.actions import distinct_typed
from shoplens.plans.categories import user_profiles
from shoplens.sources.tables import Tables

KIND_INPUT = ["click_category_id", "order_category_ids", "pay_category_ids", "search_keyword"]


def _kind_counts():
    kind = F.col("kind")
    return [
        F.count_if(kind == SEARCH).alias("searches"),
        F.count_if(kind == CLICK).alias("clicks"),
        F.count_if(kind == ORDER).alias("orders"),
        F.count_if(kind == PAY).alias("pays"),
    ]


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile per user of the actions, known or not."""
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["user_id", "session_id", "action_time", *KIND_INPUT]).withColumn("kind", action_kind())
    profile = acts.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
        *_kind_counts(),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"),
    )
    clicks = acts.where(F.col("kind") == CLICK).groupBy("user_id", "click_category_id").agg(F.count(F.lit(1)).alias("n"))
    favourite = clicks.groupBy("user_id").agg(
        F.min(F.struct(F.negative("n").alias("neg"), F.col("click_category_id").alias("c"))).alias("best")
    ).select("user_id", F.col("best.c").alias("top_category"))
    return profile.join(favourite, "user_id", "left").select(
        "user_id", "sessions", "actions", "clicks", "orders", "pays", "searches", "first_seen", "last_seen", "top_category"
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    raw = Tables(spark, data_dir).actions()
    # Deduped on every column (spread over all tasks), then aggregated per
    # session with map-side partial counts, so a long session is no straggler.
    acts = distinct_typed(raw, ["session_id", "user_id", "page_id", "action_time", *KIND_INPUT])
    acts = acts.withColumn("kind", action_kind())
    s = acts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("actions"),
        *_kind_counts(),
        F.count_distinct("page_id").alias("distinct_pages"),
    )
    duration = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return s.select(
        "session_id", "user_id", "start_time", "end_time", duration.cast("bigint").alias("duration_s"),
        "actions", "searches", "clicks", "orders", "pays", "distinct_pages",
    )


def heavy_users_per_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most active users of each day, with their share of the day."""
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["user_id", "session_id", "action_time"]).withColumn("day", F.to_date("action_time"))
    per_user = acts.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions")
    )
    day_total = acts.groupBy("day").agg(F.count(F.lit(1)).alias("day_actions"))
    top = top_n_per_group(per_user, ["day"], [F.desc("actions"), F.asc("user_id")], n)
    return top.join(F.broadcast(day_total), "day").select(
        "day", "user_id", "actions", "sessions", (F.col("actions") / F.col("day_actions")).alias("share"),
        F.col("rank").cast("int"),
    )


def user_retention(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Daily cohorts: of the users first active on a day, how many are active k days later."""
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["user_id", "action_time"])
    active = acts.select("user_id", F.to_date("action_time").alias("day")).distinct()
    first = Window.partitionBy("user_id")
    with_cohort = active.withColumn("cohort_day", F.min("day").over(first))
    offsets = with_cohort.select("cohort_day", "user_id", F.datediff("day", "cohort_day").alias("k")).where(
        F.col("k") <= horizon
    )
    retained = offsets.groupBy("cohort_day", "k").agg(F.count(F.lit(1)).alias("retained"))
    sizes = offsets.where(F.col("k") == 0).groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("k"))
    out = grid.join(retained, ["cohort_day", "k"], "left").select(
        "cohort_day", F.col("k").cast("int"), "cohort_size", F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained")
    )
    return out.withColumn("rate", F.col("retained") / F.col("cohort_size"))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, sessions, visitors and buyers for every mix of day, area, gender and age band, with all subtotals.

    A null in one of the four means all of its values together. Actions are first summed to one row per mix and
    user (or session). Those rows are dealt by user, so each task counts its own users in all sixteen groupings,
    and only the counts are shuffled.
    """
    t = Tables(spark, data_dir)
    log_rows = t.actions().count()
    acts = distinct_typed(t.actions(), ["user_id", "session_id", "city_id", "action_time", *KIND_INPUT], cluster_by=["action_id"])
    acts = acts.where(F.col("action_time").isNotNull())
    visits = acts.groupBy(F.to_date("action_time").alias("day"), "city_id", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(action_kind() == PAY, F.lit(False))).alias("paid"))
    cities = broadcast_if_bounded(t.cities().select("city_id", "area"))
    named = visits.join(cities, "city_id", "left").join(user_profiles(t.users()), "user_id", "left")
    named = named.withColumns({c: F.coalesce(c, F.lit("unknown")) for c in ("area", "gender", "age_band")})
    mix = ["day", "area", "gender", "age_band"]

    def per(key: str) -> DataFrame:
        """One row for each ``key`` in each cell; bit i of ``level`` is set where column i of the mix is summed over."""
        rows = named.groupBy(*mix, key).agg(F.sum("n").alias("n"), F.max("paid").alias("paid"))
        # Each row becomes sixteen, but there are fewer of them than actions.
        dealt = clustered(rows, [key], 4 * log_rows).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(15))))
        cells = [F.when(F.col("level").bitwiseAND(1 << i) == 0, F.col(c)).alias(c) for i, c in enumerate(mix)]
        return dealt.select("level", *cells, key, "n", "paid").groupBy("level", *mix, key).agg(
            F.sum("n").alias("n"), F.max("paid").alias("paid"))

    none = F.lit(0).cast("bigint")
    users = per("user_id").groupBy("level", *mix).agg(
        F.sum("n").alias("actions"), F.count("user_id").alias("users"),
        F.count_if(F.col("paid") & F.col("user_id").isNotNull()).alias("paying_users")).withColumn("sessions", none)
    sessions = per("session_id").groupBy("level", *mix).agg(F.count("session_id").alias("sessions")).withColumns(
        {"actions": none, "users": none, "paying_users": none})
    figures = ["actions", "sessions", "users", "paying_users"]
    return users.unionByName(sessions).groupBy("level", *mix).agg(*[F.sum(c).alias(c) for c in figures]).drop("level")
