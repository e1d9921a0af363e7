"""Category reports.

Each action counts for categories by its kind: a click adds 1 to its click
category; an order or payment adds 1 to every whole-number item of its
category list, repeats included; searches count nowhere. The per-category
counts are one aggregate with three conditional counts, partially aggregated on
the map side, so a hot category costs nothing extra in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONDITIONS, Conditions
from shoplens.functions.actions import CLICK, ORDER, PAY, action_kind, touched_categories, typed_time
from shoplens.operators.joins import bounded_by_construction, broadcast_if_bounded
from shoplens.operators.ranking import top_n, top_n_per_group
from shoplens.plans.actions import distinct_typed, select_actions
from shoplens.sources.tables import Tables

CATEGORY_INPUT = ["click_category_id", "order_category_ids", "pay_category_ids"]


def count_order():
    """Clicks, then orders, then payments descending; category id ascending."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


# ---------------------------------------------------------------- transforms


def category_facts(actions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (action, counted category): ``item_pos``, ``kind``,
    ``category_id`` plus the ``keep`` columns. Typed actions in."""
    kind = action_kind(with_search=False)
    exploded = actions.select(
        "action_id", *keep, kind.alias("kind"), F.posexplode(touched_categories(kind)).alias("_pos", "category_id")
    )
    return exploded.select(
        "action_id", (F.col("_pos") + 1).cast("int").alias("item_pos"), "kind", "category_id", *keep
    )


def category_counts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """click_count, order_count, pay_count per ``by`` + category_id."""
    return facts.groupBy(*by, "category_id").agg(
        F.count_if(F.col("kind") == CLICK).alias("click_count"),
        F.count_if(F.col("kind") == ORDER).alias("order_count"),
        F.count_if(F.col("kind") == PAY).alias("pay_count"),
    )


def rank_categories(counts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` categories by clicks, orders, payments, then id."""
    return top_n(counts, count_order(), n)


def top_sessions_of(actions: DataFrame, categories: DataFrame, n: int, key: str = "click_category_id") -> DataFrame:
    """For each of ``categories`` (bounded by a top-n), the ``n`` sessions with
    most clicks, ties by session id; ``rank`` numbers them 1..n.

    ``key`` is the action column matched against the category ids;
    ``key="click_product_id"`` gives the legacy variant of the report that
    matched product ids against category ids.
    """
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col(key).alias("category_id"), "session_id"
    )
    picked = clicks.join(bounded_by_construction(categories.select("category_id")), "category_id", "left_semi")
    counts = picked.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc("session_id")], n)
    return ranked.select("category_id", "session_id", "click_count", F.col("rank").cast("int"))


def all_category_counts(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts per category (and ``by``) over deduped raw actions."""
    acts = distinct_typed(raw, [*by, *CATEGORY_INPUT])
    return category_counts(category_facts(acts, keep=by), by)


# ---------------------------------------------------------------- jobs


def top_categories(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """Top categories by clicks, then orders, then payments over the filtered actions."""
    t = Tables(spark, data_dir)
    acts = select_actions(t.actions(), t.users(), conditions, CATEGORY_INPUT)
    return top_categories_of(acts, conditions.top_n)


def top_categories_of(actions: DataFrame, n: int) -> DataFrame:
    counts = category_counts(category_facts(actions))
    return rank_categories(counts, n).select("category_id", "click_count", "order_count", "pay_count")


def top_category_sessions(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS,
                          key: str = "click_category_id") -> DataFrame:
    """For each top category, its most clicking sessions."""
    t = Tables(spark, data_dir)
    cols = [*CATEGORY_INPUT, "click_product_id", "session_id"]
    acts = select_actions(t.actions(), t.users(), conditions, cols)
    return top_category_sessions_of(acts, conditions, key)


def top_category_sessions_of(actions: DataFrame, conditions: Conditions = DEFAULT_CONDITIONS,
                             key: str = "click_category_id") -> DataFrame:
    top = top_categories_of(actions, conditions.top_n)
    return top_sessions_of(actions, top, conditions.sessions_per_category, key)


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments of every category over all actions."""
    counts = all_category_counts(Tables(spark, data_dir).actions())
    return counts.select("category_id", "click_count", "order_count", "pay_count")


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category and session over all actions."""
    acts = distinct_typed(Tables(spark, data_dir).actions(), ["click_category_id", "session_id"])
    clicks = acts.where(F.col("click_category_id").isNotNull())
    return clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def action_category_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action exploded to one row per category it counts for."""
    # The fact table keeps the logged day as text, as partitions name it.
    acts = distinct_typed_with_raw_date(Tables(spark, data_dir).actions())
    return category_facts(acts, keep=["date", "session_id"]).select(
        "action_id", "item_pos", "kind", "category_id", "date", "session_id"
    )


def distinct_typed_with_raw_date(raw: DataFrame) -> DataFrame:
    """Deduped actions with typed category inputs and the raw ``date`` text."""
    cols = ["action_id", "date", "session_id", *CATEGORY_INPUT]
    acts = distinct_typed(raw.withColumnRenamed("date", "date_text"), ["date_text", "session_id", *CATEGORY_INPUT])
    return acts.withColumnRenamed("date_text", "date").select(*cols)


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per calendar day of the action time and category."""
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["action_time", *CATEGORY_INPUT]).withColumn("day", F.to_date("action_time"))
    counts = category_counts(category_facts(acts, keep=["day"]), ["day"])
    return counts.select("day", "category_id", "click_count", "order_count", "pay_count")


def category_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per click and payments per order of every category."""
    counts = all_category_counts(Tables(spark, data_dir).actions())
    return counts.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.try_divide(F.col("order_count"), F.col("click_count")).cast("double").alias("order_per_click"),
        F.try_divide(F.col("pay_count"), F.col("order_count")).cast("double").alias("pay_per_order"),
    )


def top_categories_per_area(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` categories of each area (city of the action)."""
    t = Tables(spark, data_dir)
    acts = distinct_typed(t.actions(), ["city_id", *CATEGORY_INPUT])
    cities = broadcast_if_bounded(t.cities().select("city_id", "area"))
    located = acts.join(cities, "city_id")
    counts = category_counts(category_facts(located, keep=["area"]), ["area"])
    ranked = top_n_per_group(counts, ["area"], count_order(), n)
    return ranked.select(
        "area", "category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int")
    )


def demographic_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category clicks by user gender and age band."""
    t = Tables(spark, data_dir)
    acts = distinct_typed(t.actions(), ["user_id", "click_category_id"])
    clicks = acts.where(F.col("click_category_id").isNotNull())
    profiles = user_profiles(t.users())
    joined = clicks.join(profiles, "user_id", "left")
    joined = joined.select(
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("age_band", F.lit("unknown")).alias("age_band"),
        F.col("click_category_id").alias("category_id"),
        "user_id",
    )
    return joined.groupBy("gender", "age_band", "category_id").agg(
        F.count(F.lit(1)).alias("click_count"), F.count_distinct("user_id").alias("users")
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """One profile per user: the row with the smallest username, then name;
    ``gender`` normalised to male/female/unknown and ``age_band``."""
    best = users.groupBy("user_id").agg(F.min(F.struct("username", "name", "gender", "age")).alias("p"))
    g = F.lower(F.regexp_replace(F.col("p.gender"), r"^\s+|\s+$", ""))
    gender = (
        F.when(g.isin("male", "m"), F.lit("male")).when(g.isin("female", "f"), F.lit("female")).otherwise(F.lit("unknown"))
    )
    age = F.col("p.age")
    band = (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 20, F.lit("<20"))
        .when(age < 30, F.lit("20-29"))
        .when(age < 40, F.lit("30-39"))
        .when(age < 50, F.lit("40-49"))
        .when(age < 60, F.lit("50-59"))
        .otherwise(F.lit("60+"))
    )
    return best.select("user_id", gender.alias("gender"), band.alias("age_band"))


def frequent_category_pairs(spark: SparkSession, data_dir: str, min_support: int = 20) -> DataFrame:
    """Category pairs ordered together at least ``min_support`` times, with lift.

    Pairs are formed inside one order's own category set (a handful of ids),
    never across orders.
    """
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["click_category_id", "order_category_ids"])
    orders = acts.where(F.col("click_category_id").isNull() & F.col("order_category_ids").isNotNull())
    sets = orders.select("action_id", F.array_sort(F.array_distinct("order_category_ids")).alias("cats")).where(
        F.size("cats") > 0
    )
    n_orders = sets.agg(F.count(F.lit(1)).alias("n"))
    singles = sets.select(F.explode("cats").alias("cat")).groupBy("cat").agg(F.count(F.lit(1)).alias("support"))
    indexed = sets.select("action_id", F.posexplode("cats").alias("i", "cat_a"), "cats")
    pairs = indexed.select(
        F.col("cat_a"), F.explode(F.slice("cats", F.col("i") + 2, F.size("cats"))).alias("cat_b")
    )
    counted = pairs.groupBy("cat_a", "cat_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_support
    )
    a = singles.select(F.col("cat").alias("cat_a"), F.col("support").alias("sa"))
    b = singles.select(F.col("cat").alias("cat_b"), F.col("support").alias("sb"))
    # The order total is one row; it joins every pair on a constant key.
    total = F.broadcast(n_orders.withColumn("_one", F.lit(1)))
    joined = counted.join(a, "cat_a").join(b, "cat_b").withColumn("_one", F.lit(1)).join(total, "_one")
    orders, n, sa, sb = (F.col(c).cast("double") for c in ("orders", "n", "sa", "sb"))
    lift = (orders * n) / (sa * sb)
    return joined.select("cat_a", "cat_b", "orders", lift.alias("lift"))


def approx_distinct_sessions_per_category(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sessions clicking each category per day.

    Copies of an action change no distinct count, so the raw clicks feed a
    DataSketches HLL per group directly, with no dedupe shuffle.
    """
    raw = Tables(spark, data_dir).actions()
    clicks = raw.where(F.col("click_category_id") != -1).select(
        F.to_date(typed_time("action_time")).alias("day"), F.col("click_category_id").alias("category_id"), "session_id"
    )
    return clicks.where(F.col("day").isNotNull()).groupBy("day", "category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("sessions_estimate")
    )


def top_category_sessions_by_product(spark: SparkSession, data_dir: str,
                                     conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """The top-session report as older runs computed it: clicks matched and
    counted by ``click_product_id`` against the top category ids; for
    reconciling with tables those runs published."""
    return top_category_sessions(spark, data_dir, conditions, key="click_product_id")
