"""Reports from models that learn on the logs.

Both models are fitted by Spark over all rows of their period, and take ``until`` to learn only from the
days before a date, so that later days can tell how good they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_AD_RULES, AdRules
from shoplens.functions.actions import CLICK, ORDER, PAY
from shoplens.operators.ranking import top_n_per_group
from shoplens.plans.actions import distinct_typed
from shoplens.plans.ads import parse_clicks, user_ad_counts_of
from shoplens.plans.categories import CATEGORY_INPUT, category_facts
from shoplens.sources.tables import Tables

#: How much more an order or a payment says about a taste than a click.
WEIGHTS = {CLICK: 1.0, ORDER: 3.0, PAY: 5.0}
PATTERNS = ("clicks", "ads", "top_ad_share", "places", "active_minutes", "clicks_per_minute", "night_share")


# ---------------------------------------------------------------- recommendations


def category_tastes(actions: DataFrame, until: dt.date | None = None) -> DataFrame:
    """(user_id, category_id, strength) from weighted clicks, orders and payments.

    The logarithm keeps a crawler from outweighing everybody else.
    """
    facts = category_facts(distinct_typed(actions, ["date", "user_id", *CATEGORY_INPUT]), keep=["date", "user_id"])
    if until:
        facts = facts.where(F.col("date") < F.lit(until))
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair]), F.col("kind"))
    return facts.groupBy("user_id", "category_id").agg(F.log1p(F.sum(weight)).alias("strength"))


def recommend_categories(tastes: DataFrame, n: int = 5, rank: int = 8, rounds: int = 10, seed: int = 11) -> DataFrame:
    """The ``n`` best categories of each user by implicit matrix factorisation: user_id, rank, category_id, score.

    The factors are held back strongly, so that users without a taste of their own get the popular categories.
    User and category ids must fit 32 bits.
    """
    if tastes.isEmpty():
        return tastes.selectExpr("user_id", "1 rank", "category_id", "strength score")
    model = ALS(userCol="user_id", itemCol="category_id", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=rounds,
                regParam=1.0, alpha=1.0, seed=seed).fit(tastes)
    best = model.recommendForAllUsers(n).select("user_id", F.posexplode("recommendations").alias("place", "r"))
    return best.select(F.col("user_id").cast("bigint").alias("user_id"), (F.col("place") + 1).alias("rank"),
                       F.col("r.category_id").cast("bigint").alias("category_id"), F.col("r.rating").cast("double").alias("score"))


# ---------------------------------------------------------------- click fraud


def click_patterns(clicks: DataFrame) -> DataFrame:
    """How each user clicked on each day: the ``PATTERNS`` per (user_id, day).

    Counts per user, day, ad and minute come first, so a bot's clicks are summed before they are shuffled.
    """
    minute = F.floor(F.unix_millis("ts") / 60_000)
    per_minute = clicks.where(F.col("day").isNotNull()).groupBy("user_id", "day", "ad_id", minute.alias("minute"), "city").agg(
        F.count(F.lit(1)).alias("n"))
    per_ad = per_minute.groupBy("user_id", "day", "ad_id").agg(F.sum("n").alias("n")).groupBy("user_id", "day").agg(
        F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("ads"), (F.max("n") / F.sum("n")).alias("top_ad_share"))
    at_night = F.when(F.col("minute") / 60 % 24 < 6, F.col("n")).otherwise(0)
    over_time = per_minute.groupBy("user_id", "day").agg(
        F.approx_count_distinct("city").alias("places"), F.approx_count_distinct("minute").alias("active_minutes"),
        (F.sum(at_night) / F.sum("n")).alias("night_share"))
    return per_ad.join(over_time, ["user_id", "day"]).withColumn("clicks_per_minute", F.col("clicks") / F.col("active_minutes"))


def score_fraud(patterns: DataFrame, caught: DataFrame, banned: DataFrame, until: dt.date | None = None) -> DataFrame:
    """user_id, day, clicks and the probability ``score`` that a user's day is like those ``caught`` (user_id, day).

    Other days of these users, and of users ``banned`` (user_id) for reasons that clicks need not show, teach
    nothing. Both classes weigh the same. Without a caught or an honest day to learn from, scores are 0.
    """
    known = caught.select("user_id").unionByName(banned.select("user_id")).distinct().withColumn("known", F.lit(True))
    marked = patterns.join(caught.select("user_id", "day").distinct().withColumn("caught", F.lit(True)), ["user_id", "day"], "left")
    marked = marked.join(known, "user_id", "left").withColumn("label", F.when(F.col("caught"), 1.0).when(F.col("known"), -1.0).otherwise(0.0))
    features = [F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in PATTERNS]
    marked = marked.select("user_id", "day", "clicks", "label", *features).persist()
    try:
        learned = marked.where(F.col("label") >= 0)
        learned = learned.where(F.col("day") < F.lit(until)) if until else learned
        sizes = {r.label: r["count"] for r in learned.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return marked.select("user_id", "day", "clicks", F.lit(0.0).alias("score"))
        joined = VectorAssembler(inputCols=[f"log_{c}" for c in PATTERNS], outputCol="raw").transform
        scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(joined(learned)).transform
        weight = F.when(F.col("label") == 1, F.lit(1 / sizes[1.0])).otherwise(F.lit(1 / sizes[0.0]))
        model = LogisticRegression(weightCol="weight", regParam=0.01).fit(scale(joined(learned)).withColumn("weight", weight))
        return model.transform(scale(joined(marked))).select("user_id", "day", "clicks", vector_to_array("probability")[1].alias("score"))
    finally:
        marked.unpersist()


# ---------------------------------------------------------------- jobs


def category_recommendations(spark: SparkSession, data_dir: str, until: dt.date | None = None, n: int = 5) -> DataFrame:
    """The categories to show each user first, learned from what all users click, order and pay for."""
    return recommend_categories(category_tastes(Tables(spark, data_dir).actions(), until), n)


def click_fraud_scores(spark: SparkSession, data_dir: str, until: dt.date | None = None,
                       rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """How much each user's clicks of a day look like those of users whom the threshold rule bans."""
    t = Tables(spark, data_dir)
    clicks = parse_clicks(t.ads_log(), rules.zone)
    counts = user_ad_counts_of(clicks.where(F.col("day") < F.lit(until)) if until else clicks)
    return score_fraud(click_patterns(clicks), counts.where(F.col("click_count") >= rules.threshold), t.blacklist(), until)
