"""Area reports: product clicks by area with city shares, traffic, searches.

An action's area comes from its city (``city_info``, a small fixed dimension
broadcast behind a row-count check); a null or unknown city drops the action.
Products are grouped by id, city shares by city name, so two city ids sharing
a name merge in the remark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONDITIONS, Conditions
from shoplens.functions.text import fold_keyword
from shoplens.operators.joins import broadcast_if_bounded
from shoplens.operators.ranking import top_n_per_group
from shoplens.operators.shares import counts_by_name, with_remark
from shoplens.plans.actions import distinct_typed
from shoplens.sources.tables import Tables


def product_clicks_by_city(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Deduped product clicks (click_product_id > -1) with area and city name."""
    clicks = distinct_typed(raw.where(F.col("click_product_id") > -1), ["click_product_id", "city_id"])
    dims = broadcast_if_bounded(cities.select("city_id", "city_name", "area"))
    return clicks.join(dims, "city_id").select("area", "city_name", F.col("click_product_id").alias("product_id"))


def area_city_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (area, product_id, city_name); the partial aggregate behind
    both the product counts and the city remark."""
    return clicks.groupBy("area", "product_id", "city_name").agg(F.count(F.lit(1)).alias("n"))


def product_shares(clicks: DataFrame) -> DataFrame:
    """(area, product_id, click_count, shares) with the clicks of each city."""
    return counts_by_name(area_city_counts(clicks), ["area", "product_id"], "city_name", "n")


def rank_area_products(counts: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Rank products per area with ties kept (rank = 1 + products with more
    clicks), keep rank <= n, and only then name them: a product missing from
    ``products`` keeps its rank but gives no row."""
    ranked = top_n_per_group(counts, ["area"], [F.desc("click_count")], n, keep_ties=True)
    return ranked.join(products.select("product_id", "product_name"), "product_id")


def top_area_products_of(actions: DataFrame, cities: DataFrame, products: DataFrame,
                         conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    shares = product_shares(product_clicks_by_city(actions, cities))
    ranked = rank_area_products(shares, products, conditions.products_per_area)
    return with_remark(ranked, conditions.leading_cities, conditions.other_label).select(
        "area", "product_id", "product_name", "click_count", F.col("rank").cast("int"), "remark")


# ---------------------------------------------------------------- jobs


def top_area_products(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """Top clicked products per area, ties kept, with leading-city remark."""
    t = Tables(spark, data_dir)
    return top_area_products_of(t.actions(), t.cities(), t.products(), conditions)


def area_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks per area and product."""
    t = Tables(spark, data_dir)
    clicks = product_clicks_by_city(t.actions(), t.cities())
    return clicks.groupBy("area", "product_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_product_city_remark(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """City-share remark of every area and product."""
    t = Tables(spark, data_dir)
    shares = product_shares(product_clicks_by_city(t.actions(), t.cities()))
    return with_remark(shares, conditions.leading_cities, conditions.other_label)


def unknown_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked products missing from the product table."""
    t = Tables(spark, data_dir)
    clicks = distinct_typed(t.actions().where(F.col("click_product_id") > -1), ["click_product_id", "session_id"])
    missing = clicks.join(
        t.products().select(F.col("product_id").alias("click_product_id")), "click_product_id", "left_anti"
    )
    return missing.groupBy(F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"), F.count_distinct("session_id").alias("sessions")
    )


def hourly_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and distinct sessions per area and hour."""
    t = Tables(spark, data_dir)
    acts = distinct_typed(t.actions(), ["city_id", "session_id", "action_time"])
    dims = broadcast_if_bounded(t.cities().select("city_id", "area"))
    t_ = F.col("action_time")
    hour = F.make_timestamp_ntz(F.year(t_), F.month(t_), F.dayofmonth(t_), F.hour(t_), F.lit(0), F.lit(0))
    located = acts.join(dims, "city_id").select("area", hour.alias("hour"), "session_id")
    return located.groupBy("area", "hour").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("session_id").alias("sessions")
    )


def top_search_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most searched keywords per area, case and edge white space folded."""
    t = Tables(spark, data_dir)
    acts = distinct_typed(t.actions().where(F.col("search_keyword").isNotNull()), ["city_id", "search_keyword"])
    dims = broadcast_if_bounded(t.cities().select("city_id", "area"))
    searches = acts.join(dims, "city_id").select("area", fold_keyword("search_keyword").alias("keyword")).where(
        F.col("keyword") != ""
    )
    counts = searches.groupBy("area", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    ranked = top_n_per_group(counts, ["area"], [F.desc("searches"), F.asc("keyword")], n)
    return ranked.select("area", "keyword", "searches", F.col("rank").cast("int"))
