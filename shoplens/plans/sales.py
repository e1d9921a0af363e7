"""What leads to orders, and what becomes of them.

``search_order_attribution`` credits orders to the search before them; ``unpaid_orders``
finds what was ordered and not paid for since. Actions run in the order of their time, then id;
those without a readable time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.actions import ORDER, PAY, SEARCH, action_kind
from shoplens.functions.text import fold_keyword
from shoplens.operators.lookback import with_latest_before
from shoplens.plans.actions import distinct_typed
from shoplens.sources.tables import Tables

KIND_INPUT = ["click_category_id", "order_category_ids", "pay_category_ids", "search_keyword"]


def timed_actions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Deduped, typed actions with a readable time and their ``kind``."""
    typed = distinct_typed(raw, ["action_time", *columns, *KIND_INPUT])
    return typed.where(F.col("action_time").isNotNull()).withColumn("kind", action_kind())


def keyword_sales(actions: DataFrame) -> DataFrame:
    """Searches and credited orders per keyword; ``actions`` as ``timed_actions`` with ``session_id``."""
    events = actions.where(F.col("kind").isin(SEARCH, ORDER)).select(
        "action_id", "session_id", "action_time", "kind", F.when(F.col("kind") == SEARCH, fold_keyword("search_keyword")).alias("keyword"))
    events = events.where((F.col("kind") == ORDER) | (F.col("keyword") != ""))
    credited = with_latest_before(events, ["session_id"], ["action_time", "action_id"], F.col("kind") == SEARCH, ["keyword"],
                                  F.col("kind") == ORDER).where(F.col("latest").isNotNull())
    selling = credited.groupBy("latest.keyword", "latest.action_id").agg(F.count(F.lit(1)).alias("orders"))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    searched = events.where(F.col("kind") == SEARCH).select("keyword", one.alias("searches"), none.alias("orders"), none.alias("selling"))
    both = searched.unionByName(selling.select("keyword", none.alias("searches"), "orders", one.alias("selling")))
    totals = both.groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.sum("orders").alias("orders"), F.sum("selling").alias("selling_searches"))
    return totals.withColumn("selling_rate", F.col("selling_searches") / F.col("searches"))


def open_orders(actions: DataFrame) -> DataFrame:
    """Per user and product ordered since its last payment: last_order_time and open_orders.

    Payments and orders are summed per (user, product), so a very active user is spread over the products.
    """
    ids = F.when(F.col("kind") == ORDER, F.col("order_product_ids")).when(F.col("kind") == PAY, F.col("pay_product_ids"))
    items = actions.select("user_id", "kind", F.struct("action_time", "action_id").alias("at"),
                           F.explode(F.array_distinct(ids)).alias("product_id"))
    paid = items.where(F.col("kind") == PAY).groupBy("user_id", "product_id").agg(F.max("at").alias("paid"))
    ordered = items.where(F.col("kind") == ORDER).join(paid, ["user_id", "product_id"], "left")
    return ordered.where(F.col("paid").isNull() | (F.col("at") > F.col("paid"))).groupBy("user_id", "product_id").agg(
        F.max("at.action_time").alias("last_order_time"), F.count(F.lit(1)).alias("open_orders"))


# ---------------------------------------------------------------- jobs


def search_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search keywords sell: each order is credited to the latest search before it in the session."""
    return keyword_sales(timed_actions(Tables(spark, data_dir).actions(), ["session_id"]))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that users ordered and have not paid for since."""
    t = Tables(spark, data_dir)
    unpaid = open_orders(timed_actions(t.actions(), ["user_id", "order_product_ids", "pay_product_ids"]))
    return unpaid.join(t.products().select("product_id", "product_name"), "product_id", "left").select(
        "user_id", "product_id", "product_name", "last_order_time", "open_orders")
