"""Attribution and unpaid orders against a plain replay of the log, over the tables and their odd copy."""

import collections
import re

import pytest

from shoplens.config import DEFAULT_AD_RULES
from shoplens.plans import ads, sales

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")


def actions(spark, folder):
    """One of each action with a readable time, in order, with its kind."""
    rows = {r.action_id: r for r in spark.read.parquet(f"{folder}/user_visit_action.parquet").collect()}

    def kind(r):
        if r.click_category_id != -1:
            return "click"
        named = [("order", r.order_category_ids), ("pay", r.pay_category_ids), ("search", r.search_keyword)]
        return next((k for k, value in named if value is not None), "none")

    return sorted(((r.action_time, r.action_id, kind(r), r) for r in rows.values() if TIME.fullmatch(r.action_time)), key=lambda x: x[:2])


def items(text):
    return {int(i) for i in map(str.strip, (text or "").split(",")) if re.fullmatch("[0-9]+", i)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_searches_that_sell(spark, data_root, name):
    latest, searches, orders, selling = {}, collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for _, action_id, kind, r in actions(spark, f"{data_root}/{name}"):
        keyword = (r.search_keyword or "").strip().lower()
        if kind == "search" and keyword:
            latest[r.session_id] = keyword, action_id
            searches[keyword] += 1
        elif kind == "order" and r.session_id in latest:
            keyword, search = latest[r.session_id]
            orders[keyword] += 1
            selling[keyword].add(search)
    got = sales.search_order_attribution(spark, f"{data_root}/{name}").collect()
    want = {(k, n, orders[k], len(selling[k]), len(selling[k]) / n) for k, n in searches.items()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want and sum(orders.values()) > 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_unpaid_orders(spark, data_root, name):
    still = {}
    for time, _, kind, r in actions(spark, f"{data_root}/{name}"):
        if kind == "order":
            for product in items(r.order_product_ids):
                still[r.user_id, product] = time, still.get((r.user_id, product), ("", 0))[1] + 1
        elif kind == "pay":
            for product in items(r.pay_product_ids):
                still.pop((r.user_id, product), None)
    names = {r.product_id: r.product_name for r in spark.read.parquet(f"{data_root}/{name}/product_info.parquet").collect()}
    got = sales.unpaid_orders(spark, f"{data_root}/{name}").collect()
    want = {(user, product, names.get(product), time, n) for (user, product), (time, n) in still.items()}
    assert len(got) == len(want) and {(*r[:3], str(r.last_order_time), r.open_orders) for r in got} == want


@pytest.mark.parametrize("threshold", [100, 5])
def test_clicks_after_the_threshold(spark, data_root, threshold):
    folder = f"{data_root}/sf0.01"
    prior = {r.user_id for r in spark.read.parquet(f"{folder}/ad_blacklist.parquet").collect()}
    topic = ads.with_reason(spark.read.parquet(f"{folder}/ads_replay.parquet")).where("reason is null")
    clicks = topic.selectExpr("batch_id", "arrival_ts", "kafka_partition", "kafka_offset", "fields[3] user_id",
                              "fields[4] ad_id", "cast(fields[0] as bigint) div 86400000 day").collect()
    counts, reached, batch_clicks = collections.Counter(), {}, collections.defaultdict(list)
    for r in sorted(clicks, key=lambda r: r[:4]):
        if r.user_id in prior:
            continue
        counts[r.user_id, r.day, r.ad_id] += 1
        batch_clicks[r.user_id, r.batch_id].append(r)
        if counts[r.user_id, r.day, r.ad_id] == threshold:
            reached.setdefault(r.user_id, r)
    want = set()
    for user, r in reached.items():
        own = batch_clicks[user, r.batch_id]
        want.add((user, r.batch_id, r.day, r.ad_id, len(own), len(own) - own.index(r) - 1))
    got = ads.ban_lift_audit(spark, folder, DEFAULT_AD_RULES.with_(threshold=threshold))
    got = got.selectExpr("user_id", "ban_batch", "datediff(day, date'1970-01-01')", "ad_id", "batch_clicks", "excess_clicks").collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
