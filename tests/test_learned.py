"""The learned reports are held against simple rules on days they have not seen."""

import collections
import datetime as dt
import itertools
import random

from shoplens.plans import learned
from shoplens.plans.ads import offenders, parse_clicks


def test_recommendations_beat_popularity_where_users_have_tastes(spark):
    """Made-up users with one of three tastes, on top of categories that everybody visits."""
    rng = random.Random(3)
    rows, later, total = [], collections.defaultdict(collections.Counter), collections.Counter()
    for user, day in itertools.product(range(300), ("2026-04-06", "2026-04-07", "2026-04-08")):
        for _ in range(8):
            category = rng.randint(1, 4) if rng.random() < 0.3 else 10 * (user % 3 + 1) + rng.randint(0, 4)
            if day == "2026-04-08":
                later[user][category] += 1
            else:
                total[category] += 1
            rows.append((len(rows), day, user, category, None, None))
    schema = "action_id long, date string, user_id long, click_category_id long, order_category_ids string, pay_category_ids string"
    best = learned.recommend_categories(learned.category_tastes(spark.createDataFrame(rows, schema), dt.date(2026, 4, 8))).collect()
    assert len(best) == 5 * 300 and {r["rank"] for r in best} == {1, 2, 3, 4, 5}
    popular = [c for c, _ in total.most_common(5)]
    assert sum(later[r.user_id][r.category_id] for r in best) > 1.5 * sum(later[u][c] for u in later for c in popular)


def ranking_quality(rows, key, bad):
    """The probability that a banned user's day ranks above an honest one's."""
    won = banned = honest = 0
    for _, tied in itertools.groupby(sorted(rows, key=key), key=key):
        tied = [r.user_id in bad for r in tied]
        won += sum(tied) * (honest + (len(tied) - sum(tied)) / 2)
        banned, honest = banned + sum(tied), honest + len(tied) - sum(tied)
    return won / banned / honest


def test_fraud_scores_beat_click_counts_on_later_days(spark, data_root):
    folder, until = f"{data_root}/sf0.1", dt.date(2026, 4, 10)
    bad = {r.user_id for r in offenders(parse_clicks(spark.read.parquet(f"{folder}/ads_log.parquet")), 100).collect()}
    prior = {r.user_id for r in spark.read.parquet(f"{folder}/ad_blacklist.parquet").collect()}
    rows = [r for r in learned.click_fraud_scores(spark, folder, until).collect() if r.day >= until and r.user_id not in prior - bad]
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranking_quality(rows, lambda r: r.score, bad) >= ranking_quality(rows, lambda r: r.clicks, bad)


def test_without_anybody_banned_scores_are_zero(spark, data_root):
    from shoplens.config import DEFAULT_AD_RULES

    scores = learned.click_fraud_scores(spark, f"{data_root}/sf0.001", rules=DEFAULT_AD_RULES.with_(threshold=10**6))
    assert {r.score for r in scores.collect()} == {0.0}
