"""Hand-made cases with known answers, including the odd rows each rule is about.

The actions, users, cities and clicks below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.config import Conditions
from shoplens.functions.ids import has_junk_item, parse_id_list
from shoplens.functions.text import percent_text
from shoplens.operators import gate
from shoplens.plans import ads, areas, categories, pages
from shoplens.plans.actions import select_actions

ACTIONS = """\
1|2019-03-20|1|s1|1|2019-03-20 10:00:00|phone|-1|-1|||||1
2|2019-03-20|1|s1|2|2019-03-20 10:00:05||1|10|||||1
3|2019-03-20|1|s1|3|2019-03-20 10:00:05||1|10|||||2
4|2019-03-20|1|s1|4|2019-03-20 10:00:20||-1|-1|1,2|10,20|||1
5|2019-03-21|2|s2|1|2019-03-21 09:00:00||2|20|||||3
6|2019-03-21|2|s2|9|2019-03-21 09:00:10||1|10|||||3
7|2019-03-21|2|s2|2|2019-03-21 09:00:20||-1|-1|||2,3|20|3
8|2019-03-24|3|s3|1|2019-03-24 23:59:50||2|1|||||4
9|2019-03-24|3|s3|2|2019-03-24 23:59:59||1|10|3|20|||1
10|2019-03-25|3|s3|3|2019-03-25 00:00:05||2|2|||||2
11|2019-03-22|4|s4|1|2019-03-22 12:00:00||3|3|||||1
12|2019-03-22|9|s5|1|2019-03-22 12:00:00||3|99|||||4"""

CONDITIONS = Conditions(
    start_date=dt.date(2019, 3, 20), end_date=dt.date(2019, 3, 24), min_age=20, max_age=50, page_flow=(1, 2, 3, 4, 5)
)


def _parse(v, t):
    if v == "":
        return None
    return int(v) if t in ("bigint", "int") else v


@pytest.fixture(scope="module")
def tables(spark):
    names = [f.name for f in schemas.USER_VISIT_ACTION.fields]
    types = [f.dataType.simpleString() for f in schemas.USER_VISIT_ACTION.fields]
    rows = [tuple(_parse(v, t) for v, t in zip(line.split("|"), types)) for line in ACTIONS.splitlines()]
    # A re-shipped copy of action 2 must count once.
    rows.append(rows[1])
    acts = spark.createDataFrame(rows, schemas.USER_VISIT_ACTION)
    users = spark.createDataFrame(
        [(1, "u1", "n1", 20, None, None), (2, "u2", "n2", 35, None, None), (3, "u3", "n3", 50, None, None),
         (4, "u4", "n4", 55, None, None), (3, "u3", "n3", 50, None, None)],
        schemas.USER_INFO,
    )
    cities = spark.createDataFrame(
        [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "North"), (4, "Dune", "South")], schemas.CITY_INFO
    )
    products = spark.createDataFrame(
        [(1, "p1", None), (2, "p2", None), (3, "p3", None), (10, "p10", None), (20, "p20", None)], schemas.PRODUCT_INFO
    )
    assert names[0] == "action_id"
    return acts, users, cities, products


def test_filter_actions_bounds_and_unknown_users(tables):
    acts, users, _, _ = tables
    got = sorted(r.action_id for r in select_actions(acts, users, CONDITIONS).collect())
    assert got == list(range(1, 10))


def test_filter_actions_literal_age_bound(tables):
    acts, users, _, _ = tables
    literal = CONDITIONS.with_(min_age=50, max_age=None, start_date=None, end_date=None)
    got = sorted(r.action_id for r in select_actions(acts, users, literal).collect())
    assert got == [8, 9, 10, 11]


def test_top_categories(tables):
    acts, users, _, _ = tables
    filtered = select_actions(acts, users, CONDITIONS)
    got = [tuple(r) for r in categories.top_categories_of(filtered, 10).collect()]
    assert got == [(1, 4, 1, 0), (2, 2, 1, 1), (3, 0, 0, 1)]


def test_top_category_sessions(tables):
    acts, users, _, _ = tables
    filtered = select_actions(acts, users, CONDITIONS)
    got = sorted(tuple(r)[:3] for r in categories.top_category_sessions_of(filtered, CONDITIONS).collect())
    assert got == [(1, "s1", 2), (1, "s2", 1), (1, "s3", 1), (2, "s2", 1), (2, "s3", 1)]
    literal = sorted(tuple(r)[:3] for r in categories.top_category_sessions_of(filtered, CONDITIONS, key="click_product_id").collect())
    assert literal == [(1, "s3", 1)]


def test_page_conversion(tables):
    acts, users, _, _ = tables
    filtered = select_actions(acts, users, CONDITIONS, cluster_by=["session_id"])
    got = sorted((r.step, r.jump_count, r.visit_count, r.rate_text) for r in pages.page_conversion_of(filtered, (1, 2, 3, 4, 5)).collect())
    assert got == [("1-2", 2, 3, "66.67%"), ("2-3", 1, 3, "33.33%"), ("3-4", 1, 1, "100.00%")]


def test_top_area_products_remarks(tables):
    acts, _, cities, products = tables
    got = sorted(
        (r.area, r.product_name, r.click_count, r.remark, r.rank)
        for r in areas.top_area_products_of(acts, cities, products, CONDITIONS).collect()
    )
    assert got == [
        ("North", "p10", 4, "Alder:50.00%,Birch:25.00%,其他:25.00%", 1),
        ("North", "p2", 1, "Birch:100.00%,其他:.00%", 2),
        ("North", "p20", 1, "Cedar:100.00%,其他:.00%", 2),
        ("North", "p3", 1, "Alder:100.00%,其他:.00%", 2),
        ("South", "p1", 1, "Dune:100.00%,其他:.00%", 1),
    ]


def test_percent_text(spark):
    rows = spark.createDataFrame([(1, 200), (1, 32), (2, 3), (5, 5), (0, 4), (1, 1000), (1, 4000), (3, 4000), (1, 0)], "n long, d long")
    got = [r.t for r in rows.select(percent_text("n", "d").alias("t")).collect()]
    assert got == [".50%", "3.12%", "66.67%", "100.00%", ".00%", ".10%", ".02%", ".08%", None]


def test_times_beyond_a_timestamp_keep_the_click(spark):
    from shoplens.functions.ads import parsed_columns

    # Messages made up for this test; both times have a valid form.
    rows = spark.createDataFrame([("999999999999999999,North,Alder,u1,a1",), ("1775433600000,North,Alder,u1,a1",)], "value string")
    got = rows.select(*parsed_columns("value")).collect()
    assert [(r.ts is None, r.day is None, r.ad_id) for r in got] == [(True, True, "a1"), (False, False, "a1")]


def test_id_lists(spark):
    rows = spark.createDataFrame([("4, 9",), ("3,,7",), ("3,",), ("",), ("n/a",), (None,), ("1,1",), ("99999999999999999999,2",)], "s string")
    got = [(r.a, r.j) for r in rows.select(parse_id_list("s").alias("a"), has_junk_item("s").alias("j")).collect()]
    assert got == [([4, 9], False), ([3, 7], True), ([3], True), ([], False), ([], True), (None, None), ([1, 1], False), ([2], True)]


# Ad clicks: (batch second, message); threshold 3.
CLICKS = [
    (1, "1553040001000,North,Alder,u1,a1"),
    (1, "1553040002000,North,Alder,u1,a1"),
    (1, "1553040003000,North,Birch,u2,a1"),
    (1, "1553040004000,South,Dune,u2,a2"),
    (2, "1553040005000,North,Alder,u1,a1"),
    (2, "1553040006000,North,Alder,u1,a2"),
    (2, "1553040007000,North,Birch,u2,a1"),
    (3, "1553040008000,North,Alder,u1,a3"),
    (3, "1553040009000,North,Birch,u3,a3"),
    (3, "1553040010000,North,Birch,u3,a4"),
    (3, "1553126400000,North,Birch,u2,a1"),
    (3, "1553126401000,South,Dune,u1,a2"),
]

EXPECTED_DAILY = sorted([
    ("2019-03-20", "North", "Alder", "a1", 3), ("2019-03-20", "North", "Alder", "a2", 1),
    ("2019-03-20", "North", "Birch", "a1", 2), ("2019-03-20", "North", "Birch", "a3", 1),
    ("2019-03-20", "North", "Birch", "a4", 1), ("2019-03-20", "South", "Dune", "a2", 1),
    ("2019-03-21", "North", "Birch", "a1", 1),
])

EXPECTED_TOP = sorted([
    ("2019-03-20", "North", '[{"a1":5},{"a2":1},{"a3":1}]'),
    ("2019-03-20", "South", '[{"a2":1}]'),
    ("2019-03-21", "North", '[{"a1":1}]'),
])


def ad_log(spark, clicks=CLICKS):
    rows = [("ads_log", 0, i, dt.datetime(2019, 3, 20, 0, 0, b, tzinfo=dt.timezone.utc), v) for i, (b, v) in enumerate(clicks)]
    return spark.createDataFrame(rows, schemas.ADS_LOG)


def test_gate_and_totals(spark):
    log = ad_log(spark)
    prior = spark.createDataFrame([], schemas.AD_BLACKLIST)
    rules = ads.DEFAULT_AD_RULES.with_(threshold=3)
    clicks = ads.parse_clicks(log)
    admitted = ads.admitted_of(clicks, prior, rules)
    assert admitted.count() == 10
    daily = sorted((r.day.isoformat(), r.area, r.city, r.ad_id, r.click_count) for r in ads.daily_counts_of(admitted).collect())
    assert daily == EXPECTED_DAILY
    ranked = ads.rank_area_ads(ads.area_counts_of(ads.daily_counts_of(admitted)), 3)
    top = sorted((r.day.isoformat(), r.area, r.top_ads_json) for r in ads.pack_top_ads(ranked).collect())
    assert top == EXPECTED_TOP
    assert [r.user_id for r in ads.offenders(clicks, 3).collect()] == ["u1"]
    events = gate.ban_events(gate.with_batch(clicks), 3).collect()
    assert [(e["user_id"], e["ad_id"], e["count"]) for e in events] == [("u1", "a1", 3)]


def test_prior_blacklist_drops_everything(spark):
    log = ad_log(spark)
    prior = spark.createDataFrame([("u3",)], schemas.AD_BLACKLIST)
    rules = ads.DEFAULT_AD_RULES.with_(threshold=3)
    admitted = ads.admitted_of(ads.parse_clicks(log), prior, rules)
    assert admitted.where("user_id = 'u3'").count() == 0
    assert admitted.count() == 8


def test_ad_log_rejects(spark):
    # Made-up malformed messages, one per rule.
    bad = [(1, "1553040001000,North,Alder"), (1, ""), (1, "t1553040001000,North,Alder,u1,a1"),
           (1, "1553040001000,North,Alder,,a1"), (1, " 1553040001000 , North , Alder , u1 , a1 ,extra")]
    log = ad_log(spark, bad)
    got = sorted((r.kafka_offset, r.reason) for r in ads.reject_messages(log).collect())
    assert got == [(0, "short"), (1, "short"), (2, "bad_time"), (3, "empty_field")]
    ok = ads.parse_clicks(log).collect()
    assert [(r.area, r.city, r.user_id, r.ad_id) for r in ok] == [("North", "Alder", "u1", "a1")]


def test_bucketed_session_steps_equal_a_plain_window(spark):
    """A made-up long session (many buckets, one-row buckets, equal times at
    bucket edges) and a short one; look-ahead 1 and 2 and positions must equal
    a window over whole sessions."""
    import random

    from pyspark.sql import Window

    from shoplens.operators.sessions import with_session_steps

    rnd = random.Random(7)
    rows, aid = [], 0
    start = dt.datetime(2019, 3, 20, 23, 50, 0)
    t = start
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([0, 0, 1, 3, 9, 20, 61, 130]))
        aid += 1
        rows.append(("hot", aid, rnd.randint(1, 9), t))
    for j in range(5):
        aid += 1
        rows.append(("short", aid, j, start + dt.timedelta(seconds=j)))
    df = spark.createDataFrame(rows, "session_id string, action_id long, page_id long, action_time timestamp_ntz")
    got = with_session_steps(df, offsets=2, bucket_seconds=60, with_seq=True).select(
        "action_id", "seq", "next_page_id", "next_page_id_2"
    )
    no_seq = with_session_steps(df, offsets=2, bucket_seconds=60).select("action_id", "next_page_id", "next_page_id_2")
    assert sorted(map(tuple, no_seq.collect())) == sorted((a, b, c) for a, _, b, c in map(tuple, got.collect()))
    w = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    want = df.select(
        "action_id", F.row_number().over(w).alias("seq"), F.lead("page_id", 1).over(w).alias("next_page_id"),
        F.lead("page_id", 2).over(w).alias("next_page_id_2"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_pack_and_unpack_keys(spark):
    from shoplens.functions.text import pack_key, unpack_key

    df = spark.createDataFrame([("2019-03-20", "North", "Alder", "a1")], "day string, area string, city string, ad string")
    packed = df.select(pack_key("day", "area", "city", "ad").alias("k"))
    assert packed.first().k == "2019-03-20:North:Alder:a1"
    back = packed.select(*[unpack_key("k", i).alias(f"p{i}") for i in range(1, 5)]).first()
    assert tuple(back) == ("2019-03-20", "North", "Alder", "a1")
