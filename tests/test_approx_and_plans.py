"""Approximate reports stay within their error bounds against exact counts,
and batch plans keep the shapes they are designed for."""

import pytest
from pyspark.sql import functions as F

from shoplens.config import AdRules
from shoplens.plans import ads, areas, categories, pages
from shoplens.sources.tables import Tables


def test_unique_ad_users_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = ads.approx_unique_ad_users(spark, d)
    exact = ads.parse_ad_log(spark, d).groupBy("day", "ad_id").agg(F.count_distinct("user_id").alias("exact"))
    rows = est.join(exact, ["day", "ad_id"], "full_outer").collect()
    for r in rows:
        assert r.exact is not None and r.users_estimate is not None
        if r.exact <= 100:
            assert r.users_estimate == r.exact
        assert abs(r.users_estimate - r.exact) <= 0.05 * r.exact


def test_distinct_sessions_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = categories.approx_distinct_sessions_per_category(spark, d)
    raw = Tables(spark, d).actions().where("click_category_id <> -1")
    exact = raw.select(F.to_date(F.to_timestamp("action_time")).alias("day"), F.col("click_category_id").alias("category_id"),
                       "session_id").groupBy("day", "category_id").agg(F.count_distinct("session_id").alias("exact"))
    rows = est.join(exact, ["day", "category_id"], "full_outer").collect()
    assert rows
    for r in rows:
        assert abs(r.sessions_estimate - r.exact) <= 0.05 * r.exact


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    clicks = ads.parse_ad_log(spark, d)
    exact = clicks.groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("c"))
    totals = clicks.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    est = {(r.day, r.ad_id): r.est_clicks for r in ads.approx_heavy_hitter_ads(spark, d).collect()}
    for r in exact.join(totals, "day").collect():
        key = (r.day, r.ad_id)
        if r.c >= 0.01 * r.n:
            assert key in est
        if r.c < 0.009 * r.n:
            assert key not in est
        if key in est:
            assert abs(est[key] - r.c) <= 0.001 * r.n


def test_dwell_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = {r.page_id: r for r in pages.approx_dwell_time_quantiles(spark, d).collect()}
    from shoplens.operators.sessions import with_next_time

    acts = with_next_time(pages.session_actions(Tables(spark, d).actions()))
    dwell = acts.where("next_action_time is not null").select(
        "page_id", F.timestamp_diff("SECOND", F.col("action_time"), F.col("next_action_time")).alias("s")
    )
    per_page = dwell.groupBy("page_id").agg(F.collect_list("s").alias("v")).collect()
    for r in per_page:
        v, n = sorted(r.v), len(r.v)
        g = got[r.page_id]
        assert g.n == n
        for q, x in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert sum(1 for y in v if y <= x) >= (q - 0.01) * n
            assert sum(1 for y in v if y >= x) >= (1 - q - 0.01) * n


def test_pagerank_fixed_point(spark, data_root):
    d = f"{data_root}/sf0.001"
    ranks = {r.page_id: r.rank_value for r in pages.page_rank_pages(spark, d).collect()}
    jumps = pages.page_jump_counts(spark, d).collect()
    assert abs(sum(ranks.values()) - 1) < 1e-9
    n = len(ranks)
    out = {}
    for j in jumps:
        out[j.from_page] = out.get(j.from_page, 0) + j.jump_count
    dangling = sum(r for p, r in ranks.items() if p not in out)
    inflow = {p: 0.0 for p in ranks}
    for j in jumps:
        inflow[j.to_page] += ranks[j.from_page] * j.jump_count / out[j.from_page]
    for p, r in ranks.items():
        assert abs(r - (0.15 / n + 0.85 * (inflow[p] + dangling / n))) < 1e-9


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: categories.top_categories(s, d),
    lambda s, d: categories.top_category_sessions(s, d),
    lambda s, d: pages.page_conversion(s, d),
    lambda s, d: areas.top_area_products(s, d),
    lambda s, d: ads.daily_ad_counts(s, d),
])
def test_batch_plans_stay_in_the_jvm(spark, data_root, build):
    plan = _plan(build(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_group_top_n_limits_before_the_shuffle(spark, data_root):
    df = categories.top_categories_per_area(spark, f"{data_root}/sf0.001")
    df.explain()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, data_root):
    df = categories.category_action_counts(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<action_id:bigint,click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan


def test_date_filter_is_pushed_down(spark, data_root):
    plan = _plan(categories.top_categories(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-04-07), LessThanOrEqual(date,2026-04-11)" in plan


def test_pagerank_fallback_iteration_agrees(spark):
    """A made-up graph with a dangling node and a self-loop; the doubling path
    and the bounded-kernel iteration give the same ranks."""
    from shoplens.operators.pagerank import pagerank

    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 1), (1, 4, 1), (2, 1, 5)], "src long, dst long, w long")
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "node long")
    fast = dict(map(tuple, pagerank(edges, nodes).collect()))
    slow = dict(map(tuple, pagerank(edges, nodes, max_kernel_rows=0).collect()))
    assert fast.keys() == slow.keys() == {1, 2, 3, 4, 5}
    for k in fast:
        assert abs(fast[k] - slow[k]) < 1e-10
    assert abs(sum(fast.values()) - 1) < 1e-12


def test_session_windows_split_by_time_bucket(spark, data_root):
    plan = pages.page_jump_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "lead(" in line]
    assert windows and all("_bucket" in line.split("windowspecdefinition(")[1] for line in windows)


@pytest.mark.parametrize("table, build", [
    ("user_visit_action", pages.page_jump_counts),
    ("user_visit_action", pages.page_conversion),
    ("user_visit_action", pages.top_page_paths),
    ("user_visit_action", pages.session_next_page),
    # Few users reach 100 clicks in the small tables, and a join with no bans is dropped from the final plan.
    ("ads_log", lambda s, d: ads.admitted_of(
        ads.parse_clicks(Tables(s, d).ads_log()), Tables(s, d).blacklist(), AdRules(threshold=3))),
])
def test_each_log_is_scanned_once(spark, data_root, table, build):
    df = build(spark, f"{data_root}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert len(scans) == 1 and "ReusedExchange" in final


def test_a_longer_log_makes_more_tasks_of_the_session_steps(spark, scratch, monkeypatch):
    """Rows in a task stay bounded, and the jumps are the same. The log is made up: sessions of four pages, half of it shipped twice."""
    from shoplens import schemas
    from shoplens.operators import dedupe
    from shoplens.plans import pages

    log = spark.range(4000).selectExpr(
        "id action_id", "'2026-04-06' date", "id div 4 user_id", "concat('s', id div 4) session_id", "id % 4 page_id",
        "concat('2026-04-06 10:00:0', id % 4) action_time", "-1L click_category_id", "-1L click_product_id")
    for field in schemas.USER_VISIT_ACTION.fields:
        if field.name not in log.columns:
            log = log.withColumn(field.name, F.lit(None).cast(field.dataType))
    log.unionByName(log.where("action_id < 2000")).write.parquet(f"{scratch}/user_visit_action.parquet")
    monkeypatch.setattr(dedupe, "TASK_ROWS", 200)
    acts = pages.session_actions(spark.read.parquet(f"{scratch}/user_visit_action.parquet"))
    sizes = [r[0] for r in acts.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 4000 and max(sizes) < 400
    assert sorted(map(tuple, pages.page_jump_counts(spark, scratch).collect())) == [(0, 1, 1000), (1, 2, 1000), (2, 3, 1000)]


def test_audience_cube_shuffles_counts_and_not_sixteen_copies(spark, scratch, monkeypatch):
    """Users are counted where their rows lie, also when there are many tasks. The log is made up: two users share each session."""
    from shoplens import schemas
    from shoplens.operators import dedupe
    from shoplens.plans import users

    log = spark.range(600).selectExpr(
        "id action_id", "'2026-04-06' date", "id % 20 user_id", "concat('s', id % 10) session_id", "1L page_id",
        "concat('2026-04-0', 6 + id % 3, ' 10:00:00') action_time", "if(id % 20 < 5, -1L, 7L) click_category_id",
        "-1L click_product_id", "if(id % 20 < 5, '7', null) pay_category_ids")
    for field in schemas.USER_VISIT_ACTION.fields:
        if field.name not in log.columns:
            log = log.withColumn(field.name, F.lit(None).cast(field.dataType))
    log.write.parquet(f"{scratch}/user_visit_action.parquet")
    spark.createDataFrame([], schemas.USER_INFO).write.parquet(f"{scratch}/user_info.parquet")
    spark.createDataFrame([], schemas.CITY_INFO).write.parquet(f"{scratch}/city_info.parquet")
    monkeypatch.setattr(dedupe, "TASK_ROWS", 100)
    cube = users.audience_cube(spark, scratch)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert len(rows) == 4 * 8 and rows[None, None, None, None] == (600, 10, 20, 5)
    assert {v for k, v in rows.items() if k[0]} == {(200, 10, 20, 5)}
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
