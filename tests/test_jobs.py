"""Jobs that write tables: reruns leave the same content.

The few rows built inline (ban-set members, changed counts) are made up for
the tests; the rest read the test tables.
"""

import shutil

from pyspark.sql import functions as F

from compare import duck, duck_rows, spark_rows
from shoplens.plans import actions, reports
from shoplens.plans.sql import oracle_queries
from shoplens.sources import sinks


def test_batch_reports_replace_their_tables(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    out = f"{scratch}/reports"
    first = sorted(map(tuple, reports.run_batch_reports(spark, d, task_id="t-1", output_dir=out).collect()))
    second = sorted(map(tuple, reports.run_batch_reports(spark, d, task_id="t-1", output_dir=out).collect()))
    assert first == second
    assert dict(first)["category_top10"] == 10
    top = spark.read.parquet(f"{out}/category_top10")
    assert top.select("task_id").distinct().collect()[0][0] == "t-1"
    con = duck(d)
    assert spark_rows(top.drop("task_id")) == duck_rows(con, oracle_queries()["top_categories"])
    area = spark.read.parquet(f"{out}/area_click_top10")
    assert spark_rows(area) == duck_rows(con, oracle_queries()["top_area_products"])


def test_load_user_actions_is_repeatable(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = f"{scratch}/actions"
    once = actions.load_user_actions(spark, d, output=out)
    n1 = once.count()
    again = actions.load_user_actions(spark, d, output=out)
    assert again.count() == n1
    raw = spark.read.parquet(f"{d}/user_visit_action.parquet")
    assert n1 == raw.select("action_id").distinct().count()
    assert again.groupBy("action_id").count().where("count > 1").count() == 0
    assert dict(again.dtypes)["action_time"] == "timestamp_ntz"


def test_incremental_report_reruns_change_nothing(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = f"{scratch}/report"
    full = spark_rows(reports.incremental_category_report(spark, d, output=out))
    dates = sorted({r[0] for r in full})
    again = spark_rows(reports.incremental_category_report(spark, d, output=out, dates=[dates[2]]))
    assert again == full
    total = spark.read.parquet(f"{d}/user_visit_action.parquet").where("click_category_id <> -1").select("action_id").distinct().count()
    assert sum(r[2] for r in full) == total


def test_ban_set_members_added_once(spark, scratch):
    path = f"{scratch}/bans"
    users = spark.createDataFrame([("u1",), ("u2",), ("u1",)], "user_id string")
    assert sinks.add_members(users, path, "user_id") == 2
    assert sinks.add_members(users, path, "user_id") == 0
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == ["u1", "u2"]


def test_totals_survive_a_stop_within_a_batch(spark, scratch):
    schema, keys, path = "d string, k string, n long", ["d", "k"], f"{scratch}/counts"

    def write(batch_id, *rows):
        sinks.write_changes(spark.createDataFrame(list(rows), schema), path, keys, "d", batch_id, span=2)

    def stored():
        return sorted(tuple(r) for r in sinks.newest_values(spark, path, schema, keys, "d").collect())

    write(0, ("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 5))
    write(1, ("d1", "a", 3))
    write(1, ("d1", "a", 3))  # replayed
    assert stored() == [("d1", "a", 3), ("d1", "b", 2), ("d2", "a", 5)]
    write(2, ("d1", "c", 1))  # begins a span: carries the older totals over
    want = [("d1", "a", 3), ("d1", "b", 2), ("d1", "c", 1), ("d2", "a", 5)]
    assert stored() == want
    shutil.rmtree(f"{path}/span=1/batch=2/d=d1")  # as after a stop while the batch is written
    assert stored() == [r for r in want if r[1] != "c"]
    write(2, ("d1", "c", 1))
    assert stored() == want
    write(3)
    write(4, ("d2", "a", 6))
    assert stored() == want[:3] + [("d2", "a", 6)]
    settled = spark.read.parquet(f"{path}.settled")
    assert {(r.span, r.d) for r in settled.collect()} == {(0, "d1"), (0, "d2"), (1, "d1")}  # only what changed


def test_merged_blacklist_written_once(spark, data_root, scratch):
    from shoplens.config import DEFAULT_AD_RULES
    from shoplens.plans import ads

    d = f"{data_root}/sf0.01"
    path = f"{scratch}/blacklist"
    rules = DEFAULT_AD_RULES.with_(threshold=4)
    ads.write_merged_blacklist(spark, d, path, rules)
    assert ads.write_merged_blacklist(spark, d, path, rules) == 0
    written = sorted(r[0] for r in spark.read.parquet(path).collect())
    merged = sorted(r.user_id for r in ads.merge_blacklist(spark, d, rules).collect())
    assert written == merged


def test_exported_lines_parse_back(spark, data_root, scratch):
    from shoplens.plans import ads
    from shoplens.sources.tables import Tables

    d = f"{data_root}/sf0.001"
    lines = ads.export_ad_log(spark, d)
    ads.publish_ad_log(lines, f"{scratch}/lines")
    text = spark.read.text(f"{scratch}/lines")
    again = text.select(F.lit("ads_log").alias("topic"), F.lit(0).alias("kafka_partition"),
                        F.monotonically_increasing_id().alias("kafka_offset"),
                        F.current_timestamp().alias("arrival_ts"), F.col("value"))
    cols = ["ts", "area", "city", "user_id", "ad_id"]
    back = sorted(map(tuple, ads.parse_clicks(again).select(*cols).collect()))
    orig = sorted(map(tuple, ads.parse_ad_log(spark, d).select(*cols).collect()))
    assert back == orig
    assert Tables(spark, d).ads_log().count() >= len(orig)


def test_catalog_tables_give_the_same_report(spark, data_root):
    from shoplens.plans import categories
    from shoplens.sources.tables import Tables

    d = f"{data_root}/sf0.001"
    for name in ("user_visit_action", "user_info"):
        spark.read.parquet(f"{d}/{name}.parquet").createOrReplaceGlobalTempView(name)
    t = Tables(spark, "global_temp", catalog=True)
    from_catalog = categories.top_categories_of(
        categories.select_actions(t.actions(), t.users(), columns=categories.CATEGORY_INPUT), 10
    )
    assert from_catalog.collect() == categories.top_categories(spark, d).collect()


def test_reports_from_the_typed_table_equal_reports_from_the_raw_log(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    actions.load_user_actions(spark, d, output=f"{scratch}/typed")
    raw = reports.run_batch_reports(spark, d, task_id="t", output_dir=f"{scratch}/a")
    typed = reports.run_batch_reports(spark, d, task_id="t", output_dir=f"{scratch}/b", typed_actions=f"{scratch}/typed")
    assert sorted(map(tuple, raw.collect())) == sorted(map(tuple, typed.collect()))
    for name in reports.REPORT_TABLES:
        a = spark_rows(spark.read.parquet(f"{scratch}/a/{name}"))
        b = spark_rows(spark.read.parquet(f"{scratch}/b/{name}"))
        assert a == b, name
    plan = reports.batch_reports(spark, d, typed_actions=f"{scratch}/typed")["category_top10"]
    assert "PartitionFilters: [isnotnull(date" in plan._jdf.queryExecution().executedPlan().toString()


def test_key_value_sink_writes_every_total(spark, data_root, scratch):
    import functools
    import json
    import os

    from shoplens.plans import ads
    from shoplens.sources import sinks

    class FileStore:
        """A made-up key-value client for the test: appends JSON lines to a
        file per client in a folder."""

        def __init__(self, folder):
            import os
            import uuid

            self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

        def put_many(self, items):
            import json

            with open(self.path, "a") as f:
                for k, v in items:
                    f.write(json.dumps([k, v]) + "\n")

        def close(self):
            pass

    d = f"{data_root}/sf0.001"
    totals = ads.daily_ad_counts(spark, d)
    folder = f"{scratch}/kv"
    os.makedirs(folder)
    sinks.write_key_values(totals, functools.partial(FileStore, folder), ["day", "area", "city", "ad_id"], "click_count",
                           batch_size=50)
    stored = {}
    for name in os.listdir(folder):
        for line in open(os.path.join(folder, name)):
            k, v = json.loads(line)
            stored[k] = v
    want = {f"{r.day}:{r.area}:{r.city}:{r.ad_id}": r.click_count for r in totals.collect()}
    assert stored == want
