"""Streaming jobs end in the same tables as their batch forms, also across a
restart from the checkpoint, and replaying input changes nothing.

The clicks are made up for the tests (see ``test_small_cases``).
"""

import collections
import datetime as dt
import json
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from shoplens import schemas
from shoplens.config import DEFAULT_AD_RULES
from shoplens.sources import sinks
from shoplens.sources.streams import ad_log_stream, text_line_stream
from shoplens.streaming import ads as stream_ads
from shoplens.streaming import windows
from shoplens.streaming.state import retry_filter
from test_small_cases import CLICKS, EXPECTED_DAILY, EXPECTED_TOP, ad_log

RULES = DEFAULT_AD_RULES.with_(threshold=3)


def stage(spark, folder, batches):
    """Write one Parquet file per batch, oldest first by modification time."""
    log = ad_log(spark).toPandas()
    batch_of = [b for b, _ in CLICKS]
    for b in batches:
        part = log[[x == b for x in batch_of]]
        path = f"{folder}/ads_log_{b}.parquet"
        spark.createDataFrame(part, schemas.ADS_LOG).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        inner = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
        os.replace(f"{path}.dir/{inner}", path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))


def run(spark, source, base, prior):
    records = ad_log_stream(spark, source, glob="ads_log_*.parquet", max_files_per_trigger=1)
    stream_ads.finish(stream_ads.start_ad_job(records, prior, base, [*stream_ads.OUTPUTS, "admitted"], RULES))


def test_stream_restart_matches_batch(spark, scratch):
    source, base = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(source)
    prior = spark.createDataFrame([], schemas.AD_BLACKLIST)
    stage(spark, source, [1, 2])
    run(spark, source, base, prior)
    stage(spark, source, [3])
    run(spark, source, base, prior)
    # A third run with no new input changes nothing.
    run(spark, source, base, prior)
    counts = stream_ads.read_counts(spark, base)
    got = sorted((r.day.isoformat(), r.area, r.city, r.ad_id, r.click_count) for r in counts.collect())
    assert got == EXPECTED_DAILY
    top = stream_ads.read_top_ads(spark, base)
    assert sorted((r.day.isoformat(), r.area, r.top_ads_json) for r in top.collect()) == EXPECTED_TOP
    admitted = spark.read.parquet(f"{base}/admitted")
    assert admitted.count() == 10
    assert [r.user_id for r in spark.read.parquet(f"{base}/blacklist").collect()] == ["u1"]
    assert spark.read.parquet(f"{base}/rejects").count() == 0
    assert admitted.where("user_id = 'u1' and ad_id in ('a2', 'a3')").count() == 1


@pytest.mark.parametrize("name", ["stream_gate_ad_clicks", "stream_daily_ad_counts", "stream_top_area_ads",
                                  "stream_blacklist"])
def test_stream_equals_batch_on_tables(spark, data_root, name):
    from shoplens.plans import ads

    batch_form = {
        "stream_gate_ad_clicks": ads.admitted_ad_clicks,
        "stream_daily_ad_counts": ads.daily_ad_counts,
        "stream_top_area_ads": ads.publish_daily_top_ads,
        "stream_blacklist": ads.ad_blacklist_users,
    }[name]
    d = f"{data_root}/sf0.001"
    got = sorted(map(tuple, getattr(stream_ads, name)(spark, d).collect()))
    want = sorted(map(tuple, batch_form(spark, d).collect()))
    assert got == want


def test_retry_filter_equals_batch_dedupe(spark, data_root):
    from shoplens.plans import ads

    d = f"{data_root}/sf0.001"
    got = sorted((r.kafka_partition, r.kafka_offset) for r in stream_ads.stream_dedupe_ad_clicks(spark, d).collect())
    want = sorted((r.kafka_partition, r.kafka_offset) for r in ads.dedupe_ad_clicks(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("name", ["stream_gate_ad_clicks", "stream_daily_ad_counts", "stream_top_area_ads", "stream_blacklist"])
def test_stream_equals_batch_where_many_are_banned(spark, data_root, name):
    from shoplens.plans import ads

    batch_form = {"stream_gate_ad_clicks": ads.admitted_ad_clicks, "stream_daily_ad_counts": ads.daily_ad_counts,
                  "stream_top_area_ads": ads.publish_daily_top_ads, "stream_blacklist": ads.ad_blacklist_users}[name]
    d = f"{data_root}/sf0.01"
    assert spark_rows(getattr(stream_ads, name)(spark, d, RULES)) == spark_rows(batch_form(spark, d, RULES))


def stage_files(spark, folder, parts, schema):
    """One file per part, to be read in this order."""
    os.makedirs(folder, exist_ok=True)
    for part in parts:
        i = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/{i}.dir")
        inner = [f for f in os.listdir(f"{folder}/{i}.dir") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/{i}.dir/{inner}", f"{folder}/{i:03d}.parquet")
        os.utime(f"{folder}/{i:03d}.parquet", (2_000_000 + i, 2_000_000 + i))


def replayed_lists(records, prior, threshold):
    """The published lists, batch by batch and click by click."""
    day_of = lambda ms: (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
    batches = {}
    for r in {(r.kafka_partition, r.kafka_offset): r for r in records}.values():
        fields = [f.strip() for f in r.value.split(",")][:5]
        if len(fields) == 5 and re.fullmatch("[0-9]{1,18}", fields[0]) and all(fields):
            batches.setdefault(r.batch_id, []).append((day_of(int(fields[0])), *fields[1:]))
    banned, clicks, totals, found = set(prior), collections.Counter(), collections.defaultdict(collections.Counter), {}
    for b, batch in sorted(batches.items()):
        admitted = [c for c in batch if c[3] not in banned]
        for day, area, _, user, ad in admitted:
            clicks[user, day, ad] += 1
            totals[day, area][ad] += 1
        banned |= {user for (user, _, _), n in clicks.items() if n >= threshold}
        for key in {c[:2] for c in admitted}:
            top = sorted(totals[key].items(), key=lambda x: (-x[1], x[0]))[:3]
            found[b, *key] = json.dumps([{ad: n} for ad, n in top], separators=(",", ":"))
    return found


@pytest.mark.parametrize("threshold", [100, 3])
def test_history_of_lists_equals_a_replay(spark, data_root, scratch, threshold):
    """Whole, and in four parts of a few batches each with a restart in between."""
    d = f"{data_root}/sf0.001"
    records = spark.read.parquet(f"{d}/ads_replay.parquet").collect()
    prior = spark.read.parquet(f"{d}/ad_blacklist.parquet")
    rules = DEFAULT_AD_RULES.with_(threshold=threshold)
    want = replayed_lists(records, {r.user_id for r in prior.collect()}, threshold)
    rows = lambda df: {(r.batch_id, r.day, r.area): r.top_ads_json for r in df.collect()}
    whole = stream_ads.stream_top_area_ads_changes(spark, d, rules)
    assert whole.count() == len(want) and rows(whole) == want
    for first in (1, 25):
        parts = [[r for r in records if low <= r.batch_id < low + 12] for low in (first, first + 12)]
        stage_files(spark, f"{scratch}/in", parts, schemas.ADS_REPLAY)
        stream = ad_log_stream(spark, f"{scratch}/in", glob="*.parquet", max_files_per_trigger=1, schema=schemas.ADS_REPLAY)
        stream_ads.finish(stream_ads.start_ad_job(stream, prior, f"{scratch}/out", ["changes"], rules, batch=F.col("batch_id")))
    cut = sinks.read_batches(spark, f"{scratch}/out/changes", stream_ads.CHANGES)
    assert cut.count() == len(want) and rows(cut) == want


def test_closed_windows_leave_the_state(spark, scratch):
    """One file per arrival second and a restart: late clicks for closed days are dropped, and closed days are kept once."""
    at = lambda day, hour: int(dt.datetime(2019, 3, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Made-up clicks, one a second. The day of the 20th closes when a click of 01:00 or later on the 21st has been seen.
    times = [at(20, 10), at(20, 23), at(21, 0), at(20, 12), at(21, 2), at(20, 9), at(22, 3), at(21, 20), at(20, 1)]
    arrival = dt.datetime(2019, 3, 22, tzinfo=dt.timezone.utc)
    rows = [[("ads_log", 0, i, arrival + dt.timedelta(seconds=i), f"{ms},North,Alder,u{i},a1")] for i, ms in enumerate(times)]
    sizes = []
    for part in (rows[:4], rows[4:7], rows[7:]):
        stage_files(spark, f"{scratch}/in", part, schemas.ADS_LOG)
        stream = ad_log_stream(spark, f"{scratch}/in", glob="*.parquet", max_files_per_trigger=1)
        stream_ads.finish(windows.start_closing_windows(stream, f"{scratch}/out"))
        sizes.append([(r.window_start.day, r.click_count) for r in windows.open_windows(spark, f"{scratch}/out").orderBy("window_start").collect()])
    assert sizes == [[(20, 3), (21, 1)], [(22, 1)], [(22, 1)]]
    closed = sinks.read_batches(spark, f"{scratch}/out/closed", windows.WINDOWS)
    assert sorted((r.window_start.day, r.click_count) for r in closed.collect()) == [(20, 3), (21, 2)]


def test_a_trigger_writes_only_changed_windows(spark, scratch):
    start = dt.datetime(2026, 4, 6, 12, tzinfo=dt.timezone.utc)
    # Lines made up for this test
    parts = [[(start, "a b"), (start, "a")], [(start + dt.timedelta(seconds=2), "a")], [(start + dt.timedelta(minutes=1), "c")]]
    keys, schema = ["window_start", "word"], "window_start timestamp, window_end timestamp, word string, occurrences long"
    for part in (parts[:2], parts[2:]):
        stage_files(spark, f"{scratch}/in", part, schemas.TEXT_LINES)
        lines = text_line_stream(spark, f"{scratch}/in", glob="*.parquet", max_files_per_trigger=1)
        stream_ads.finish(windows.start_windows(windows.window_words(lines), f"{scratch}/out", f"{scratch}/_checkpoint", keys))
    assert [spark.read.parquet(f"{scratch}/out/span=0/batch={i}").count() for i in range(3)] == [6, 3, 3]
    got = windows.read_windows(spark, f"{scratch}/out", schema, keys).where("word = 'a'").orderBy("window_start").collect()
    assert [r.occurrences for r in got] == [2, 2, 3, 1, 1]


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, scratch):
    """The same stream job over the table copied as a Parquet folder."""
    from shoplens.plans import ads

    d = f"{data_root}/sf0.001"
    copy = f"{scratch}/tables"
    for name in ("ads_log", "ad_blacklist"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{copy}/{name}.parquet")
    got = sorted(map(tuple, stream_ads.stream_daily_ad_counts(spark, copy).collect()))
    assert got == sorted(map(tuple, ads.daily_ad_counts(spark, d).collect()))


def test_fast_retry_filter_matches_when_retries_are_close(spark, data_root, scratch):
    """On the tables, retries arrive within seconds, so the JVM-only mode
    passes one record of the same texts as the exact one."""
    from shoplens.sources.streams import table_stream_source

    d = f"{data_root}/sf0.001"
    location, glob = table_stream_source(spark, d, "ads_log")
    q = stream_ads.start_retry_filter(ad_log_stream(spark, location, glob=glob), f"{scratch}/fast", f"{scratch}/ck",
                                      exact=False)
    q.awaitTermination()
    fast = sorted(r.value for r in spark.read.parquet(f"{scratch}/fast").collect())
    exact = sorted(r.value for r in stream_ads.stream_dedupe_ad_clicks(spark, d).collect())
    assert fast == exact


def test_retries_across_micro_batches_and_restarts(spark, scratch):
    """A text passes again more than ten minutes after it last passed, however the records are cut and resumed."""
    noon = dt.datetime(2026, 4, 6, 12)
    # Messages made up for this test: (offset, minutes after noon, user).
    batches = [[(0, 0, "u1"), (1, 4, "u1"), (2, 8, "u1"), (3, 11, "u1"), (4, 11, "u2")], [(5, 12, "u1"), (6, 20, "u2")],
               [(7, 21, "u1"), (4, 11, "u2"), (8, 22, "u1"), (9, 22, "u2")]]
    for batch in batches:
        rows = [("ads_log", 0, o, noon + dt.timedelta(minutes=m), f"1775476800000,North,Alder,{u},a1") for o, m, u in batch]
        stage_files(spark, f"{scratch}/in", [rows], schemas.ADS_LOG)
        records = ad_log_stream(spark, f"{scratch}/in", glob="*.parquet", max_files_per_trigger=1)
        stream_ads.finish(stream_ads.start_retry_filter(records, f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 3, 4, 8, 9]


def test_retry_filter_walks_many_texts_in_one_call():
    """One pass serves every text of a partition, also one that two record batches share."""
    # Messages made up for this test: (offset, text, minute, passed in an earlier micro-batch).
    rows = [[(0, "a", 0, True), (1, "a", 10, False), (2, "a", 11, False), (3, "b", 1, False)],
            [(4, "b", 2, False), (5, "b", 12, False), (6, "c", 0, False)]]
    batches = [pa.RecordBatch.from_pylist([
        {"kafka_partition": 0, "kafka_offset": o, "arrival_ts": dt.datetime(2026, 4, 6, 12, m), "value": v, "passed": p,
         "arrival_us": m * 60_000_000} for o, v, m, p in part]) for part in rows]
    got = [b.column("kafka_offset").to_pylist() for b in retry_filter(600)(iter(batches))]
    assert got == [[2, 3], [5, 6]]


def test_lagging_queue_partition_loses_nothing(spark, scratch):
    """One queue partition arrives two hours behind, and a record is repeated at the end."""
    source, base = f"{scratch}/lag", f"{scratch}/lag-out"
    os.makedirs(source)
    noon = dt.datetime(2026, 4, 6, 12)
    # Messages made up for this test: (partition, offset, hours after noon).
    batches = [[(0, 0, 2), (0, 1, 3)], [(1, 0, 0), (0, 2, 4)], [(1, 1, 1), (0, 0, 2)]]
    for i, batch in enumerate(batches):
        rows = [("ads_log", p, o, noon + dt.timedelta(hours=h), f"1775476800000,North,Alder,u{p}{o},a1") for p, o, h in batch]
        spark.createDataFrame(rows, schemas.ADS_LOG).coalesce(1).write.parquet(f"{source}/{i}.dir")
        inner = [f for f in os.listdir(f"{source}/{i}.dir") if f.endswith(".parquet")][0]
        os.replace(f"{source}/{i}.dir/{inner}", f"{source}/ads_log_{i}.parquet")
        os.utime(f"{source}/ads_log_{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    run(spark, source, base, spark.createDataFrame([], schemas.AD_BLACKLIST))
    assert [r.click_count for r in stream_ads.read_counts(spark, base).collect()] == [5]
    assert spark.read.parquet(f"{base}/admitted").count() == 5
