"""Windowed counts over the text stream and the ad stream.

Sliding windows are [start, start + 3 s) starting on whole seconds and sliding by 1 s,
on arrival time, so each row falls in exactly three windows. With no
watermark nothing is dropped, and the final counts do not depend on how the
stream is cut into micro-batches. A trigger stores the windows that changed, by key.

Day windows on click time close: a click whose window ended before the latest click time
seen until the arrival second before its own, less an allowed delay, is dropped. Open windows are
the state of the job; a closed one is written once and leaves it.

The ``(spark, data_dir)`` callables run over the whole table read as a stream and return
the final result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_AD_RULES, AdRules
from shoplens.functions.text import space_split_words
from shoplens.session import work_dir
from shoplens.sources import sinks
from shoplens.sources.streams import ad_log_stream, table_stream_source, text_line_stream
from shoplens.sources.tables import Tables
from shoplens.streaming.ads import distinct_records, finish, valid_clicks

WINDOWS = "window_start timestamp, window_end timestamp, ad_id string, click_count long"


def sliding_counts(rows: DataFrame, key: str, count: str, length: str, slide: str) -> DataFrame:
    """Rows per ``key`` and sliding window of ``arrival_ts``."""
    counts = rows.groupBy(F.window("arrival_ts", length, slide), key).agg(F.count(F.lit(1)).alias(count))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, count)


def window_words(lines: DataFrame, length: str = "3 seconds", slide: str = "1 second") -> DataFrame:
    """Occurrences of each word per sliding window of arrival time."""
    words = lines.select("arrival_ts", F.explode(space_split_words("line")).alias("word"))
    return sliding_counts(words, "word", "occurrences", length, slide)


def window_ad_clicks(clicks: DataFrame, length: str = "3 seconds", slide: str = "1 second") -> DataFrame:
    """Clicks per ad per sliding window of arrival time."""
    return sliding_counts(clicks, "ad_id", "click_count", length, slide)


def start_windows(counts: DataFrame, path: str, checkpoint: str, keys: Sequence[str], trigger: dict | None = None):
    """Keep the windows of a streaming count: each trigger writes those that changed. Read them with ``read_windows``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("window_day", F.to_date("window_start"))
        sinks.write_changes(changes, path, keys, "window_day", batch_id)

    return (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
    )


def read_windows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    return sinks.newest_values(spark, path, f"{schema}, window_day date", keys, "window_day").drop("window_day")


def _all_windows(spark: SparkSession, counts: DataFrame, keys: Sequence[str], purpose: str) -> DataFrame:
    base = work_dir(spark, purpose)
    finish(start_windows(counts, f"{base}/windows", f"{base}/_checkpoint", keys))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return read_windows(spark, f"{base}/windows", schema, keys)


# ---------------------------------------------------------------- windows that close


def seen_before(clicks: DataFrame, seen_ms: int | None, bucket_s: int = 3600) -> DataFrame:
    """(batch, seen_ms): the latest click time that arrived before each arrival second.

    ``seen_ms`` is that of earlier micro-batches. The running maximum is taken over hours, and inside
    each hour, so no task sees every second.
    """
    per_batch = clicks.groupBy("batch").agg(F.max(F.unix_millis("ts")).alias("mx")).withColumn("hour", F.floor(F.col("batch") / bucket_s))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    hours = per_batch.groupBy("hour").agg(F.max("mx").alias("mx"))  # a few thousand rows a year
    hours = hours.select("hour", F.max("mx").over(earlier(Window.orderBy("hour"))).alias("past"))
    within = F.max("mx").over(earlier(Window.partitionBy("hour").orderBy("batch")))
    return per_batch.withColumn("within", within).join(hours, "hour").select(
        "batch", F.greatest("within", "past", F.lit(seen_ms).cast("bigint")).alias("seen_ms"))


def close_windows(clicks: DataFrame, base: str, batch_id: int, delay_ms: int, length: str = "1 day") -> None:
    """Count one micro-batch of clicks into its windows, and write those that close with it.

    ``base/open`` holds the open windows after each micro-batch, with the latest click time seen in a
    row of its own.
    """
    spark = clicks.sparkSession
    state = sinks.read_batches(spark, f"{base}/open", f"{WINDOWS}, seen_ms long, part long").where(F.col("part") == batch_id - 1)
    clicks = clicks.select("batch", "ts", "ad_id").persist()
    try:
        before = state.agg(F.max("seen_ms")).first()[0]
        seen = max((t for t in (before, clicks.agg(F.max(F.unix_millis("ts"))).first()[0]) if t is not None), default=None)
        rows = clicks.withColumn("w", F.window("ts", length)).join(seen_before(clicks, before), "batch")
        in_time = F.col("seen_ms").isNull() | (F.unix_millis("w.end") > F.col("seen_ms") - delay_ms)
        new = rows.where(in_time).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id",
                                         F.lit(1).cast("bigint").alias("click_count"))
        counts = state.where("ad_id is not null").select(*new.columns).unionByName(new).groupBy(
            "window_start", "window_end", "ad_id").agg(F.sum("click_count").alias("click_count")).persist()
        closed = F.unix_millis("window_end") <= F.lit(seen).cast("bigint") - delay_ms
        done = counts.where(closed)
        if not done.isEmpty():
            sinks.write_batch(done, f"{base}/closed", batch_id)
        mark = spark.range(1).select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in counts.columns],
                                     F.lit(seen).cast("bigint").alias("seen_ms"))
        left = counts.where(~F.coalesce(closed, F.lit(False))).withColumn("seen_ms", F.lit(None).cast("bigint"))
        sinks.write_batch(left.unionByName(mark), f"{base}/open", batch_id)
        counts.unpersist()
    finally:
        clicks.unpersist()


def start_closing_windows(records: DataFrame, base: str, rules: AdRules = DEFAULT_AD_RULES, trigger: dict | None = None,
                          replayed: bool = True):
    """Daily ad counts on UTC day windows of the click time, which close ``rules.watermark_delay`` after their end."""
    clicks = valid_clicks(distinct_records(records) if replayed else records, rules)
    delay_ms = interval_ms(rules.watermark_delay)
    return (
        clicks.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: close_windows(batch, base, batch_id, delay_ms))
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def open_windows(spark: SparkSession, base: str) -> DataFrame:
    """The windows that were still open after the last micro-batch."""
    rows = sinks.read_batches(spark, f"{base}/open", f"{WINDOWS}, part long")
    last = rows.agg(F.max("part")).first()[0]
    return rows.where((F.col("part") == last) & F.col("ad_id").isNotNull()).drop("part")


def interval_ms(text: str) -> int:
    """Milliseconds of a simple interval text such as ``"1 hour"``."""
    n, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * scale * 1000


# ---------------------------------------------------------------- whole-table runs


def windowed_ad_counts_watermark(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                                 state_dir: str | None = None) -> DataFrame:
    """Daily ad counts without clicks that came after their day had closed; days still open are included."""
    base = state_dir or work_dir(spark, "closing_windows")
    location, glob = table_stream_source(spark, data_dir, "ads_log")
    finish(start_closing_windows(ad_log_stream(spark, location, glob=glob), base, rules))
    return sinks.read_batches(spark, f"{base}/closed", WINDOWS).unionByName(open_windows(spark, base))


def sliding_window_words(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Word occurrences per 3-second window sliding by 1 second over the text stream."""
    location, glob = table_stream_source(spark, data_dir, "text_lines")
    counts = window_words(text_line_stream(spark, location, glob=glob), rules.window_length, rules.window_slide)
    return _all_windows(spark, counts, ["window_start", "word"], "sliding_words")


def sliding_ad_click_counts(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Ad clicks per 3-second window sliding by 1 second on arrival time."""
    location, glob = table_stream_source(spark, data_dir, "ads_log")
    clicks = valid_clicks(distinct_records(ad_log_stream(spark, location, glob=glob)), rules)
    counts = window_ad_clicks(clicks, rules.window_length, rules.window_slide)
    return _all_windows(spark, counts, ["window_start", "ad_id"], "sliding_ads")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over every line of the text table."""
    lines = Tables(spark, data_dir).text_lines()
    words = lines.select(F.explode(space_split_words("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
