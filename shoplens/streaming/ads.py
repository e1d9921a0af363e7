"""The real-time ad-click jobs on Structured Streaming.

``start_ad_job`` reads the topic once. Each micro-batch is handled as DataFrames:

1. messages that cannot be parsed go to a quarantine table;
2. clicks pass the fraud gate. Its state, the running clicks per user, day and ad and the
   bans, is kept in tables beside the checkpoint, and a ban takes effect with the next recorded batch;
3. admitted clicks are added to the totals per day, area, city and ad, of which only the
   changed ones are written;
4. the top ads of every touched day are ranked again from the full totals.

A recorded batch is the whole second of a record's arrival, or a column that names the
batch in which an earlier run read it. A Spark micro-batch may hold many of them; they take
effect in order, so how the records are cut into micro-batches changes nothing. Each
micro-batch writes folders of its own from the state of the one before, so a restart
repeats at most one and neither loses nor repeats a row.

The callables with a ``(spark, data_dir)`` signature run a job over a table read as a stream
(``availableNow``) and return the final table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.config import DEFAULT_AD_RULES, AdRules
from shoplens.functions.ads import arrival_second, message_fields, parsed_columns_of, reject_reason_of
from shoplens.operators import gate
from shoplens.operators.dedupe import AD_RECORD_KEY
from shoplens.operators.ranking import top_n_per_group
from shoplens.plans import ads as batch_ads
from shoplens.session import work_dir
from shoplens.sources import sinks
from shoplens.sources.streams import ad_log_stream, table_stream_source
from shoplens.sources.tables import Tables
from shoplens.streaming import state as st

REJECTS = "kafka_partition int, kafka_offset long, value string, reason string"
ADMITTED = ("kafka_partition int, kafka_offset long, ts timestamp, day date, area string, city string, "
            "user_id string, ad_id string")
TOTALS = "area string, city string, ad_id string, click_count long, day date"
TOP_ADS = "area string, top_ads_json string, day date"
CHANGES = "batch_id long, day date, area string, top_ads_json string"
USER_COUNTS = "user_id string, ad_id string, n long, day date"
BANS = "user_id string, ban_batch long"

COUNT_KEYS = ("day", "area", "city", "ad_id")
USER_KEYS = ("user_id", "day", "ad_id")
OUTPUTS = ("rejects", "blacklist", "counts", "top_ads")


# ---------------------------------------------------------------- steps of a micro-batch


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop exact repeats of a queue record, however late either copy arrives.

    There is no watermark, since it would also drop new records of a queue
    partition that lags behind. The state holds the key of every record read, so
    this is for replays of stored files; a topic never delivers an offset twice
    to a checkpointed query and needs no filter (``replayed=False`` below).
    """
    return records.dropDuplicates(list(AD_RECORD_KEY))


def with_reason(records: DataFrame) -> DataFrame:
    fields = records.withColumn("fields", message_fields("value"))
    return fields.withColumn("reason", reject_reason_of("fields"))


def valid_clicks(records: DataFrame, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Parsed valid clicks of a record stream, with ``batch`` (arrival second)."""
    return _typed_clicks(with_reason(records).withColumn("batch", arrival_second("arrival_ts")), rules)


def _typed_clicks(judged: DataFrame, rules: AdRules) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "arrival_ts", *parsed_columns_of("fields", rules.zone), "batch")


def gate_clicks(clicks: DataFrame, prior: DataFrame, path: str, batch_id: int, threshold: int) -> DataFrame:
    """The clicks of one micro-batch that the fraud gate admits.

    The tables under ``path`` hold what earlier micro-batches left: the bans, each with the last
    recorded batch that still passes, and the running clicks of the users not yet banned.
    """
    spark = clicks.sparkSession
    allowed = clicks.join(prior.select("user_id").distinct(), "user_id", "left_anti")
    known = sinks.read_batches(spark, f"{path}/bans", BANS, before=batch_id)
    free = allowed.join(known, "user_id", "left_anti")
    counted = sinks.newest_values(spark, f"{path}/clicks", USER_COUNTS, USER_KEYS, "day", before=batch_id)
    counted = counted.join(free.select("user_id").distinct(), "user_id", "left_semi")
    running = gate.running_counts(free, counted).where(F.col("batch").isNotNull()).persist()
    try:
        totals = running.groupBy(*USER_KEYS).agg(F.max("running").alias("n"))
        sinks.write_changes(totals.select("user_id", "ad_id", "n", "day"), f"{path}/clicks", USER_KEYS, "day", batch_id)
        found = running.where(F.col("running") >= threshold).groupBy("user_id").agg(F.min("batch").alias("ban_batch"))
        if not found.isEmpty():
            sinks.write_batch(found, f"{path}/bans", batch_id)
    finally:
        running.unpersist()
    bans = sinks.read_batches(spark, f"{path}/bans", BANS, before=batch_id + 1)
    return allowed.join(bans, "user_id", "left").where(
        F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))).drop("ban_batch")


def lists_after_each_batch(admitted: DataFrame, before: DataFrame, n: int) -> DataFrame:
    """The top-ad lists that each recorded batch publishes: batch_id, day, area, top_ads_json.

    A batch publishes every day and area for which it admits a click, ranked by all clicks so
    far. ``before`` has the totals from which to go on.
    """
    new = admitted.groupBy("batch", "day", "area", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    old = before.select(F.lit(None).cast("bigint").alias("batch"), "day", "area", "ad_id", F.col("click_count").alias("n"))
    counts = new.unionByName(old)
    shown = new.select("batch", F.col("day").alias("d"), F.col("area").alias("a")).distinct()
    ads = counts.select("day", "area", "ad_id").distinct()
    # Each list needs the running count of every ad of its day and area, moved or not
    asked = ads.join(shown, F.col("day").eqNullSafe(F.col("d")) & (F.col("area") == F.col("a"))).select(
        "batch", "day", "area", "ad_id", F.lit(0).cast("bigint").alias("n"))
    summed = counts.unionByName(asked).groupBy("batch", "day", "area", "ad_id").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("day", "area", "ad_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    running = summed.withColumn("click_count", F.sum("n").over(so_far)).where("batch is not null and click_count > 0")
    ranked = top_n_per_group(running, ["batch", "day", "area"], [F.desc("click_count"), F.asc("ad_id")], n)
    return batch_ads.pack_top_ads(ranked, ["batch", "day", "area"]).withColumnRenamed("batch", "batch_id")


def _ad_batch(base: str, prior: DataFrame, outputs: Collection[str], rules: AdRules):
    """``foreachBatch`` function of the job; see the module's text."""

    def totals_before(spark: SparkSession, batch_id: int, days: DataFrame) -> DataFrame:
        totals = sinks.newest_values(spark, f"{base}/counts", TOTALS, COUNT_KEYS, "day", before=batch_id)
        days = days.select(F.col("day").alias("touched")).distinct()
        return totals.join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = with_reason(batch).persist()
        kept = [judged]
        try:
            if "rejects" in outputs:
                bad = judged.where(F.col("reason").isNotNull())
                sinks.write_batch(bad.select("kafka_partition", "kafka_offset", "value", "reason"), f"{base}/rejects", batch_id)
            admitted = gate_clicks(_typed_clicks(judged, rules), prior, f"{base}/gate", batch_id, rules.threshold)
            if "blacklist" in outputs:
                found = sinks.read_batches(spark, f"{base}/gate/bans", f"{BANS}, part long").where(F.col("part") == batch_id)
                sinks.add_members(found, f"{base}/blacklist", "user_id")
            if "admitted" in outputs:
                sinks.write_batch(admitted.select(*schemas.names(ADMITTED)), f"{base}/admitted", batch_id)
            if not {"counts", "top_ads", "changes"} & set(outputs):
                return
            admitted = admitted.select("batch", *COUNT_KEYS).persist()
            before = totals_before(spark, batch_id, admitted).persist()
            kept += [admitted, before]
            if "changes" in outputs:
                sinks.write_batch(lists_after_each_batch(admitted, before, rules.top_ads), f"{base}/changes", batch_id)
            new = batch_ads.daily_counts_of(admitted).withColumn("new", F.lit(True))
            totals = before.withColumn("new", F.lit(False)).unionByName(new).groupBy(*COUNT_KEYS).agg(
                F.sum("click_count").alias("click_count"), F.max("new").alias("new")).persist()
            kept.append(totals)
            sinks.write_changes(totals.where("new").select(*schemas.names(TOTALS)), f"{base}/counts", COUNT_KEYS, "day", batch_id)
            if "top_ads" in outputs:
                ranked = batch_ads.rank_area_ads(batch_ads.area_counts_of(totals), rules.top_ads)
                sinks.replace_partitions(batch_ads.pack_top_ads(ranked), f"{base}/top_ads", "day")
        finally:
            for frame in kept:
                frame.unpersist()

    return write


# ---------------------------------------------------------------- queries


def start_ad_job(records: DataFrame, prior: DataFrame, base: str, outputs: Collection[str] = OUTPUTS,
                 rules: AdRules = DEFAULT_AD_RULES, trigger: dict | None = None, replayed: bool = True,
                 batch: Column | None = None):
    """Start the job on a stream of topic ``records``; ``prior`` holds the users banned beforehand.

    ``outputs`` names the tables to keep under ``base``: ``rejects``, ``blacklist``, ``admitted``
    clicks, ``counts``, ``top_ads``, and ``changes``, the history of the published lists.
    The checkpoint and the gate's state lie there too. ``trigger`` defaults to all that is
    available now. ``batch`` numbers the recorded batches, by default arrival seconds.
    """
    if "blacklist" in outputs:
        sinks.add_members(prior, f"{base}/blacklist", "user_id")
    records = distinct_records(records) if replayed else records
    records = records.withColumn("batch", arrival_second("arrival_ts") if batch is None else batch)
    return (
        records.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(_ad_batch(base, prior, outputs, rules))
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def without_retries(clicks: DataFrame, passed: DataFrame, window_s: int) -> DataFrame:
    """The ``clicks`` whose text did not pass within ``window_s`` seconds before, neither among them nor in ``passed``."""
    rows = clicks.select(*st.RETRY_COLUMNS, F.lit(False).alias("passed")).unionByName(
        passed.select(*st.RETRY_COLUMNS, F.lit(True).alias("passed")))
    ordered = rows.withColumn("arrival_us", F.unix_micros("arrival_ts")).repartition("value").sortWithinPartitions(
        "value", F.desc("passed"), "arrival_us", "kafka_partition", "kafka_offset")
    return ordered.mapInArrow(st.retry_filter(window_s), st.RETRY_OUTPUT)


def _retry_batch(out_path: str, window_s: int):
    """``foreachBatch`` function of the retry filter.

    Each micro-batch leaves the last passed record of every text that may still meet a retry in a folder of
    its own under ``<out_path>.seen``. Only the next one reads it, so older folders may be archived.
    """
    seen = f"{out_path}.seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = sinks.read_batches(spark, seen, f"{st.RETRY_OUTPUT}, part long").where(F.col("part") == batch_id - 1)
        sinks.write_batch(without_retries(batch, before, window_s), out_path, batch_id)
        new = sinks.read_batches(spark, out_path, f"{st.RETRY_OUTPUT}, part long").where(F.col("part") == batch_id)
        passed = before.unionByName(new)
        # Records may come up to a window late, and look back a window from there.
        newest = passed.agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0
        recent = passed.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(newest - 2_000_000 * window_s)))
        last = recent.groupBy("value").agg(F.max(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("last"))
        sinks.write_batch(last.select("last.*", "value"), seen, batch_id)

    return write


def start_retry_filter(records: DataFrame, out_path: str, checkpoint: str, rules: AdRules = DEFAULT_AD_RULES,
                       trigger: dict | None = None, exact: bool = True):
    """Pass each valid record unless its text was passed within the retry window.

    ``exact`` applies the rule as stated, per text in arrival order: each micro-batch is sorted by text and
    walked once, together with the texts passed lately. ``exact=False`` uses Spark's own
    ``dropDuplicatesWithinWatermark`` on the text, which stays in the JVM and suits very high message rates, but
    keeps a text's first arrival for the window plus the watermark delay, so a
    repeat 10 to 20 minutes later may also be dropped, and among equal texts
    in one micro-batch it keeps any one, not necessarily the earliest.
    """
    window = f"{rules.retry_window_s} seconds"
    once = records.withWatermark("arrival_ts", window).dropDuplicatesWithinWatermark(list(AD_RECORD_KEY))
    valid = with_reason(once).where(F.col("reason").isNull()).select(*st.RETRY_COLUMNS)
    if exact:
        writer = valid.writeStream.foreachBatch(_retry_batch(out_path, rules.retry_window_s))
    else:
        writer = valid.dropDuplicatesWithinWatermark(["value"]).writeStream.format("parquet").option("path", out_path)
    return (
        writer.option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


# ---------------------------------------------------------------- whole-table runs


def _records(spark: SparkSession, data_dir: str, name: str = "ads_log") -> DataFrame:
    location, glob = table_stream_source(spark, data_dir, name)
    return ad_log_stream(spark, location, glob=glob, schema=schemas.RAW[name])


def finish(query) -> None:
    """Wait for the end of a query, and raise what ended it."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _run(spark: SparkSession, data_dir: str, base: str, outputs: Collection[str], rules: AdRules) -> None:
    finish(start_ad_job(_records(spark, data_dir), Tables(spark, data_dir).blacklist(), base, outputs, rules))


def stream_gate_ad_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                          state_dir: str | None = None) -> DataFrame:
    """Admitted clicks of the streaming gate over the whole topic."""
    base = state_dir or work_dir(spark, "stream_gate")
    _run(spark, data_dir, base, ["admitted"], rules)
    return sinks.read_batches(spark, f"{base}/admitted", ADMITTED)


def stream_daily_ad_counts(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                           state_dir: str | None = None) -> DataFrame:
    """Final running totals of admitted clicks, as stored by key."""
    base = state_dir or work_dir(spark, "stream_totals")
    _run(spark, data_dir, base, ["counts"], rules)
    return read_counts(spark, base)


def stream_top_area_ads(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                        state_dir: str | None = None) -> DataFrame:
    """Final published top ads per day and area."""
    base = state_dir or work_dir(spark, "stream_top_ads")
    _run(spark, data_dir, base, ["top_ads"], rules)
    return read_top_ads(spark, base)


def stream_top_area_ads_changes(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                                state_dir: str | None = None) -> DataFrame:
    """What each day and area showed after every recorded micro-batch of the replayed topic."""
    base = state_dir or work_dir(spark, "stream_top_ads_changes")
    finish(start_ad_job(_records(spark, data_dir, "ads_replay"), Tables(spark, data_dir).blacklist(), base, ["changes"],
                        rules, batch=F.col("batch_id")))
    return sinks.read_batches(spark, f"{base}/changes", CHANGES)


def stream_blacklist(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                     state_dir: str | None = None) -> DataFrame:
    """Final durable ban set: the initial blacklist plus every offender."""
    base = state_dir or work_dir(spark, "stream_blacklist")
    _run(spark, data_dir, base, ["blacklist"], rules)
    return spark.read.schema("user_id string").parquet(f"{base}/blacklist")


def stream_dedupe_ad_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                            state_dir: str | None = None) -> DataFrame:
    """Records passed by the streaming retry filter."""
    base = state_dir or work_dir(spark, "stream_dedupe")
    finish(start_retry_filter(_records(spark, data_dir), f"{base}/passed", f"{base}/_checkpoint", rules))
    return sinks.read_batches(spark, f"{base}/passed", st.RETRY_OUTPUT)


def run_ad_stream(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                  state_dir: str | None = None) -> DataFrame:
    """The whole real-time job over the stored topic; returns the final running totals.

    The tables of ``start_ad_job`` lie under ``state_dir``.
    """
    base = state_dir or work_dir(spark, "ad_stream")
    _run(spark, data_dir, base, OUTPUTS, rules)
    return read_counts(spark, base)


def read_counts(spark: SparkSession, base: str) -> DataFrame:
    """The newest total of each day, area, city and ad."""
    return sinks.newest_values(spark, f"{base}/counts", TOTALS, COUNT_KEYS, "day").select(*COUNT_KEYS, "click_count")


def read_top_ads(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(TOP_ADS).parquet(f"{base}/top_ads").select("day", "area", "top_ads_json")
