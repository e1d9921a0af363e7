"""Ad-click reports in batch form.

The queue delivers ``ads_log`` records identified by (topic, partition,
offset); exact repeats of a record are dropped, while equal message text at
another offset stays a separate click (producer retries are handled by
``dedupe_ad_clicks``). Clicks are grouped by real columns, never by
colon-joined keys, so a colon in a city name cannot shift fields.

The gate (see ``shoplens.operators.gate``) gives the admitted clicks that feed
the daily totals and the top ads; the streaming jobs in
``shoplens.streaming.ads`` end in the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_AD_RULES, AdRules
from shoplens.functions.ads import (
    ad_log_line,
    message_fields,
    parsed_columns,
    parsed_columns_of,
    reject_reason_of,
    top_ads_json,
    utc_wall_clock,
)
from shoplens.operators import gate
from shoplens.operators.dedupe import distinct_ad_records
from shoplens.operators.joins import broadcast_if_bounded
from shoplens.operators.ranking import top_n_per_group
from shoplens.session import work_dir
from shoplens.sources import sinks
from shoplens.sources.tables import Tables

POSITION = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = ["ts", "day", "area", "city", "user_id", "ad_id"]


# ---------------------------------------------------------------- transforms


def with_reason(ads_log: DataFrame) -> DataFrame:
    """Distinct records with their trimmed ``fields`` and ``reason`` (null for
    a valid click)."""
    records = distinct_ad_records(ads_log).withColumn("fields", message_fields("value"))
    return records.withColumn("reason", reject_reason_of("fields"))


def parse_clicks(ads_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid clicks, one per distinct record: position, arrival, typed fields."""
    valid = with_reason(ads_log).where(F.col("reason").isNull())
    return valid.select(*POSITION, "arrival_ts", *parsed_columns_of("fields", zone))


def reject_messages(ads_log: DataFrame) -> DataFrame:
    """Records that cannot be parsed, with their value and reason."""
    return with_reason(ads_log).where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")


def user_ad_counts_of(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("user_id", "day", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def offenders(clicks: DataFrame, threshold: int) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day."""
    counts = user_ad_counts_of(clicks)
    return counts.where(F.col("click_count") >= threshold).select("user_id").distinct()


def gate_flags_of(clicks: DataFrame, prior: DataFrame, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    return gate.gate_flags(gate.with_batch(clicks), broadcast_if_bounded(prior), rules.threshold)


def admitted_of(clicks: DataFrame, prior: DataFrame, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    flagged = gate_flags_of(clicks, prior, rules)
    return flagged.where("admitted").select(*POSITION, *CLICK_COLUMNS)


def daily_counts_of(admitted: DataFrame) -> DataFrame:
    return admitted.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_counts_of(daily: DataFrame) -> DataFrame:
    """Totals summed over cities per (day, area, ad)."""
    return daily.groupBy("day", "area", "ad_id").agg(F.sum("click_count").alias("click_count"))


def rank_area_ads(area_counts: DataFrame, n: int) -> DataFrame:
    """Top ``n`` ads per (day, area): clicks descending, then ad id; ties never extend n."""
    ranked = top_n_per_group(area_counts, ["day", "area"], [F.desc("click_count"), F.asc("ad_id")], n)
    return ranked.select("day", "area", "ad_id", "click_count", F.col("rank").cast("int"))


def pack_top_ads(ranked: DataFrame, group: Sequence[str] = ("day", "area")) -> DataFrame:
    """One row per ``group`` with the ranked ads as compact JSON.

    The list collected per group holds at most n ranked rows.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    return ranked.groupBy(*group).agg(entries.alias("top")).select(*group, top_ads_json("top").alias("top_ads_json"))


def nest_by_day(packed: DataFrame) -> DataFrame:
    """One row per day mapping each area to its JSON list (one entry per area)."""
    return packed.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("area", "top_ads_json"))).alias("top_ads")
    )


# ---------------------------------------------------------------- jobs


def _clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    return parse_clicks(Tables(spark, data_dir).ads_log(), rules.zone)


def _admitted(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    t = Tables(spark, data_dir)
    return admitted_of(parse_clicks(t.ads_log(), rules.zone), t.blacklist(), rules)


def parse_ad_log(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Typed clicks with their event day, one row per distinct valid record."""
    return _clicks(spark, data_dir, rules)


def ad_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed, with the reason."""
    return reject_messages(Tables(spark, data_dir).ads_log())


def user_ad_counts(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Clicks per user, day and ad: the counter behind the fraud ban."""
    return user_ad_counts_of(_clicks(spark, data_dir, rules))


def ad_blacklist_users(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Banned users: the offenders plus those banned before."""
    t = Tables(spark, data_dir)
    found = offenders(parse_clicks(t.ads_log(), rules.zone), rules.threshold)
    return found.unionByName(t.blacklist().select("user_id")).distinct()


def merge_blacklist(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                    blacklist_path: str | None = None) -> DataFrame:
    """The existing blacklist merged with new offenders; ``is_new`` marks additions.

    The merged set is written to the blacklist table at ``blacklist_path`` (a new
    one under the work folder by default); merging again adds nobody.
    """
    path = blacklist_path or f"{work_dir(spark, 'blacklist')}/ad_blacklist"
    existing = Tables(spark, data_dir).blacklist()
    write_merged_blacklist(spark, data_dir, path, rules)
    return merged_blacklist(existing, spark.read.schema("user_id string").parquet(path))


def ban_lifts(clicks: DataFrame, threshold: int) -> DataFrame:
    """Per banned user, the click that reached the threshold and what its batch admitted after it.

    ``clicks`` have a ``batch`` and a position. Counts per batch show in which batch a user's count on one ad
    and day gets to the threshold, and how many clicks short of it the batch begins. Only that many of the
    batch's clicks are put in order, so no task sorts a user's history.
    """
    at = F.struct("arrival_ts", *POSITION)
    key = F.struct("day", "ad_id")  # compares null days as equal
    running = gate.running_counts(clicks)
    so_far = Window.partitionBy("user_id", "day", "ad_id").orderBy("batch")
    crossed = running.withColumn("short", threshold - F.coalesce(F.lag("running").over(so_far), F.lit(0)))
    crossed = crossed.where((F.col("running") >= threshold) & (F.col("short") > 0))
    first = crossed.groupBy("user_id").agg(F.min("batch").alias("batch"))
    crossed = crossed.join(first, ["user_id", "batch"]).select("user_id", "batch", F.xxhash64(key).alias("key"), "short")
    last = clicks.withColumn("key", F.xxhash64(key)).join(crossed, ["user_id", "batch", "key"]).withColumn("at", at)
    last = top_n_per_group(last, ["user_id", "batch", "key"], [F.asc("at")], threshold).where(F.col("rank") == F.col("short"))
    last = last.groupBy("user_id", "batch").agg(F.min(F.struct("at", "day", "ad_id")).alias("reached"))
    return clicks.withColumn("at", at).join(last, ["user_id", "batch"]).groupBy("user_id", F.col("batch").alias("ban_batch"), "reached").agg(
        F.count(F.lit(1)).alias("batch_clicks"), F.count_if(F.col("at") > F.col("reached.at")).alias("excess_clicks")
    ).select("user_id", "ban_batch", "reached.day", "reached.ad_id", "batch_clicks", "excess_clicks")


def merged_blacklist(existing: DataFrame, found: DataFrame) -> DataFrame:
    old = existing.select("user_id").distinct().withColumn("_old", F.lit(True))
    return found.select("user_id").distinct().join(old, "user_id", "full_outer").select(
        "user_id", F.col("_old").isNull().alias("is_new")
    )


def exclude_blacklisted(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Valid clicks of users not on the blacklist (no threshold, no batching)."""
    t = Tables(spark, data_dir)
    clicks = parse_clicks(t.ads_log(), rules.zone)
    kept = clicks.join(broadcast_if_bounded(t.blacklist().select("user_id")), "user_id", "left_anti")
    return kept.select(*POSITION, "user_id", "ad_id", "day")


def admitted_ad_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Clicks the fraud gate admits, batches being arrival seconds."""
    return _admitted(spark, data_dir, rules)


def ban_events(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """When and why each user was banned (the prior blacklist plays no part)."""
    clicks = gate.with_batch(_clicks(spark, data_dir, rules))
    events = gate.ban_events(clicks, rules.threshold)
    return events.select(
        "user_id", F.timestamp_seconds("ban_batch").alias("ban_second"), "day", "ad_id", F.col("count").cast("bigint")
    )


def ban_lift_audit(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Clicks that each banned user still got through in the batch of the ban, in the replayed topic."""
    t = Tables(spark, data_dir)
    free = _replayed_clicks(t, rules).drop("value").join(broadcast_if_bounded(t.blacklist().select("user_id")), "user_id", "left_anti")
    return ban_lifts(free, rules.threshold)


def corrected_totals(clicks: DataFrame, prior: DataFrame, threshold: int) -> DataFrame:
    """Per day and ad, the clicks that the stream counted and those to charge for.

    ``clicks`` have a ``batch`` and their message text as ``value``. To charge for are the clicks of users who are
    never banned, retries of a message once.
    """
    flagged = gate.gate_flags(clicks, broadcast_if_bounded(prior), threshold)
    genuine = ~F.col("prior") & F.col("ban_batch").isNull()
    totals = flagged.groupBy("day", "ad_id").agg(
        F.count_if("admitted").alias("counted_clicks"), F.count_distinct(F.when(genuine, F.col("value"))).alias("genuine_clicks"))
    return totals.where(F.col("counted_clicks") > 0)


def _replayed_clicks(t: Tables, rules: AdRules) -> DataFrame:
    """Valid clicks of the replayed topic with the micro-batch that read them."""
    valid = with_reason(t.ads_replay()).where(F.col("reason").isNull())
    return valid.select(*POSITION, "arrival_ts", "value", *parsed_columns_of("fields", rules.zone), F.col("batch_id").alias("batch"))


def corrected_ad_totals(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Daily ad totals without retried messages and banned users' clicks, beside what the replayed stream counted."""
    t = Tables(spark, data_dir)
    return corrected_totals(_replayed_clicks(t, rules), t.blacklist(), rules.threshold)


def banned_user_dropped_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Clicks the gate dropped and admitted per banned user."""
    t = Tables(spark, data_dir)
    flagged = gate_flags_of(parse_clicks(t.ads_log(), rules.zone), t.blacklist(), rules)
    per_user = flagged.groupBy("user_id").agg(
        F.count_if(~F.col("admitted")).alias("dropped_clicks"),
        F.count_if(F.col("admitted")).alias("admitted_clicks"),
        F.max("prior").alias("prior"),
    )
    return per_user.where(F.col("dropped_clicks") > 0)


def daily_ad_counts(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Admitted clicks per day, area, city and ad."""
    return daily_counts_of(_admitted(spark, data_dir, rules))


def area_ad_counts(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Admitted clicks per day, area and ad, summed over cities."""
    return area_counts_of(daily_ad_counts(spark, data_dir, rules))


def area_ad_share(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Each ad's share of its area's admitted clicks per day."""
    counts = area_ad_counts(spark, data_dir, rules)
    area_total = F.sum("click_count").over(Window.partitionBy("day", "area"))
    return counts.withColumn("area_clicks", area_total).withColumn(
        "share", F.col("click_count") / F.col("area_clicks")
    )


def top_area_ads(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Top ads per day and area by admitted clicks."""
    return rank_area_ads(area_ad_counts(spark, data_dir, rules), rules.top_ads)


def publish_daily_top_ads(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES,
                          output: str | None = None) -> DataFrame:
    """Top ads per day and area packed as ``[{"ad":n},...]``.

    Written to ``output`` (a new table under the work folder by default) with a
    partition per day, of which only the days in the log are replaced.
    """
    output = output or f"{work_dir(spark, 'top_ads')}/top_ads"
    packed = pack_top_ads(top_area_ads(spark, data_dir, rules))
    sinks.replace_partitions(packed, output, "day")
    days = spark.read.schema("area string, top_ads_json string, day date").parquet(output)
    return days.select(*packed.columns)


def daily_top_ads_map(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """One record per day mapping area to its packed top ads."""
    return nest_by_day(pack_top_ads(top_area_ads(spark, data_dir, rules)))


def ad_clicks_by_local_day(spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Daily click totals with the day taken in ``zone`` (no gate)."""
    clicks = _clicks(spark, data_dir, DEFAULT_AD_RULES.with_(zone=zone))
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def export_ad_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed clicks rendered back to message lines, and written as text to ``output``
    (a new folder under the work folder by default), one message per line."""
    valid = with_reason(Tables(spark, data_dir).ads_log()).where(F.col("reason").isNull())
    lines = valid.select(*POSITION, ad_log_line("fields").alias("line"))
    publish_ad_log(lines, output or f"{work_dir(spark, 'ad_log')}/lines")
    return lines


def dedupe_ad_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """One click per distinct message text: the earliest record is kept,
    ``dropped`` counts the retries merged into it."""
    records = with_reason(Tables(spark, data_dir).ads_log()).where(F.col("reason").isNull())
    kept = records.groupBy("value").agg(
        F.min(F.struct("arrival_ts", *POSITION)).alias("k"), (F.count(F.lit(1)) - 1).alias("dropped")
    )
    return kept.select(
        F.col("k.kafka_partition").alias("kafka_partition"),
        F.col("k.kafka_offset").alias("kafka_offset"),
        F.col("k.arrival_ts").alias("arrival_ts"),
        *parsed_columns("value", rules.zone),
        "dropped",
    )


def late_ad_clicks(spark: SparkSession, data_dir: str, rules: AdRules = DEFAULT_AD_RULES) -> DataFrame:
    """Clicks that reached the queue at least ``min_lateness_s`` after they happened."""
    clicks = _clicks(spark, data_dir, rules)
    lateness = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    arrival_day = F.to_date(utc_wall_clock(F.unix_millis("arrival_ts")))
    return clicks.where(lateness >= rules.min_lateness_s * 1000).select(
        *POSITION, "ts", "arrival_ts", "day", lateness.alias("lateness_ms"), (arrival_day > F.col("day")).alias("crosses_day")
    )


def city_area_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose message area is not the area the city table gives the city."""
    t = Tables(spark, data_dir)
    clicks = _clicks(spark, data_dir)
    places = broadcast_if_bounded(t.cities().select(F.col("city_name").alias("city"), "area").distinct())
    names = broadcast_if_bounded(t.cities().select(F.col("city_name").alias("city")).distinct())
    known = clicks.join(names, "city", "left_semi")
    wrong = known.join(places, ["city", "area"], "left_anti")
    return wrong.groupBy("city", "area").agg(F.count(F.lit(1)).alias("click_count"))


def approx_unique_ad_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (day, ad).

    A DataSketches HLL per group (2^lg_k slots; relative error about
    1.04/sqrt(2^lg_k), 0.8% at 14) merges across tasks; below a few hundred
    users it still holds the exact coupon list.
    """
    clicks = _clicks(spark, data_dir)
    return clicks.groupBy("day", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate")
    )


def approx_heavy_hitter_ads(spark: SparkSession, data_dir: str, share: float = 0.01,
                            max_tracked: int = 16384) -> DataFrame:
    """Ads with at least ``share`` of a day's clicks, from a frequent-items sketch.

    The sketch tracks at most ``max_tracked`` items per day with a count
    error of about 3.5 / (0.75 * max_tracked) of the day's clicks (0.03% at
    16384), so cutting at 95% of the share keeps every ad at or above it and
    none clearly below it.
    """
    clicks = _clicks(spark, data_dir)
    k = int(2 / share) + 1
    per_day = clicks.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("ad_id"), F.lit(k), F.lit(max_tracked)).alias("top"),
    )
    items = per_day.select("day", "n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= 0.95 * share * F.col("n")).select(
        "day", F.col("t.item").alias("ad_id"), F.col("t.count").cast("double").alias("est_clicks")
    )


def write_merged_blacklist(spark: SparkSession, data_dir: str, blacklist_path: str,
                           rules: AdRules = DEFAULT_AD_RULES) -> int:
    """Add new offenders to the blacklist table at ``blacklist_path`` (seeded
    with ``ad_blacklist``); members are never duplicated, so merging twice
    changes nothing. Returns how many users were added."""
    t = Tables(spark, data_dir)
    sinks.add_members(t.blacklist(), blacklist_path, "user_id")
    return sinks.add_members(offenders(parse_clicks(t.ads_log(), rules.zone), rules.threshold), blacklist_path, "user_id")


def publish_ad_log(lines: DataFrame, target: str, fmt: str = "text", kafka_options: dict | None = None) -> None:
    """Write exported lines, one message per line: text files at ``target``,
    or records of the Kafka topic ``target``."""
    if fmt == "kafka":
        lines.select(F.col("line").alias("value")).write.format("kafka").option("topic", target).options(
            **(kafka_options or {})
        ).save()
    else:
        lines.select("line").write.mode("overwrite").text(target)
