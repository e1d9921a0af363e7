"""The click-fraud gate, in batch form.

Clicks arrive in micro-batches; the batch of a click is the whole second of
its arrival. A user is banned from the batch after the first batch ``b`` at
which, counting all their clicks in batches up to ``b``, some (day, ad) reaches
the threshold. Users on the prior blacklist are banned from the start. A click
passes unless its user is banned in its batch, so the whole batch that crosses
the threshold still passes. Who is banned does not depend on the gate (it only
removes clicks of users already banned), so the ban second follows from all
clicks.

The plan pre-aggregates clicks to one row per (user, day, ad, second) before
any window, so a hot user costs one row per second it was active, not one row
per click; the running sum then runs over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ads import arrival_second


def with_batch(clicks: DataFrame) -> DataFrame:
    """Adds ``batch``, the arrival second, to parsed clicks."""
    return clicks.withColumn("batch", arrival_second("arrival_ts"))


def running_counts(clicks: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Running clicks per (user, day, ad) after each batch: user_id, day, ad_id, batch, running.

    ``clicks`` needs ``user_id, day, ad_id, batch``. ``before`` has the counts from which to go on
    (user_id, day, ad_id, n); they stand as rows without a batch.
    """
    per_batch = clicks.groupBy("user_id", "day", "ad_id", "batch").agg(F.count(F.lit(1)).alias("n"))
    if before is not None:
        per_batch = per_batch.unionByName(before.withColumn("batch", F.lit(None).cast("bigint")))
    running = Window.partitionBy("user_id", "day", "ad_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("running", F.sum("n").over(running)).drop("n")


def threshold_crossings(clicks: DataFrame, threshold: int) -> DataFrame:
    """The ``running_counts`` of at least ``threshold``."""
    return running_counts(clicks).where(F.col("running") >= threshold)


def ban_events(clicks: DataFrame, threshold: int) -> DataFrame:
    """One row per user who reaches the threshold: ``ban_batch`` and the
    (day, ad_id) that reached it then (smallest day, then ad id, when several
    did in that batch) with its running ``count``."""
    first = F.min(F.struct("batch", "day", "ad_id", "running")).alias("first")
    return threshold_crossings(clicks, threshold).groupBy("user_id").agg(first).select(
        "user_id",
        F.col("first.batch").alias("ban_batch"),
        F.col("first.day").alias("day"),
        F.col("first.ad_id").alias("ad_id"),
        F.col("first.running").alias("count"),
    )


def ban_batches(clicks: DataFrame, threshold: int) -> DataFrame:
    """(user_id, ban_batch) for every user who reaches the threshold."""
    return threshold_crossings(clicks, threshold).groupBy("user_id").agg(F.min("batch").alias("ban_batch"))


def gate_flags(clicks: DataFrame, prior: DataFrame, threshold: int) -> DataFrame:
    """Clicks with ``admitted`` (bool) and ``prior`` (user on the prior list).

    ``clicks`` needs ``user_id, day, ad_id, batch``; ``prior`` has ``user_id``.
    A click without a user is left out; said here, the filter is the same for the
    clicks and for the bans found in them, so both come from one scan.
    """
    clicks = clicks.where(F.col("user_id").isNotNull())
    bans = ban_batches(clicks, threshold)
    prior_users = prior.select("user_id").distinct().withColumn("prior", F.lit(True))
    flagged = clicks.join(bans, "user_id", "left").join(prior_users, "user_id", "left")
    prior_flag = F.coalesce(F.col("prior"), F.lit(False))
    admitted = ~prior_flag & (F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
    return flagged.withColumn("prior", prior_flag).withColumn("admitted", admitted)


def admitted(clicks: DataFrame, prior: DataFrame, threshold: int) -> DataFrame:
    """The clicks the gate lets through."""
    return gate_flags(clicks, prior, threshold).where("admitted").drop("admitted", "prior", "ban_batch")
