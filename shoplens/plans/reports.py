"""Report jobs that publish tables.

``run_batch_reports`` is the offline job: it reads the four source tables,
filters the actions once (persisted, reused by three reports), computes the
four reports and replaces four result tables, the first three stamped with the
run's task id. ``incremental_category_report`` maintains per-day category
counts one date partition at a time.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONDITIONS, Conditions
from shoplens.operators.sessions import cluster_columns
from shoplens.plans import categories, pages
from shoplens.plans.actions import read_typed_actions, select_actions, select_typed_actions
from shoplens.plans.areas import top_area_products_of
from shoplens.session import work_dir
from shoplens.sources import sinks
from shoplens.sources.tables import Tables

REPORT_TABLES = ("category_top10", "category_top10_session_count", "page_conversion_rate", "area_click_top10")


def batch_reports(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS,
                  task_id: str | None = None, typed_actions: str | None = None) -> dict[str, DataFrame]:
    """The four offline reports as DataFrames, keyed by their table names.

    The filtered actions are persisted (the ``_inputs`` entry; unpersist it
    after use). With ``typed_actions``, the path of a table written by
    ``load_user_actions``, the filtered actions come from that table instead of
    the raw log.
    """
    task_id = task_id or str(uuid.uuid4())
    t = Tables(spark, data_dir)
    cols = ["click_category_id", "order_category_ids", "pay_category_ids", "session_id", "page_id", "action_time"]
    if typed_actions:
        typed = read_typed_actions(spark, typed_actions)
        acts = select_typed_actions(typed, t.users(), conditions).select("action_id", *cols)
    else:
        acts = select_actions(pages.with_bucket(t.actions()), t.users(), conditions, cols, cluster_by=cluster_columns())
    acts = acts.persist(StorageLevel.MEMORY_AND_DISK)
    stamp = F.lit(task_id).alias("task_id")
    top = categories.top_categories_of(acts, conditions.top_n)
    sessions = categories.top_sessions_of(acts, top, conditions.sessions_per_category)
    conversion = pages.page_conversion_of(acts, conditions.page_flow)
    return {
        "category_top10": top.select(stamp, "*"),
        "category_top10_session_count": sessions.select(stamp, "*"),
        "page_conversion_rate": conversion.select(stamp, "*"),
        "area_click_top10": top_area_products_of(t.actions(), t.cities(), t.products(), conditions),
        "_inputs": acts,
    }


def run_batch_reports(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS,
                      task_id: str | None = None, output_dir: str | None = None,
                      typed_actions: str | None = None) -> DataFrame:
    """Compute and publish the four reports; one row per table with its row count.

    Each table is replaced as a whole, so running again with the same task id
    leaves the same four tables. ``typed_actions`` names a table written by
    ``load_user_actions`` to read instead of the raw log.
    """
    output_dir = output_dir or work_dir(spark, "batch_reports")
    reports = batch_reports(spark, data_dir, conditions, task_id, typed_actions)
    inputs = reports.pop("_inputs")
    try:
        for name in REPORT_TABLES:
            sinks.replace_table(reports[name], f"{output_dir}/{name}")
    finally:
        inputs.unpersist()
    rows = [
        spark.read.parquet(f"{output_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in REPORT_TABLES
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def category_counts_for_date(raw: DataFrame, date: str) -> DataFrame:
    """Category counts of one logged date partition."""
    day_rows = raw.where(F.col("date") == date)
    counts = categories.all_category_counts(day_rows.withColumnRenamed("date", "date_text"), by=["date_text"])
    return counts.select(
        F.col("date_text").alias("date"), "category_id", "click_count", "order_count", "pay_count"
    )


def incremental_category_report(spark: SparkSession, data_dir: str, output: str | None = None,
                                dates: list[str] | None = None) -> DataFrame:
    """Upsert per-day category counts one date partition per run.

    Each run reads one date partition (a pushed-down equality filter on the
    date column) and replaces that date's rows in the report table, partitioned
    by date, so rerunning a date changes nothing. ``dates`` defaults to every
    date in the log, in increasing order; a scheduler would pass one new date
    per run. Returns the report table.
    """
    output = output or work_dir(spark, "category_report")
    raw = Tables(spark, data_dir).actions()
    if dates is None:
        dates = [r[0] for r in raw.select("date").distinct().orderBy("date").collect()]
    for date in dates:
        counts = category_counts_for_date(raw, date)
        sinks.replace_partitions(counts, output, "date")
    schema = "category_id long, click_count long, order_count long, pay_count long, date string"
    return spark.read.schema(schema).parquet(output).select(
        "date", "category_id", "click_count", "order_count", "pay_count"
    )
