"""Reports for conditions that analysts write into a settings file.

The file is JSON: a name for each task, and its conditions. Lists may be written as text, and what is
not named, or empty, sets no condition:

    {"spring": {"startDate": "2026-04-08", "endAge": 40, "professionals": "engineer,teacher",
                "gender": "female", "targetPageFlow": "1,2,3,4"},
     "coast": {"city": [1, 2, 3], "targetPageFlow": [5, 6, 7, 1]}}

Source tables are read by name from a catalog database, or from a folder.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import Conditions
from shoplens.operators.sessions import cluster_columns
from shoplens.plans import categories, pages
from shoplens.plans.actions import attribute_filter, has_attributes, select_actions
from shoplens.session import work_dir
from shoplens.sources import sinks
from shoplens.sources.tables import Tables

INPUT = ["click_category_id", "order_category_ids", "pay_category_ids", "session_id", "page_id", "action_time"]
ITEMS = "task string, report string, item string, value bigint, rank int"


def _list(value, kind) -> tuple:
    parts = value.split(",") if isinstance(value, str) else value if isinstance(value, list) else [value]
    return tuple(kind(str(part).strip()) for part in parts if str(part).strip())


#: Name in the file -> field of ``Conditions``, and how its value is read.
FIELDS = {
    "startDate": ("start_date", dt.date.fromisoformat),
    "endDate": ("end_date", dt.date.fromisoformat),
    "startAge": ("min_age", int),
    "endAge": ("max_age", int),
    "professionals": ("professionals", lambda v: _list(v, str)),
    "city": ("city_ids", lambda v: _list(v, int)),
    "gender": ("gender", str),
    "keywords": ("keywords", lambda v: _list(v, str)),
    "categoryIds": ("category_ids", lambda v: _list(v, int)),
    "targetPageFlow": ("page_flow", lambda v: _list(v, int)),
}


def conditions_of(settings: dict) -> Conditions:
    """The conditions of one task. An unknown name is an error, so that a misspelt one does not widen a report."""
    if unknown := set(settings) - set(FIELDS):
        raise ValueError(f"unknown conditions: {', '.join(sorted(unknown))}")
    unset = {field: () if field == "page_flow" else None for field, _ in FIELDS.values()}
    found = {FIELDS[k][0]: FIELDS[k][1](v) for k, v in settings.items() if v not in ("", None, [])}
    return Conditions(**unset | found)


def read_requests(spark: SparkSession, path: str) -> dict[str, Conditions]:
    """Task name -> conditions, from a settings file in any store that Spark reads."""
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    return {task: conditions_of(settings) for task, settings in json.loads(text).items()}


def requested_actions(tables: Tables, conditions: Conditions) -> DataFrame:
    """The actions a task is about. One user row must meet age, profession and gender together."""
    users = tables.users().where(has_attributes(conditions))
    raw = attribute_filter(tables.actions(), users, conditions.with_(professionals=None, gender=None))
    return select_actions(pages.with_bucket(raw), users, conditions, INPUT, cluster_by=cluster_columns())


def requested_reports(spark: SparkSession, actions: DataFrame, conditions: Conditions) -> dict[str, DataFrame]:
    """The reports of one task by their table names."""
    top = categories.top_categories_of(actions, conditions.top_n)
    place = F.row_number().over(Window.orderBy(*categories.count_order()))  # over the top n only
    reports = {"top_categories": top.withColumn("rank", place),
               "top_category_sessions": categories.top_sessions_of(actions, top, conditions.sessions_per_category)}
    if len(conditions.page_flow) > 1:
        reports["page_conversion"] = pages.page_conversion_of(actions, conditions.page_flow)
    return reports


def run_report_requests(spark: SparkSession, settings: str, tables: Tables, output: str | None = None) -> DataFrame:
    """Run every task of the ``settings`` file and replace the report tables under ``output``.

    Each table has the task on every row. Returns their items in one form: (task, report, item, value, rank).
    """
    output = output or work_dir(spark, "report_requests")
    found, inputs = {}, []
    try:
        for task, conditions in read_requests(spark, settings).items():
            actions = requested_actions(tables, conditions).persist(StorageLevel.MEMORY_AND_DISK)
            inputs.append(actions)
            for name, report in requested_reports(spark, actions, conditions).items():
                found.setdefault(name, []).append(report.select(F.lit(task).alias("task"), "*"))
        for name, parts in found.items():
            sinks.replace_table(reduce(DataFrame.unionByName, parts), f"{output}/{name}")
    finally:
        for actions in inputs:
            actions.unpersist()
    items = {"top_categories": ("cast(category_id as string)", "click_count", "rank"),
             "top_category_sessions": ("concat(category_id, ':', session_id)", "click_count", "rank"),
             "page_conversion": ("step", "jump_count", "cast(null as int)")}
    rows = [spark.read.parquet(f"{output}/{name}").selectExpr("task", f"'{name}' report", f"{item} item", f"{value} value", f"{rank} rank")
            for name, (item, value, rank) in items.items() if name in found]
    return reduce(DataFrame.unionByName, rows, spark.createDataFrame([], ITEMS))
