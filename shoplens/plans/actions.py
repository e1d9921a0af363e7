"""The action log: typing, loading, filtering and data-quality checks.

Raw actions are strings and longs with -1 for absent click ids and
comma-joined id lists. Re-shipped copies share an ``action_id`` and are kept
once. Every function here is ``(spark, data_dir, ...) -> DataFrame`` or a pure
DataFrame transform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.config import DEFAULT_CONDITIONS, Conditions
from shoplens.functions.actions import ID_LISTS, action_kind, typed_columns, typed_date, typed_time
from shoplens.functions.ids import has_junk_item, parse_id_list
from shoplens.functions.text import strip_ws
from shoplens.operators.dedupe import distinct_actions
from shoplens.operators.joins import broadcast_if_bounded
from shoplens.session import work_dir
from shoplens.sources.tables import Tables

ACTION_COLUMNS = [f.name for f in schemas.USER_VISIT_ACTION.fields]


# ---------------------------------------------------------------- transforms


def typed(actions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed form of raw action rows (all columns, or ``columns``)."""
    return actions.select(*typed_columns(columns or ACTION_COLUMNS))


def distinct_typed(raw: DataFrame, columns: Sequence[str], cluster_by: Sequence[str] = (),
                   source: DataFrame | None = None) -> DataFrame:
    """Dedupe raw actions on ``action_id`` and type ``columns``.

    Only ``columns`` are read and shuffled. ``cluster_by`` and ``source`` are those of ``distinct_by_key``.
    """
    cols = list(dict.fromkeys(["action_id", *cluster_by, *columns]))
    return typed(distinct_actions(raw.select(*cols), cluster_by, source), cols)


def date_range_filter(actions: DataFrame, start, end) -> DataFrame:
    """Inclusive bounds on the logged ``date`` of raw actions; ``None`` is off.

    The text comparison reaches the Parquet scan as a pushed filter; valid
    ``yyyy-MM-dd`` text sorts like the day, and the typed check that follows
    drops anything that is not a valid day.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("date") >= F.lit(str(start)))
    if end:
        cond = cond & (F.col("date") <= F.lit(str(end)))
    if start or end:
        day = typed_date("date")
        if start:
            cond = cond & (day >= F.lit(start).cast("date"))
        if end:
            cond = cond & (day <= F.lit(end).cast("date"))
    return actions.where(cond)


def age_range_users(users: DataFrame, min_age: int | None, max_age: int | None) -> DataFrame:
    """``user_id`` of user rows inside the age bounds (0 or None is off).

    With any bound set, a null age never qualifies.
    """
    cond = F.lit(True)
    if min_age:
        cond = cond & (F.col("age") >= min_age)
    if max_age:
        cond = cond & (F.col("age") <= max_age)
    return users.where(cond).select("user_id")


def select_actions(raw: DataFrame, users: DataFrame, conditions: Conditions = DEFAULT_CONDITIONS,
                   columns: Sequence[str] | None = None, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Actions of known users in the date and age bounds, deduped and typed.

    A left-semi join keeps actions that have at least one qualifying user
    row, so repeated user rows never multiply actions, and unknown users drop
    out even with no age bounds.
    """
    cols = list(columns or ACTION_COLUMNS)
    picked = date_range_filter(raw, conditions.start_date, conditions.end_date)
    known = age_range_users(users, conditions.min_age, conditions.max_age)
    picked = picked.select(*dict.fromkeys(["action_id", "user_id", *cluster_by, *cols])).join(known, "user_id", "left_semi")
    return distinct_typed(picked, cols, cluster_by, source=raw)


def select_typed_actions(typed_actions: DataFrame, users: DataFrame,
                         conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """``select_actions`` over the typed table written by ``load_user_actions``.

    That table holds one row per action, partitioned by ``date``, so the date
    bounds prune partitions and no copy removal or parsing is repeated.
    """
    cond = F.lit(True)
    if conditions.start_date:
        cond = cond & (F.col("date") >= F.lit(conditions.start_date).cast("date"))
    if conditions.end_date:
        cond = cond & (F.col("date") <= F.lit(conditions.end_date).cast("date"))
    known = age_range_users(users, conditions.min_age, conditions.max_age)
    return typed_actions.where(cond).join(known, "user_id", "left_semi")


def has_attributes(conditions: Conditions) -> F.Column:
    """Whether a user row meets the profession and gender conditions, trimmed and case-insensitively."""
    met = F.lit(True)
    if conditions.professionals is not None:
        wanted = [p.strip().lower() for p in conditions.professionals]
        met = met & F.lower(strip_ws("professional")).isin(wanted)
    if conditions.gender is not None:
        met = met & (F.lower(strip_ws("gender")) == conditions.gender.strip().lower())
    return met


def attribute_filter(actions: DataFrame, users: DataFrame, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """Raw actions matching the profession, gender, city, keyword and
    category conditions: OR within a list, AND between lists.

    Profession and gender must hold together on one user row of the action's
    user.
    """
    out = actions
    if conditions.professionals is not None or conditions.gender is not None:
        out = out.join(users.where(has_attributes(conditions)).select("user_id"), "user_id", "left_semi")
    if conditions.city_ids is not None:
        out = out.where(F.col("city_id").isin(list(conditions.city_ids)))
    if conditions.keywords is not None:
        wanted = [k.strip().lower() for k in conditions.keywords]
        out = out.where(F.lower(strip_ws("search_keyword")).isin(wanted))
    if conditions.category_ids is not None:
        cats = F.array(*[F.lit(c).cast("bigint") for c in conditions.category_ids])
        clicked = F.col("click_category_id").isin(list(conditions.category_ids))
        listed = F.lit(False)
        for name in ("order_category_ids", "pay_category_ids"):
            listed = listed | F.coalesce(F.arrays_overlap(parse_id_list(name), cats), F.lit(False))
        out = out.where(clicked | listed)
    return out


def reject_reason() -> F.Column:
    """Why a raw action row cannot be typed cleanly, or null.

    ``bad_date``, ``bad_time``, ``bad_list_item`` (a non-empty list with a
    non-numeric item) or ``late`` (logged on a day other than its action
    time's day); only the first applies.
    """
    day, time = typed_date("date"), typed_time("action_time")
    junk = F.lit(False)
    for name in ID_LISTS:
        junk = junk | F.coalesce(has_junk_item(name), F.lit(False))
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(time.isNull(), F.lit("bad_time"))
        .when(junk, F.lit("bad_list_item"))
        .when(day != F.to_date(time), F.lit("late"))
    )


# ---------------------------------------------------------------- jobs


def filter_actions(spark: SparkSession, data_dir: str, conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """Actions in the date range whose users are known and in the age range, typed."""
    t = Tables(spark, data_dir)
    return select_actions(t.actions(), t.users(), conditions)


def filter_actions_by_attributes(spark: SparkSession, data_dir: str,
                                 conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """``action_id`` of actions passing the profession, gender, city, keyword
    and category conditions (no date or age filter)."""
    t = Tables(spark, data_dir)
    picked = attribute_filter(t.actions(), t.users(), conditions)
    return picked.select("action_id").distinct()


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action's kind: click, order, pay, search or none."""
    raw = Tables(spark, data_dir).actions()
    cols = ["action_id", "click_category_id", "order_category_ids", "pay_category_ids", "search_keyword"]
    return distinct_actions(raw.select(*cols)).select("action_id", action_kind().alias("kind"))


def action_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw actions with a problem, and which one (see ``reject_reason``)."""
    raw = Tables(spark, data_dir).actions()
    cols = ["action_id", "date", "action_time", *ID_LISTS]
    flagged = distinct_actions(raw.select(*cols)).select("action_id", reject_reason().alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def load_user_actions(spark: SparkSession, data_dir: str, output: str | None = None,
                      rejects_output: str | None = None) -> DataFrame:
    """Type the raw log into a table partitioned by ``date``, one row per action.

    Rows whose date or time cannot be parsed go to a side table with their
    reason. Only the day partitions present in the input are replaced, so
    loading the same input again leaves the same table. Returns the table as
    written.
    """
    output = output or work_dir(spark, "user_actions")
    rejects_output = rejects_output or f"{output}_rejects"
    raw = Tables(spark, data_dir).actions()
    actions = distinct_actions(raw)
    checked = actions.withColumn("_day", typed_date("date")).withColumn("_time", typed_time("action_time"))
    bad = F.col("_day").isNull() | F.col("_time").isNull()
    rejects = checked.where(bad).select(
        *ACTION_COLUMNS, F.when(F.col("_day").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_time")).alias("reason")
    )
    good = checked.where(~bad).drop("_day", "_time")
    typed_rows = typed(good)
    write_partitioned(typed_rows, output, "date")
    rejects.write.mode("overwrite").parquet(rejects_output)
    return read_typed_actions(spark, output)


def write_partitioned(df: DataFrame, path: str, column: str, order: str = "action_id") -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    Rows are range-partitioned on (``column``, ``order``): each writer task
    holds a contiguous slice of one or a few days, so a day far larger than the
    others is split across tasks instead of landing on one.
    """
    (
        df.repartitionByRange(column, order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_typed_actions(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.TYPED_ACTION).parquet(path)
    return df.select(*[f.name for f in schemas.TYPED_ACTION.fields])


def repeated_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action ids shipped more than once, with the number of rows and whether
    all copies are equal in every column (nulls equal)."""
    raw = Tables(spark, data_dir).actions()
    row = F.struct(*ACTION_COLUMNS)
    agg = raw.groupBy("action_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return agg.where(F.col("copies") > 1).select(
        "action_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions logged into a day partition other than the day they happened."""
    raw = Tables(spark, data_dir).actions()
    acts = distinct_typed(raw, ["date", "action_time"])
    day = F.to_date("action_time")
    return acts.where(F.col("date") != day).select(
        "action_id", "date", day.alias("action_day"), F.datediff("date", day).alias("days_late")
    )


def orphan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions whose user or city is missing from the dimensions, with the reason."""
    t = Tables(spark, data_dir)
    acts = distinct_actions(t.actions().select("action_id", "user_id", "city_id"))
    users = t.users().select("user_id").distinct().withColumn("_known_user", F.lit(True))
    cities = broadcast_if_bounded(t.cities().select("city_id").distinct().withColumn("_known_city", F.lit(True)))
    joined = acts.join(users, "user_id", "left").join(cities, "city_id", "left")
    reason = (
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user"))
        .when(F.col("city_id").isNull(), F.lit("null_city"))
        .when(F.col("_known_city").isNull(), F.lit("unknown_city"))
    )
    return joined.select("action_id", "user_id", "city_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def filter_actions_legacy_age(spark: SparkSession, data_dir: str,
                              conditions: Conditions = DEFAULT_CONDITIONS) -> DataFrame:
    """The action filter as older report runs applied it: users aged 50 and
    over, with no upper bound, same dates; for reconciling with tables those
    runs published."""
    return filter_actions(spark, data_dir, conditions.with_(min_age=50, max_age=None))
