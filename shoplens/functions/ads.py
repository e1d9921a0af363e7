"""Column expressions over ad-click messages.

A message value is ``epoch_ms,area,city,user_id,ad_id``: comma-separated,
no quoting, extra trailing fields ignored. Fields are trimmed of white space;
case and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import as_col
from shoplens.functions.text import strip_ws

EPOCH_MS = r"^[0-9]{1,18}$"
LAST_MS = 9_223_372_000_000_000  # later times do not fit a timestamp
FIELDS = ("area", "city", "user_id", "ad_id")

SHORT, BAD_TIME, EMPTY_FIELD = "short", "bad_time", "empty_field"


def message_fields(value="value") -> Column:
    """The first five fields of a message, each trimmed (fewer if it is short).

    Add it as a column once and derive the reason and the typed fields from
    it, so each message is split and trimmed a single time.
    """
    return F.transform(F.slice(F.split(as_col(value), ",", -1), 1, 5), strip_ws)


def reject_reason_of(fields="fields") -> Column:
    """Why a message with these ``message_fields`` cannot be parsed, or null.

    ``short``: fewer than five fields (an empty value is one empty field);
    ``bad_time``: field 1 is not 1 to 18 digits; ``empty_field``: one of
    fields 2 to 5 is empty.
    """
    f = as_col(fields)
    return (
        F.when(F.size(f) < 5, F.lit(SHORT))
        .when(~f[0].rlike(EPOCH_MS), F.lit(BAD_TIME))
        .when(F.exists(F.slice(f, 2, 4), lambda x: x == ""), F.lit(EMPTY_FIELD))
    )


def reject_reason(value="value") -> Column:
    """``reject_reason_of`` straight from the message text."""
    return reject_reason_of(message_fields(value))


def field(value, i: int) -> Column:
    """Field ``i`` (0-based) of a message, trimmed; null if absent."""
    return F.get(message_fields(value), i)


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp_ntz (no session zone)."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def event_day(ms: Column, zone: str = "UTC") -> Column:
    """Calendar day of an epoch-millisecond time in ``zone``."""
    wall = utc_wall_clock(ms)
    if zone != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return F.to_date(wall)


def parsed_columns_of(fields="fields", zone: str = "UTC") -> list[Column]:
    """ts, day, area, city, user_id, ad_id of a valid message's fields.

    A time too late for a timestamp gives a null ts and day.
    """
    f = as_col(fields)
    ms = f[0].try_cast("bigint")
    ms = F.when(ms <= LAST_MS, ms)
    return [
        F.timestamp_millis(ms).alias("ts"),
        event_day(ms, zone).alias("day"),
        *[f[i + 1].alias(name) for i, name in enumerate(FIELDS)],
    ]


def parsed_columns(value="value", zone: str = "UTC") -> list[Column]:
    """``parsed_columns_of`` straight from the message text."""
    return parsed_columns_of(message_fields(value), zone)


def ad_log_line(fields="fields") -> Column:
    """A valid message's fields as message text, the inverse of parsing.

    The time is written from the message, as it may be too late for a timestamp.
    """
    f = as_col(fields)
    return F.concat_ws(",", f[0].cast("bigint").cast("string"), F.slice(f, 2, 4))


def top_ads_json(ranked) -> Column:
    """Ranked ``array<struct<ad_id, click_count>>`` to compact JSON,
    ``[{"a1":5},{"a2":1}]``, keeping rank order."""
    return F.to_json(F.transform(as_col(ranked), lambda x: F.create_map(x["ad_id"], x["click_count"])))


def arrival_second(c="arrival_ts") -> Column:
    """The micro-batch of a message: the whole second of its arrival time."""
    return F.floor(F.unix_micros(as_col(c)) / 1_000_000).cast("bigint")
