"""Column expressions over user actions.

An action is a search, click, order or payment; there is no type column, the
kind follows from which fields are filled, by precedence: click if
``click_category_id`` is not -1, else order if ``order_category_ids`` is not
null, else payment if ``pay_category_ids`` is not null, else search if
``search_keyword`` is not null, else none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.ids import parse_id_list

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ID_LISTS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

CLICK, ORDER, PAY, SEARCH, NONE = "click", "order", "pay", "search", "none"


def typed_date(c: str = "date") -> Column:
    """A ``yyyy-MM-dd`` day as a date; null if not a valid day."""
    return F.try_to_date(F.col(c), DATE_FORMAT)


def typed_time(c: str = "action_time") -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` wall-clock time as timestamp_ntz; null if invalid."""
    valid = F.try_to_timestamp(F.col(c), F.lit(TIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(F.col(c), F.lit(TIME_FORMAT)))


def absent_to_null(c: str) -> Column:
    """Click ids use -1 for "no click"; the typed form uses null."""
    return F.when(F.col(c) != -1, F.col(c))


def typed_columns(columns) -> list[Column]:
    """Typed forms of the named raw action columns, in the given order."""
    out = []
    for name in columns:
        if name == "date":
            out.append(typed_date().alias(name))
        elif name == "action_time":
            out.append(typed_time().alias(name))
        elif name in ("click_category_id", "click_product_id"):
            out.append(absent_to_null(name).alias(name))
        elif name in ID_LISTS:
            out.append(parse_id_list(name).alias(name))
        else:
            out.append(F.col(name))
    return out


def action_kind(with_search: bool = True) -> Column:
    """Kind of a raw or typed action by the precedence above.

    Works on raw rows (click ids of -1) and typed rows (null click ids).
    """
    click = F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)
    kind = (
        F.when(click, F.lit(CLICK))
        .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
        .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY))
    )
    if with_search:
        kind = kind.when(F.col("search_keyword").isNotNull(), F.lit(SEARCH))
    return kind.otherwise(F.lit(NONE))


def touched_categories(kind: Column) -> Column:
    """Categories an action counts for: its click category, or its order or
    payment list items (typed arrays), repeats kept. Null for other kinds."""
    return (
        F.when(kind == CLICK, F.array(F.col("click_category_id")))
        .when(kind == ORDER, F.col("order_category_ids"))
        .when(kind == PAY, F.col("pay_category_ids"))
    )
