"""Column expressions: pure functions from columns to a column."""

from shoplens.functions.actions import action_kind, touched_categories, typed_columns
from shoplens.functions.ads import (
    ad_log_line,
    event_day,
    message_fields,
    parsed_columns,
    parsed_columns_of,
    reject_reason,
    reject_reason_of,
    top_ads_json,
)
from shoplens.functions.ids import has_junk_item, parse_id_list
from shoplens.functions.text import fold_keyword, percent_text, space_split_words, strip_ws

__all__ = [
    "action_kind",
    "ad_log_line",
    "event_day",
    "fold_keyword",
    "has_junk_item",
    "message_fields",
    "parsed_columns_of",
    "reject_reason_of",
    "parse_id_list",
    "parsed_columns",
    "percent_text",
    "reject_reason",
    "space_split_words",
    "strip_ws",
    "top_ads_json",
    "touched_categories",
    "typed_columns",
]
