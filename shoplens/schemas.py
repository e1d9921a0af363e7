"""Declared schemas of the raw inputs and of the typed action table.

Nothing is inferred from data: every reader binds these by name.
"""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

ADS_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Records of a topic with the micro-batch in which a run of the stream job read them.
ADS_REPLAY = T.StructType([*ADS_LOG.fields, T.StructField("batch_id", T.LongType())])

AD_BLACKLIST = T.StructType([T.StructField("user_id", T.StringType())])

TEXT_LINES = T.StructType(
    [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ads_log": ADS_LOG,
    "ads_replay": ADS_REPLAY,
    "ad_blacklist": AD_BLACKLIST,
    "text_lines": TEXT_LINES,
}

ID_LIST = T.ArrayType(T.LongType())

# The typed action table: one row per action, lists as arrays, absent click ids
# as nulls, times as wall-clock timestamps without a zone.
TYPED_ACTION = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", ID_LIST),
        T.StructField("order_product_ids", ID_LIST),
        T.StructField("pay_category_ids", ID_LIST),
        T.StructField("pay_product_ids", ID_LIST),
        T.StructField("city_id", T.LongType()),
    ]
)

# A parsed ad click.
AD_CLICK = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
    ]
)


def names(ddl: str) -> list[str]:
    """Column names of a schema in DDL text."""
    return T.StructType.fromDDL(ddl).names
