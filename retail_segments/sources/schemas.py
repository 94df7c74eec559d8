"""Declared schemas of the four shop tables.

Reading with a declared schema (instead of inference) keeps the types stable
whatever the files hold and lets Spark skip schema discovery on large folders.
"""

from pyspark.sql import types as T

# Behaviour log: one row per logged user action.
USER_ACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("behavior_type", T.StringType()),
    T.StructField("user_geohash", T.StringType()),
    T.StructField("item_category", T.LongType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("f1", T.LongType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

# Sales lines: one row per line of a sales transaction.
RETAIL_LINES_SCHEMA = T.StructType([
    T.StructField("transaction_no", T.LongType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("product_no", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("quan", T.LongType()),
    T.StructField("item_price", T.DecimalType(10, 2)),
    T.StructField("user_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

# Product catalogue: one row per product code.
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_no", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("listed_on", T.DateType()),
])

# Behaviour-code lookup: code, name and position in the shop's funnel.
BEHAVIOR_CODES_SCHEMA = T.StructType([
    T.StructField("behavior_type", T.StringType()),
    T.StructField("behavior_name", T.StringType()),
    T.StructField("funnel_order", T.IntegerType()),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS_SCHEMA,
    "retail_lines": RETAIL_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "behavior_codes": BEHAVIOR_CODES_SCHEMA,
}
