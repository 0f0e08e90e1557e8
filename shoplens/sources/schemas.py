"""Fixed schemas of the shop's raw tables.

Each schema lists the columns in delivery order. ``REQUIRED`` names the
columns that may never be null; a row that breaks that, or whose value
cannot be read in the declared type, is quarantined by the loaders.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)

APP_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", AMOUNT),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

USER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

AB_ASSIGNMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("assigned_ts", T.TimestampType()),
    ]
)

AB_CONVERSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("converted_ts", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "app_users": APP_USERS,
    "shop_orders": SHOP_ORDERS,
    "user_events": USER_EVENTS,
    "ab_assignments": AB_ASSIGNMENTS,
    "ab_conversions": AB_CONVERSIONS,
}

# Columns that every delivered row must fill, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "app_users": ("user_id",),
    "shop_orders": ("order_id", "order_date", "updated_at"),
    "user_events": ("event_id", "event_ts", "event_date", "event_type", "received_ts"),
    "ab_assignments": ("user_id", "experiment", "assigned_ts"),
    "ab_conversions": ("user_id", "experiment", "converted_ts"),
}
