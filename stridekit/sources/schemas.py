"""Fixed schemas of the store's feeds.

Money is DECIMAL(12,2) yuan, times are TIMESTAMP_NTZ read at UTC. Reading with
these schemas (never inferring) keeps every job's types stable and lets the
Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(
    ("id", LongType()), ("user_id", LongType()), ("session_id", StringType()),
    ("platform", StringType()), ("action", StringType()), ("product_id", LongType()),
    ("create_time", TimestampNTZType()),
)
SHOP_ORDERS = _schema(
    ("order_id", LongType()), ("user_id", LongType()), ("amount", MONEY),
    ("order_status", StringType()), ("create_time", TimestampNTZType()),
    ("update_time", TimestampNTZType()),
)
ORDER_LINES = _schema(
    ("order_item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("price", MONEY),
)
SHOP_USERS = _schema(
    ("user_id", LongType()), ("registration_date", DateType()), ("gender", StringType()),
    ("age", IntegerType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()), ("product_name", StringType()), ("category_id", IntegerType()),
    ("price", MONEY), ("cost", MONEY), ("launch_date", DateType()), ("curve_type", StringType()),
)
INVENTORY_DATA = _schema(
    ("product_id", LongType()), ("initial_stock", LongType()), ("lead_time_days", IntegerType()),
)
USER_ACTIVITIES = _schema(
    ("id", LongType()), ("user_id", LongType()), ("activity_id", IntegerType()),
    ("activity_date", DateType()), ("is_participated", IntegerType()),
)
AD_CAMPAIGNS = _schema(
    ("campaign_id", LongType()), ("platform", StringType()), ("campaign_type", StringType()),
    ("campaign_date", DateType()), ("spend", MONEY), ("impressions", LongType()),
    ("clicks", LongType()), ("conversions", LongType()), ("revenue", MONEY),
)
ATTRIBUTION_DATA = _schema(
    ("id", LongType()), ("user_id", LongType()), ("touchpoint", StringType()),
    ("platform", StringType()), ("event_time", DateType()), ("conversion_time", DateType()),
)
SALES_DATA = _schema(
    ("id", LongType()), ("product_id", LongType()), ("platform", StringType()),
    ("sale_date", DateType()), ("sales_volume", LongType()), ("sales_amount", MONEY),
)
AD_CONVERSIONS = _schema(
    ("conversion_id", LongType()), ("user_id", LongType()), ("platform", StringType()),
    ("conversion_time", DateType()), ("amount", MONEY),
)
EXPERIMENT_USERS = _schema(
    ("assignment_id", LongType()), ("experiment_id", IntegerType()), ("user_id", LongType()),
    ("arm", StringType()), ("assigned_time", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shop_users": SHOP_USERS,
    "products": PRODUCTS,
    "inventory_data": INVENTORY_DATA,
    "user_activities": USER_ACTIVITIES,
    "ad_campaigns": AD_CAMPAIGNS,
    "attribution_data": ATTRIBUTION_DATA,
    "sales_data": SALES_DATA,
    "ad_conversions": AD_CONVERSIONS,
    "experiment_users": EXPERIMENT_USERS,
}

# Columns that must be present for a row to be loaded, per feed.
REQUIRED: dict[str, tuple[str, ...]] = {
    "user_behavior": ("id", "user_id", "product_id", "create_time"),
    "shop_orders": ("order_id", "user_id", "amount", "order_status", "create_time", "update_time"),
    "order_lines": ("order_item_id", "order_id", "product_id"),
    "shop_users": ("user_id", "registration_date"),
    "products": ("product_id",),
    "inventory_data": ("product_id",),
    "user_activities": ("id", "user_id", "activity_id", "activity_date"),
    "ad_campaigns": ("campaign_id", "platform", "campaign_date", "spend"),
    "attribution_data": ("id", "user_id"),
    "sales_data": ("id", "product_id", "sale_date"),
}
