"""Jobs behind the three-level diagnostic dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import diagnosis as ops
from stridekit.operators.customers import purchase_history, rfmg_segments
from stridekit.plans import conform
from stridekit.sources.tables import Tables

BEFORE = (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
AFTER = (dt.date(2025, 12, 1), dt.date(2025, 12, 31))


def kpi_cockpit(spark: SparkSession, root: str) -> DataFrame:
    """The six headline KPIs of the store."""
    t = Tables(spark, root)
    return conform(ops.kpi_cockpit(t.user_behavior, t.shop_orders, t.ad_campaigns,
                                   t.inventory_data, t.sales_data), "kpi string, value double")


def gmv_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid GMV and orders with the change from the previous day."""
    return conform(ops.gmv_trend(Tables(spark, root).shop_orders),
                   "order_date date, paid_orders bigint, gmv decimal(22,2), "
                   "prev_gmv decimal(22,2), change double")


def kpi_anomalies(spark: SparkSession, root: str, periods: int = 7,
                  tolerance: float = 0.2) -> DataFrame:
    """Days whose GMV deviates from the preceding week's mean."""
    series = ops.gmv_trend(Tables(spark, root).shop_orders)
    return conform(ops.kpi_anomalies(series, periods, tolerance),
                   "order_date date, gmv decimal(22,2), baseline double, deviation double, "
                   "is_anomaly boolean")


def kpi_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units by platform, by category and in total."""
    t = Tables(spark, root)
    return conform(ops.kpi_breakdown(t.sales_data, t.products),
                   "dimension string, member string, revenue decimal(22,2), units bigint, "
                   "share double")


def category_channel_cross(spark: SparkSession, root: str) -> DataFrame:
    """Category by platform revenue and units with subtotals."""
    t = Tables(spark, root)
    return conform(ops.category_channel_cross(t.sales_data, t.products),
                   "category_id int, platform string, all_categories boolean, "
                   "all_platforms boolean, revenue decimal(22,2), units bigint")


def root_cause(spark: SparkSession, root: str, before=BEFORE, after=AFTER) -> DataFrame:
    """Revenue change between two periods split into volume and price effects."""
    t = Tables(spark, root)
    return conform(ops.root_cause(t.sales_data, t.products, before, after),
                   "category_id int, platform string, revenue_before decimal(22,2), "
                   "revenue_after decimal(22,2), change decimal(22,2), share_of_change double, "
                   "volume_effect double, price_effect double, change_rank int, advice string")


def kpi_breakdown_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Customer KPIs of the cockpit split by RFM-G segment."""
    t = Tables(spark, root)
    segments = rfmg_segments(purchase_history(t.shop_users, t.shop_orders, t.order_lines, t.products))
    return conform(ops.kpi_breakdown_by_segment(segments, t.user_behavior, t.shop_orders),
                   "segment string, kpi string, value double, share double")


def revenue_change_causes(spark: SparkSession, root: str, before=BEFORE, after=AFTER, k: int = 5) -> DataFrame:
    """The few combinations of platform, category, sales curve and product behind a revenue change."""
    t = Tables(spark, root)
    return conform(ops.revenue_change_causes(t.sales_data, t.products, before, after, k),
                   "cause_rank int, platform string, category_id string, curve_type string, product_id string, "
                   "revenue_before decimal(22,2), revenue_after decimal(22,2), expected_after double, score double")
