"""Store-operations jobs over the behaviour and order feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import operations as ops
from stridekit.operators import visitors
from stridekit.plans import conform
from stridekit.session import run_folder
from stridekit.sources.tables import Tables


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views, unique visitors and page views per visitor."""
    return conform(ops.daily_traffic(Tables(spark, root).user_behavior),
                   "event_date date, pv bigint, uv bigint, pv_per_uv double")


def approx_daily_uv(spark: SparkSession, root: str) -> DataFrame:
    """Daily page views with a sketch-based unique-visitor estimate."""
    return conform(ops.approx_daily_uv(Tables(spark, root).user_behavior),
                   "event_date date, pv bigint, uv_approx double")


def daily_pay_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's active users who paid that day."""
    return conform(ops.daily_pay_rate(Tables(spark, root).user_behavior),
                   "event_date date, active_users bigint, paying_users bigint, pay_rate double")


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of behaviour by hour of day."""
    return conform(ops.hourly_activity(Tables(spark, root).user_behavior),
                   "hour int, events bigint, share double")


def calendar_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily traffic by calendar day type, relative to ordinary weekdays."""
    return conform(ops.calendar_uplift(Tables(spark, root).user_behavior),
                   "day_type string, days bigint, avg_pv double, uplift double")


def user_action_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per-user counts of the four actions."""
    return conform(ops.user_action_matrix(Tables(spark, root).user_behavior),
                   "user_id bigint, views bigint, carts bigint, orders bigint, pays bigint")


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Four-step funnel over user-days, each step counted on its own."""
    return conform(ops.conversion_funnel(Tables(spark, root).user_behavior),
                   "step_no int, step string, units bigint, step_rate double, overall_rate double")


def chained_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Conditional funnel over user-days, unordered and in time order."""
    return conform(ops.chained_funnel(Tables(spark, root).user_behavior),
                   "step_no int, step string, reached_unordered bigint, reached_ordered bigint, "
                   "rate_unordered double, rate_ordered double")


def orders_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Orders derived from place-order moments, paid when the user paid that day."""
    return conform(ops.orders_from_events(Tables(spark, root).user_behavior),
                   "user_id bigint, order_time timestamp_ntz, order_date date, is_paid int")


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per browsing session."""
    return conform(ops.session_metrics(Tables(spark, root).user_behavior),
                   "session_id string, user_id bigint, platform string, start_time timestamp_ntz, "
                   "end_time timestamp_ntz, events bigint, duration_seconds bigint, views bigint, "
                   "has_pay int")


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense time-ordered sequence numbers for distinct behaviour events."""
    return conform(ops.assign_surrogate_ids(Tables(spark, root).user_behavior),
                   "id bigint, seq bigint")


def repurchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of paying customers with at least two paid orders (whole history)."""
    return conform(ops.repurchase_rate(Tables(spark, root).shop_orders),
                   "buyers bigint, repeat_buyers bigint, repurchase_rate double")


def repeat_buyer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of customers with two or more paid orders."""
    return conform(ops.repeat_buyer_profile(Tables(spark, root).shop_orders),
                   "user_id bigint, paid_orders bigint, total_amount decimal(22,2), "
                   "avg_amount double, first_order_date date, last_order_date date")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM values and quintile scores of each paying customer."""
    return conform(ops.rfm_scores(Tables(spark, root).shop_orders),
                   "user_id bigint, recency_days int, frequency bigint, monetary decimal(22,2), "
                   "r_score int, f_score int, m_score int")


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """High, mid-high, mid and low value tiers from the RFM score sum."""
    scores = ops.rfm_scores(Tables(spark, root).shop_orders)
    return conform(ops.rfm_segments(scores), "user_id bigint, rfm_total int, segment string")


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid amounts per month."""
    return conform(ops.approx_order_amount_quantiles(Tables(spark, root).shop_orders),
                   "month date, paid_orders bigint, p25 decimal(12,2), p50 decimal(12,2), "
                   "p75 decimal(12,2), p90 decimal(12,2)")


def operations_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counted events, orders and active users."""
    t = Tables(spark, root)
    return conform(ops.operations_summary(t.user_behavior, t.shop_orders),
                   "events bigint, orders bigint, active_users bigint")


def visitor_retention_summaries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Monthly visitors, kept and lost, from daily summaries stored under ``folder``: further
    days are added to it with ``visitors.daily_summaries`` and mode append."""
    path = f"{folder or run_folder(spark, 'visitor_retention_summaries')}/daily_visitors"
    # In the order of days, so that a range of them reads only its own files.
    (visitors.daily_summaries(Tables(spark, root).user_behavior).repartitionByRange("event_date")
     .sortWithinPartitions("event_date").write.mode("append").parquet(path))
    stored = spark.read.schema("event_date date, platform string, visitors binary").parquet(path)
    return conform(visitors.retention(stored), "month date, platform string, visitors double, retained double, lost double")
