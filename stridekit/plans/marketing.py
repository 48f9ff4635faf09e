"""Advertising return jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import experiments, journeys
from stridekit.operators import marketing as ops
from stridekit.plans import conform
from stridekit.sources.tables import Tables

CREDIT = "channel string, credit double, credit_share double"


def overall_roi(spark: SparkSession, root: str) -> DataFrame:
    """Campaign count, spend, revenue and overall return."""
    return conform(ops.overall_roi(Tables(spark, root).ad_campaigns),
                   "campaigns bigint, spend decimal(22,2), revenue decimal(22,2), roi double")


def channel_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-platform advertising efficiency."""
    return conform(ops.channel_metrics(Tables(spark, root).ad_campaigns),
                   "platform string, campaigns bigint, spend decimal(22,2), impressions bigint, "
                   "clicks bigint, conversions bigint, revenue decimal(22,2), ctr double, "
                   "cvr double, cpc double, cpa double, roi double, arpu double")


def campaign_type_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency of each campaign type within its platform."""
    return conform(ops.campaign_type_metrics(Tables(spark, root).ad_campaigns),
                   "platform string, campaign_type string, campaigns bigint, spend decimal(22,2), "
                   "impressions bigint, clicks bigint, conversions bigint, revenue decimal(22,2), "
                   "ctr double, cvr double, cpc double, cpa double, roi double, arpu double, "
                   "spend_share double")


def channel_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Cost-per-click by return quadrant of each platform."""
    metrics = ops.channel_metrics(Tables(spark, root).ad_campaigns)
    return conform(ops.channel_quadrants(metrics),
                   "platform string, cpc double, roi double, median_cpc double, "
                   "median_roi double, quadrant string")


def quadratic_response(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic revenue response to spend per platform."""
    return conform(ops.quadratic_response(Tables(spark, root).ad_campaigns),
                   "platform string, campaigns bigint, distinct_spends bigint, a double, "
                   "b double, c double")


def marginal_roi(spark: SparkSession, root: str) -> DataFrame:
    """Marginal return, break-even and saturation spend per platform."""
    fit = ops.quadratic_response(Tables(spark, root).ad_campaigns)
    return conform(ops.marginal_roi(fit),
                   "platform string, mean_spend double, marginal_roi double, "
                   "break_even_spend double, saturation_spend double")


def log_response(spark: SparkSession, root: str) -> DataFrame:
    """Logarithmic revenue response per platform."""
    return conform(ops.log_response(Tables(spark, root).ad_campaigns),
                   "platform string, campaigns bigint, coef_a double, mean_spend double, "
                   "marginal_at_mean double")


def last_click_attribution(spark: SparkSession, root: str, lookback: int = 30) -> DataFrame:
    """Last-click channel credit."""
    return conform(ops.last_click_attribution(Tables(spark, root).attribution_data, lookback),
                   CREDIT)


def time_decay_attribution(spark: SparkSession, root: str, half_life: float = 7,
                           lookback: int = 30) -> DataFrame:
    """Time-decay channel credit."""
    touches = Tables(spark, root).attribution_data
    return conform(ops.time_decay_attribution(touches, half_life, lookback), CREDIT)


def attribution_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Last-click against time-decay channel shares."""
    touches = Tables(spark, root).attribution_data
    return conform(ops.attribution_comparison(ops.last_click_attribution(touches),
                                              ops.time_decay_attribution(touches)),
                   "channel string, last_click_credit double, last_click_share double, "
                   "time_decay_credit double, time_decay_share double, share_diff double")


def _allocation(campaigns: DataFrame) -> DataFrame:
    metrics = ops.channel_metrics(campaigns)
    return ops.reallocate_budget(metrics, ops.marginal_roi(ops.quadratic_response(campaigns)))


def reallocate_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget split across platforms by overall and marginal return."""
    return conform(_allocation(Tables(spark, root).ad_campaigns),
                   "platform string, roi double, marginal_roi double, weight double, "
                   "current_spend decimal(22,2), budget decimal(22,2)")


def projected_roi_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Overall return before and after reallocation."""
    campaigns = Tables(spark, root).ad_campaigns
    return conform(ops.projected_roi_uplift(_allocation(campaigns), ops.overall_roi(campaigns)),
                   "current_roi double, projected_revenue double, projected_roi double, "
                   "uplift double")


def cross_platform_paths(spark: SparkSession, root: str) -> DataFrame:
    """Touch and conversion statistics per (seen-on, buys-on) platform pair."""
    return conform(ops.cross_platform_paths(Tables(spark, root).attribution_data),
                   "touchpoint string, platform string, touches bigint, conversions bigint, "
                   "conversion_rate double, avg_lag_days double")


def conversion_lag(spark: SparkSession, root: str,
                   as_of: dt.date = ops.DEFAULT_AS_OF) -> DataFrame:
    """Days from each touch to its conversion."""
    return conform(ops.conversion_lag(Tables(spark, root).attribution_data, as_of),
                   "id bigint, user_id bigint, touchpoint string, platform string, "
                   "event_time date, conversion_time date, lag_days int")


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, campaigns and return per platform and month."""
    return conform(ops.monthly_spend(Tables(spark, root).ad_campaigns),
                   "platform string, month date, campaigns bigint, spend decimal(22,2), "
                   "revenue decimal(22,2), roi double, is_promo_month boolean")


def optimal_ad_budget(spark: SparkSession, root: str, total_budget: float | None = None) -> DataFrame:
    """The budget split with the greatest revenue forecast, given falling returns."""
    return conform(ops.optimal_ad_budget(Tables(spark, root).ad_campaigns, total_budget),
                   "platform string, campaigns bigint, current_spend decimal(22,2), budget double, "
                   "forecast_now double, forecast_new double, marginal_return double")


def removal_effect_attribution(spark: SparkSession, root: str, lookback: int = 30) -> DataFrame:
    """Conversions credited by how many would be lost without each channel."""
    steps = journeys.journey_steps(Tables(spark, root).attribution_data, lookback)
    return conform(journeys.removal_effects(steps),
                   "channel string, removal_effect double, credit double, credit_share double")


def revenue_attribution(spark: SparkSession, root: str, lookback: int = 30, half_life: float = 7) -> DataFrame:
    """Revenue of each channel under two attribution models, against its spend."""
    t = Tables(spark, root)
    return conform(journeys.revenue_attribution(t.ad_conversions, t.attribution_data, t.ad_campaigns, lookback, half_life),
                   "channel string, last_click_revenue decimal(22,2), time_decay_revenue double, "
                   "spend decimal(22,2), last_click_roi double, time_decay_roi double")


def experiment_report(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Whether each offer experiment raised paid orders over its control arm."""
    t = Tables(spark, root)
    return conform(experiments.experiment_report(t.experiment_users, t.shop_orders, days),
                   "experiment_id int, arm string, users bigint, conversions bigint, rate double, uplift double, "
                   "z double, p_value double, significant boolean, chi2 double, chi2_p_value double")
