"""Customer reactivation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import customers as ops
from stridekit.plans import conform
from stridekit.sources.tables import Tables

AS_OF = ops.DEFAULT_AS_OF
SCORES = "user_id bigint, r_score int, f_score int, m_score int, g_score int, segment string"


def _wide(t: Tables, as_of: dt.date) -> DataFrame:
    return ops.user_wide_table(t.shop_users, t.shop_orders, t.order_lines, t.products,
                               t.user_activities, as_of)


def _history(t: Tables, as_of: dt.date) -> DataFrame:
    return ops.purchase_history(t.shop_users, t.shop_orders, t.order_lines, t.products, as_of)


def user_wide_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer joining five tables."""
    return conform(_wide(Tables(spark, root), as_of),
                   "user_id bigint, registration_date date, recency_days int, frequency bigint, "
                   "monetary decimal(22,2), socks_spend decimal(22,2), apparel_spend decimal(22,2), "
                   "categories bigint, promotions_invited bigint, promotions_joined bigint")


def category_growth_score(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Category expansion score G per customer."""
    return conform(ops.category_growth_score(_history(Tables(spark, root), as_of)),
                   "user_id bigint, categories bigint, apparel_share double, g_score double")


def rfmg_segments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Quintile RFM-G scores and four action segments."""
    return conform(ops.rfmg_segments(_history(Tables(spark, root), as_of)), SCORES)


def rfmg_ntile_segments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """RFM-G segments from equal-count fifths."""
    return conform(ops.rfmg_ntile_segments(_history(Tables(spark, root), as_of)), SCORES)


def segment_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Size, spend share, behaviour and participation per RFM-G segment."""
    wide = _wide(Tables(spark, root), as_of)
    return conform(ops.segment_profile(ops.rfmg_segments(wide), wide),
                   "segment string, users bigint, user_share double, gmv decimal(22,2), "
                   "gmv_share double, avg_recency_days double, avg_frequency double, "
                   "avg_monetary double, avg_g double, participation_rate double")


def assign_strategy(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each segmented customer with the action of their segment."""
    segs = ops.rfmg_segments(_history(Tables(spark, root), as_of))
    return conform(ops.assign_strategy(segs), "user_id bigint, segment string, action string")


def tenured_gmv_share(spark: SparkSession, root: str, min_days: int = 180) -> DataFrame:
    """Monthly share of paid GMV from long-standing customers."""
    t = Tables(spark, root)
    return conform(ops.tenured_gmv_share(t.shop_orders, t.shop_users, min_days),
                   "month date, gmv decimal(22,2), tenured_gmv decimal(22,2), tenured_share double")


def participation_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Promotion participation rate by paid-order tier."""
    t = Tables(spark, root)
    return conform(ops.participation_by_tier(t.shop_users, t.shop_orders, t.user_activities),
                   "tier string, users bigint, invitations bigint, participation_rate double")


def category_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Socks-only, early and late category expanders."""
    t = Tables(spark, root)
    return conform(ops.category_expansion(t.shop_orders, t.order_lines, t.products),
                   "user_id bigint, paid_orders bigint, first_apparel_pos double, "
                   "expansion_type string")


def status_mix_by_age(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      cut: float = 0.88) -> DataFrame:
    """Order status mix of recent versus older orders."""
    t = Tables(spark, root)
    return conform(ops.status_mix_by_age(t.shop_orders, t.shop_users, as_of, cut),
                   "bucket string, order_status string, orders bigint, share double")


def promotion_chi_square(spark: SparkSession, root: str, activity_id: int = 8) -> DataFrame:
    """Chi-square test of promotion participation between two arms."""
    arms = ops.promotion_arms(Tables(spark, root).user_activities, activity_id)
    return conform(ops.ab_chi_square(arms),
                   "n_a bigint, success_a bigint, n_b bigint, success_b bigint, chi2 double, "
                   "dof int, p_value double")


def promotion_ztest(spark: SparkSession, root: str, activity_id: int = 8) -> DataFrame:
    """Two-sample proportion z-test of promotion participation."""
    arms = ops.promotion_arms(Tables(spark, root).user_activities, activity_id)
    return conform(ops.ab_proportion_ztest(arms),
                   "n_a bigint, n_b bigint, rate_a double, rate_b double, z double, "
                   "p_value double, significant boolean")


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders, paying customers and promotion rows."""
    t = Tables(spark, root)
    return conform(ops.customer_summary(t.shop_users, t.shop_orders, t.user_activities),
                   "users bigint, orders bigint, paying_users bigint, promotion_rows bigint")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paying share of each registration-month cohort."""
    t = Tables(spark, root)
    return conform(ops.cohort_retention(t.shop_users, t.shop_orders),
                   "cohort_month date, months_since int, cohort_users bigint, "
                   "active_users bigint, retention double")


def promotion_uplift_by_segment(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                                window_days: int = 30) -> DataFrame:
    """Participation and post-promotion spend of joiners against others, per
    RFM-G segment and promotion."""
    t = Tables(spark, root)
    segments = ops.rfmg_segments(_history(t, as_of))
    return conform(ops.promotion_uplift_by_segment(segments, t.shop_orders, t.user_activities,
                                                   window_days),
                   "segment string, activity_id int, invited bigint, joined bigint, "
                   "participation_rate double, avg_spend_joined double, "
                   "avg_spend_not_joined double, spend_uplift double")


def segment_migration(spark: SparkSession, root: str, dates: tuple[dt.date, ...] = (
        dt.date(2025, 1, 15), dt.date(2025, 7, 15), dt.date(2026, 1, 15))) -> DataFrame:
    """Customers by their RFM-G segments on neighbouring dates."""
    t = Tables(spark, root)
    return conform(ops.segment_migration({d: ops.rfmg_segments(_history(t, d)) for d in dates}),
                   "from_date date, to_date date, from_segment string, to_segment string, "
                   "customers bigint, share double")


def repurchase_timing(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How soon customers order again after a first and after later orders."""
    return conform(ops.repurchase_timing(Tables(spark, root).shop_orders, as_of),
                   "first_order boolean, days int, at_risk bigint, reordered bigint, share_reordered double")


def gmv_growth_sources(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GMV change by new, returning, growing, shrinking and lost customers."""
    return conform(ops.gmv_growth_sources(Tables(spark, root).shop_orders),
                   "month date, movement string, customers bigint, gmv_change decimal(22,2)")
