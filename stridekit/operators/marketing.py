"""Advertising return: channel efficiency, response curves, attribution and
budget reallocation.

Curve fits are closed-form least squares over grouped moments -- two
aggregate passes, no Python. Attribution joins each conversion to the touches
of its lookback window through an equi-join on (user, touch day): a
conversion is expanded into its ``lookback + 1`` candidate days, so only
matching (conversion, touch) pairs are ever produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, is_promo_month, label_by_rules, month_start, ratio

DEFAULT_AS_OF = dt.date(2026, 1, 15)


def overall_roi(campaigns: DataFrame) -> DataFrame:
    """Campaign count, spend, revenue and revenue over spend."""
    return (campaigns.agg(F.count(F.lit(1)).alias("campaigns"), F.sum("spend").alias("spend"),
                          F.sum("revenue").alias("revenue"))
            .withColumn("roi", ratio("revenue", "spend")))


def channel_metrics(campaigns: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """CTR, CVR, CPC, CPA, ROI and ARPU per platform, or per other text columns, as ratios of sums."""
    sums = (campaigns.withColumns({c: clean_text(c) for c in by})
            .groupBy(*by).agg(
                F.count(F.lit(1)).alias("campaigns"), F.sum("spend").alias("spend"),
                F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")))
    return sums.select(
        "*", ratio("clicks", "impressions").alias("ctr"), ratio("conversions", "clicks").alias("cvr"),
        ratio("spend", "clicks").alias("cpc"), ratio("spend", "conversions").alias("cpa"),
        ratio("revenue", "spend").alias("roi"), ratio("revenue", "conversions").alias("arpu"))


def campaign_type_metrics(campaigns: DataFrame) -> DataFrame:
    """Efficiency of each campaign type within its platform, and its share of the platform's spend."""
    types = channel_metrics(campaigns, ("platform", "campaign_type"))
    # A platform has a handful of campaign types, so the window runs over a few rows.
    return types.withColumn("spend_share", ratio("spend", F.sum("spend").over(Window.partitionBy("platform"))))


def channel_quadrants(metrics: DataFrame) -> DataFrame:
    """CPC x ROI quadrant of each platform, split at the medians across platforms.

    One row per platform: the medians run over a handful of rows.
    """
    hi_cpc = F.col("cpc") > F.col("median_cpc")
    hi_roi = F.col("roi") > F.col("median_roi")
    quadrant = label_by_rules([
        (F.col("cpc").isNull() | F.col("roi").isNull(), "review"),
        (~hi_cpc & hi_roi, "efficient acquisition"),
        (hi_cpc & hi_roi, "high-value seeding"),
        (~hi_cpc & ~hi_roi, "low-cost traffic"),
    ], "review")
    return (metrics.select("platform", "cpc", "roi")
            .withColumn("median_cpc", metrics.agg(F.median("cpc")).scalar())
            .withColumn("median_roi", metrics.agg(F.median("roi")).scalar())
            .withColumn("quadrant", quadrant))


def _fit_rows(campaigns: DataFrame) -> DataFrame:
    return (campaigns.where(F.col("revenue").isNotNull())
            .select(clean_text("platform").alias("platform"),
                    F.col("spend").cast("double").alias("x"),
                    F.col("revenue").cast("double").alias("y")))


def quadratic_response(campaigns: DataFrame) -> DataFrame:
    """Least-squares revenue = a x^2 + b x + c on spend x, per platform.

    Spend is standardised per platform first (z = (x - mean) / sd), which keeps
    the normal equations well conditioned; with m3 = E[z^3], m4 = E[z^4],
    c1 = E[zy], c2 = E[z^2 y] - E[y] the fit in z is q = (c2 - m3 c1) /
    (m4 - 1 - m3^2), l = c1 - m3 q, k = E[y] - q, mapped back to x.
    """
    rows = _fit_rows(campaigns)
    stats = rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("campaigns"), F.count_distinct("x").alias("distinct_spends"),
        F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), F.avg("y").alias("ey"))
    # One row per platform: a handful of rows.
    z = (F.col("x") - F.col("mu")) / F.col("sd")
    mom = (rows.join(F.broadcast(stats.where(F.col("sd") > 0)), "platform")
           .groupBy("platform").agg(
               F.avg(z * z * z).alias("m3"), F.avg(z * z * z * z).alias("m4"),
               F.avg(z * F.col("y")).alias("c1"), F.avg(z * z * F.col("y")).alias("e2y")))
    # With fewer than three distinct spends the divisor is 0 and there is no fit.
    q = F.try_divide((F.col("e2y") - F.col("ey")) - F.col("m3") * F.col("c1"),
                     F.col("m4") - 1 - F.col("m3") * F.col("m3"))
    fit = stats.join(mom, "platform", "left").withColumn("q", q).withColumn(
        "l", F.col("c1") - F.col("m3") * F.col("q")).withColumn("k", F.col("ey") - F.col("q"))
    ok = F.col("distinct_spends") >= 3
    mu, sd = F.col("mu"), F.col("sd")
    a = F.try_divide(F.col("q"), sd * sd)
    b = F.try_divide(F.col("l"), sd) - 2 * a * mu
    c = a * mu * mu - F.try_divide(F.col("l"), sd) * mu + F.col("k")
    return fit.select("platform", "campaigns", "distinct_spends",
                      F.when(ok, a).alias("a"), F.when(ok, b).alias("b"),
                      F.when(ok, c).alias("c"), F.col("mu").alias("mean_spend"))


def marginal_roi(fit: DataFrame) -> DataFrame:
    """Marginal return at mean spend; break-even and saturation spend when a < 0."""
    a, b, x = F.col("a"), F.col("b"), F.col("mean_spend")
    concave = a < 0
    return fit.select("platform", "mean_spend",
                      (2 * a * x + b).alias("marginal_roi"),
                      F.when(concave, F.try_divide(1 - b, 2 * a)).alias("break_even_spend"),
                      F.when(concave, F.try_divide(-b, 2 * a)).alias("saturation_spend"))


def log_response(campaigns: DataFrame) -> DataFrame:
    """Through-origin fit revenue = A ln(spend + 1) and marginal return at mean spend."""
    rows = _fit_rows(campaigns).withColumn("l", F.log1p("x"))
    return (rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.try_divide(F.sum(F.col("y") * F.col("l")), F.sum(F.col("l") * F.col("l"))).alias("coef_a"),
        F.avg("x").alias("mean_spend"))
        .withColumn("marginal_at_mean", F.col("coef_a") / (F.col("mean_spend") + 1)))


def conversion_journeys(touches: DataFrame, lookback: int) -> DataFrame:
    """(conversion, touch) pairs within the lookback window.

    A conversion is a distinct (user, platform, conversion day); its journey
    depends only on (user, conversion day), so journeys are built once per
    (user, day) and weighted by the number of platforms converted on. The window
    touches at most two blocks of its own length, so the join is on (user, block).
    """
    def block(day: str) -> Column:
        return F.floor(F.unix_date(day) / F.lit(lookback + 1))

    conversions = (touches.where(F.col("conversion_time").isNotNull())
                   .select("user_id", "platform", "conversion_time").distinct()
                   .groupBy("user_id", "conversion_time").agg(F.count(F.lit(1)).alias("mult")))
    near = conversions.withColumn(
        "_block", F.explode(F.array(block("conversion_time"), block("conversion_time") - 1)))
    cands = (touches.where(F.col("touchpoint").isNotNull() & F.col("event_time").isNotNull())
             .select("user_id", "event_time", "id", clean_text("touchpoint").alias("channel"),
                     block("event_time").alias("_block")))
    return (near.join(cands, ["user_id", "_block"])
            .withColumn("days_before", F.date_diff("conversion_time", "event_time"))
            .where(F.col("days_before").between(0, lookback)).drop("_block"))


def _credit_table(per_channel: DataFrame) -> DataFrame:
    total = per_channel.agg(F.sum("credit")).scalar()
    return per_channel.select("channel", "credit", ratio("credit", total).alias("credit_share"))


def last_click_attribution(touches: DataFrame, lookback: int = 30) -> DataFrame:
    """Full credit to the latest touch (ties: greatest id) of each conversion."""
    pairs = conversion_journeys(touches, lookback)
    last = pairs.groupBy("user_id", "conversion_time", "mult").agg(
        F.max_by("channel", F.struct("event_time", "id")).alias("channel"))
    per = last.groupBy("channel").agg(F.sum("mult").cast("double").alias("credit"))
    return _credit_table(per)


def time_decay_attribution(touches: DataFrame, half_life: float = 7,
                           lookback: int = 30) -> DataFrame:
    """Credit by weight 0.5^(days before / half_life), normalised per conversion."""
    pairs = conversion_journeys(touches, lookback).withColumn(
        "w", F.pow(F.lit(0.5), F.col("days_before") / F.lit(float(half_life))))
    conv = ["user_id", "conversion_time", "mult"]
    # Per conversion and channel first: the window below sees at most one row
    # per channel of a conversion.
    per_conv = pairs.groupBy(*conv, "channel").agg(F.sum("w").alias("w"))
    total = F.sum("w").over(Window.partitionBy("user_id", "conversion_time"))
    credited = per_conv.withColumn("credit", F.col("w") / total * F.col("mult"))
    per = credited.groupBy("channel").agg(F.sum("credit").alias("credit"))
    return _credit_table(per)


def attribution_comparison(last_click: DataFrame, time_decay: DataFrame) -> DataFrame:
    """Both models' channel credit and share side by side, with the share gap."""
    lc = last_click.select("channel", F.col("credit").alias("last_click_credit"),
                           F.col("credit_share").alias("last_click_share"))
    td = time_decay.select("channel", F.col("credit").alias("time_decay_credit"),
                           F.col("credit_share").alias("time_decay_share"))
    cols = ["last_click_credit", "last_click_share", "time_decay_credit", "time_decay_share"]
    both = lc.join(td, "channel", "full").fillna(0.0, cols)
    return both.withColumn("share_diff", F.col("time_decay_share") - F.col("last_click_share"))


def reallocate_budget(metrics: DataFrame, marginal: DataFrame,
                      total_budget=None, roi_weight: float = 0.6) -> DataFrame:
    """Budget split weighting normalised ROI 60% and normalised marginal ROI 40%.

    Marginal returns are floored at 0; when all are 0 the ROI weights alone are
    used; without any revenue weights and budgets are null. Budgets are rounded to cents and the rounding remainder goes to the
    largest weight (ties: smallest platform), so they add up to the total.
    """
    base = metrics.select("platform", "roi", F.col("spend").alias("current_spend")).join(
        marginal.select("platform", "marginal_roi"), "platform", "left")
    r = F.coalesce(F.col("roi"), F.lit(0.0))
    m = F.greatest(F.coalesce(F.col("marginal_roi"), F.lit(0.0)), F.lit(0.0))
    base = base.withColumn("_r", r).withColumn("_m", m)
    # One row per platform: every window below runs over a handful of rows.
    all_rows = Window.partitionBy()
    total = (F.lit(total_budget).cast("decimal(22,2)") if total_budget is not None
             else F.sum("current_spend").over(all_rows))
    sum_r, sum_m = F.sum("_r").over(all_rows), F.sum("_m").over(all_rows)
    roi_norm = F.try_divide(F.col("_r"), sum_r)
    weight = F.when(sum_m > 0, roi_weight * roi_norm + (1 - roi_weight) * F.try_divide(F.col("_m"), sum_m)) \
        .otherwise(roi_norm)
    w = base.withColumn("_total", total).withColumn("weight", weight).withColumn(
        "_b", F.round(F.col("_total").cast("double") * F.col("weight"), 2).cast("decimal(22,2)"))
    order = Window.orderBy(F.col("weight").desc(), F.col("platform").asc())
    rest = F.col("_total") - F.sum("_b").over(all_rows)
    budget = F.when(F.row_number().over(order) == 1, F.col("_b") + rest).otherwise(F.col("_b"))
    return w.select("platform", "roi", "marginal_roi", "weight", "current_spend",
                    budget.cast("decimal(22,2)").alias("budget"))


def optimal_ad_budget(campaigns: DataFrame, total_budget: float | None = None) -> DataFrame:
    """The split of a budget after which no shift between platforms raises forecast revenue.

    A platform that spends b on n campaigns is forecast to earn n A ln(b / n + 1), with A of
    its logarithmic response. At the optimum all platforms with a budget have one marginal
    return m, and b = n (A / m - 1). Taking in platforms from the highest A down, the m that
    uses up the budget rises as long as a platform's own A is above it, so the greatest is the
    answer. ``total_budget`` is by default what was spent.
    """
    spent = campaigns.groupBy(clean_text("platform").alias("platform")).agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("spend").alias("current_spend"))
    base = spent.join(log_response(campaigns).select("platform", F.col("coef_a").alias("a")), "platform", "left")
    # One row per platform: every window below runs over a handful of rows.
    everything, best_first = Window.partitionBy(), Window.orderBy(F.col("a").desc_nulls_last(), "platform")
    total = F.lit(float(total_budget)) if total_budget is not None else F.sum("current_spend").over(everything).cast("double")
    n, a = F.col("campaigns").cast("double"), F.col("a")
    earns = a > 0
    used_up = F.when(earns, F.sum(F.when(earns, n * a)).over(best_first)
                     / (F.col("total") + F.sum(F.when(earns, n)).over(best_first)))
    budget = F.when(F.col("m").isNotNull(), F.when(earns, F.greatest(n * (a / F.col("m") - 1), F.lit(0.0))).otherwise(0.0))

    def forecast(spend: Column) -> Column:
        return n * a * F.log1p(spend / n)

    return (base.withColumn("total", total).withColumn("m", used_up).withColumn("m", F.max("m").over(everything))
            .withColumn("budget", budget)
            .select("platform", "campaigns", "current_spend", "budget",
                    forecast(F.col("current_spend").cast("double")).alias("forecast_now"),
                    forecast(F.col("budget")).alias("forecast_new"), (a / (F.col("budget") / n + 1)).alias("marginal_return")))


def projected_roi_uplift(allocation: DataFrame, overall: DataFrame) -> DataFrame:
    """Overall return before and after reallocation, each platform keeping its ROI."""
    proj = allocation.agg(
        F.sum(F.col("budget").cast("double") * F.coalesce(F.col("roi"), F.lit(0.0)))
        .alias("projected_revenue"), F.sum("budget").alias("_total"))
    out = (proj.withColumn("current_roi", overall.select("roi").scalar())
           .withColumn("projected_roi", ratio("projected_revenue", "_total")))
    return out.select("current_roi", "projected_revenue", "projected_roi",
                      F.when(F.col("current_roi") != 0,
                             F.col("projected_roi") / F.col("current_roi") - 1).alias("uplift"))


def cross_platform_paths(touches: DataFrame) -> DataFrame:
    """Touches, conversion rate and mean lag per (seen-on, buys-on) platform pair."""
    rows = (touches.where(F.col("touchpoint").isNotNull() & F.col("platform").isNotNull())
            .select(clean_text("touchpoint").alias("touchpoint"),
                    clean_text("platform").alias("platform"), "conversion_time", "event_time"))
    return rows.groupBy("touchpoint", "platform").agg(
        F.count(F.lit(1)).alias("touches"), F.count("conversion_time").alias("conversions"),
        F.avg(F.datediff("conversion_time", "event_time")).alias("avg_lag_days")
    ).withColumn("conversion_rate", ratio("conversions", "touches"))


def conversion_lag(touches: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days from touch to conversion; conversions on or after as_of not yet happened."""
    conv = F.when(F.col("conversion_time") < F.lit(as_of), F.col("conversion_time"))
    return touches.select("id", "user_id", "touchpoint", "platform", "event_time",
                          conv.alias("conversion_time")).withColumn(
        "lag_days", F.datediff("conversion_time", "event_time"))


def monthly_spend(campaigns: DataFrame) -> DataFrame:
    """Spend, campaigns and return per platform and month, flagging promotion months."""
    per = (campaigns.groupBy(clean_text("platform").alias("platform"),
                             month_start("campaign_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("campaigns"), F.sum("spend").alias("spend"),
                F.sum("revenue").alias("revenue")))
    return per.withColumn("roi", ratio("revenue", "spend")).withColumn(
        "is_promo_month", is_promo_month("month"))
