"""Customer reactivation: the user wide table, RFM-G segments, promotion tests
and per-segment strategies.

Facts (orders, order lines, invitations) are aggregated to one row per
customer before they are joined, so joining five tables never multiplies an
order by its lines or its invitations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import (
    PAID_STATUSES,
    SOCKS_CATEGORY,
    erfc,
    label_by_rules,
    month_start,
    ratio,
)
from stridekit.functions.ranking import ntile_scores, ordered_prefix, quintile_scores
from stridekit.operators.cleaning import current_orders, paid_orders
from stridekit.operators.sqlpack import gaps_to_next

DEFAULT_AS_OF = dt.date(2026, 1, 15)
DEFAULT_PLAYBOOK = {
    "high value": "category expansion coupon",
    "growing": "tiered discount",
    "high-potential dormant": "win-back",
    "churn risk": "win-back",
}

SEGMENTS = tuple(DEFAULT_PLAYBOOK)
# What a customer's spend can have done from one month to the next.
MOVEMENTS = ("new", "returned", "more", "less", "lost")


def _paid_before(orders: DataFrame, as_of: dt.date) -> DataFrame:
    return paid_orders(orders).where(F.col("create_time") < F.lit(as_of).cast("timestamp_ntz"))


def invitations(activities: DataFrame) -> DataFrame:
    """Each (user, promotion) once, participating if any of its rows says so."""
    return activities.groupBy("user_id", "activity_id").agg(
        F.max(F.coalesce(F.col("is_participated"), F.lit(0)) == 1).cast("int").alias("joined"))


def purchase_history(users: DataFrame, orders: DataFrame, lines: DataFrame,
                     products: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: R, F, M, socks and apparel spend and categories bought,
    which is all that the segments need."""
    paid = _paid_before(orders, as_of).select("order_id", "user_id", "create_time", "amount")
    rfm = paid.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max(F.to_date("create_time"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary"))
    spend = F.col("price") * F.coalesce(F.col("quantity"), F.lit(1))
    cat = F.col("category_id")
    mix = (lines.select("order_id", "product_id", "price", "quantity")
           .join(paid.select("order_id", "user_id"), "order_id")
           .join(products.select("product_id", "category_id"), "product_id", "left")
           .groupBy("user_id").agg(
               F.sum(F.when(cat == SOCKS_CATEGORY, spend)).alias("socks_spend"),
               F.sum(F.when(cat > SOCKS_CATEGORY, spend)).alias("apparel_spend"),
               F.count_distinct(cat).alias("categories")))
    zero_money = F.lit(0).cast("decimal(22,2)")
    return (users.select("user_id", "registration_date")
            .join(rfm, "user_id", "left").join(mix, "user_id", "left")
            .select("user_id", "registration_date", "recency_days",
                    F.coalesce("frequency", F.lit(0)).alias("frequency"),
                    F.coalesce("monetary", zero_money).alias("monetary"),
                    F.coalesce("socks_spend", zero_money).alias("socks_spend"),
                    F.coalesce("apparel_spend", zero_money).alias("apparel_spend"),
                    F.coalesce("categories", F.lit(0)).alias("categories")))


def user_wide_table(users: DataFrame, orders: DataFrame, lines: DataFrame,
                    products: DataFrame, activities: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's purchase history with the promotions they were invited to and joined."""
    promo = invitations(activities).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("promotions_invited"),
        F.sum("joined").cast("long").alias("promotions_joined"))
    return (purchase_history(users, orders, lines, products, as_of).join(promo, "user_id", "left")
            .fillna(0, ["promotions_invited", "promotions_joined"]))


def category_growth_score(wide: DataFrame) -> DataFrame:
    """G = categories bought x (1 + apparel share of spend)."""
    total = F.col("socks_spend") + F.col("apparel_spend")
    share = F.when(total != 0, F.col("apparel_spend").cast("double") / total.cast("double")) \
        .otherwise(F.lit(0.0))
    return wide.select("user_id", "categories", share.alias("apparel_share")).withColumn(
        "g_score", F.col("categories") * (F.lit(1.0) + F.col("apparel_share")))


def _segment(r, f, m, g):
    return label_by_rules([
        ((r >= 4) & (f >= 4) & (m >= 4), "high value"),
        ((r <= 2) & ((m >= 4) | (g >= 4)), "high-potential dormant"),
        (r <= 2, "churn risk"),
    ], "growing")


def rfmg_population(wide: DataFrame) -> DataFrame:
    """Paying customers with their R, F, M values and G score value."""
    g = category_growth_score(wide).select("user_id", F.col("g_score").alias("g_value"))
    return (wide.where(F.col("frequency") >= 1).join(g, "user_id")
            .select("user_id", "recency_days", "frequency", "monetary", "g_value"))


def rfmg_segments(wide: DataFrame) -> DataFrame:
    """Quintile-scored R, F, M and G and the four action segments."""
    pop = rfmg_population(wide)
    s = quintile_scores(pop, {"r_score": ("recency_days", True), "f_score": ("frequency", False),
                              "m_score": ("monetary", False), "g_score": ("g_value", False)})
    return s.withColumn("segment", _segment(F.col("r_score"), F.col("f_score"),
                                            F.col("m_score"), F.col("g_score")))


def rfmg_ntile_segments(wide: DataFrame) -> DataFrame:
    """The same segments with equal-count fifths (NTILE): ties may split."""
    s = ntile_scores(rfmg_population(wide), "user_id", {
        "r_score": ("recency_days", True), "f_score": ("frequency", False),
        "m_score": ("monetary", False), "g_score": ("g_value", False)})
    return s.withColumn("segment", _segment(F.col("r_score"), F.col("f_score"),
                                            F.col("m_score"), F.col("g_score")))


def segment_profile(segments: DataFrame, wide: DataFrame) -> DataFrame:
    """Size, spend share, mean behaviour and participation per segment."""
    g = category_growth_score(wide).select("user_id", "g_score")
    joined = (segments.select("user_id", "segment")
              .join(wide, "user_id").join(g, "user_id"))
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.sum("monetary").alias("gmv"),
        F.avg("recency_days").alias("avg_recency_days"), F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg("g_score").alias("avg_g"),
        ratio(F.sum("promotions_joined"), F.sum("promotions_invited")).alias("participation_rate"))
    all_users = per.agg(F.sum("users")).scalar()
    all_gmv = per.agg(F.sum("gmv")).scalar()
    return per.select(
        "segment", "users", ratio("users", all_users).alias("user_share"), "gmv",
        ratio("gmv", all_gmv).alias("gmv_share"), "avg_recency_days", "avg_frequency",
        "avg_monetary", "avg_g", "participation_rate")


def assign_strategy(segments: DataFrame, playbook: dict[str, str] | None = None) -> DataFrame:
    """Each segmented customer with the action its segment calls for."""
    book = playbook if playbook is not None else DEFAULT_PLAYBOOK
    rules = segments.sparkSession.createDataFrame(
        list(book.items()), "segment string, action string")
    # The playbook has one row per segment name, a fixed handful.
    return segments.select("user_id", "segment").join(F.broadcast(rules), "segment", "left")


def tenured_gmv_share(orders: DataFrame, users: DataFrame, min_days: int = 180) -> DataFrame:
    """Monthly share of paid GMV from customers registered at least min_days."""
    paid = paid_orders(orders).select("user_id", "create_time", "amount")
    joined = paid.join(users.select("user_id", "registration_date"), "user_id", "left")
    tenured = F.datediff(F.to_date("create_time"), F.col("registration_date")) >= min_days
    per = joined.groupBy(month_start("create_time").alias("month")).agg(
        F.sum("amount").alias("gmv"),
        F.coalesce(F.sum(F.when(tenured, F.col("amount"))), F.lit(0)).alias("tenured_gmv"))
    return per.withColumn("tenured_share", ratio("tenured_gmv", "gmv"))


def participation_by_tier(users: DataFrame, orders: DataFrame, activities: DataFrame,
                          cuts: tuple[int, int, int] = (1, 4, 8)) -> DataFrame:
    """Promotion participation by paid-order tier ('0', '1-3', '4-7', '8+')."""
    lo, mid, hi = cuts
    counts = paid_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    c = F.coalesce(F.col("c"), F.lit(0))
    tier = label_by_rules([(c >= hi, f"{hi}+"), (c >= mid, f"{mid}-{hi - 1}"),
                           (c >= lo, f"{lo}-{mid - 1}")], "0")
    inv = invitations(activities).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("inv"), F.sum("joined").alias("joined"))
    per_user = (users.select("user_id").join(counts, "user_id", "left")
                .join(inv, "user_id", "left").withColumn("tier", tier))
    return per_user.groupBy("tier").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("inv"), F.lit(0)).alias("invitations"),
        ratio(F.sum("joined"), F.sum("inv")).alias("participation_rate"))


def category_expansion(orders: DataFrame, lines: DataFrame, products: DataFrame,
                       early_cut: float = 0.8) -> DataFrame:
    """Socks-only, early or late expander by the relative position (0..1) in the
    customer's paid-order history of the first order with apparel."""
    paid = paid_orders(orders).select("order_id", "user_id", "create_time")
    seq = ordered_prefix(paid, ["create_time", "order_id"], out="_i", total="_n",
                         group_cols=["user_id"])
    pos = F.col("_i") / F.greatest(F.col("_n") - 1, F.lit(1))
    flags = (lines.select("order_id", "product_id")
             .join(products.select("product_id", "category_id"), "product_id")
             .groupBy("order_id").agg(
                 F.max(F.col("category_id").isNotNull()).alias("_has_cat"),
                 F.max(F.col("category_id") > SOCKS_CATEGORY).alias("_apparel")))
    per_user = (seq.join(flags, "order_id", "left").groupBy("user_id").agg(
        F.max("_n").alias("paid_orders"),
        F.max(F.coalesce("_has_cat", F.lit(False))).alias("_any"),
        F.min(F.when(F.col("_apparel"), pos)).alias("first_apparel_pos"))
        .where(F.col("_any")))
    kind = label_by_rules([(F.col("first_apparel_pos").isNull(), "socks_only"),
                           (F.col("first_apparel_pos") < early_cut, "early_expander")],
                          "late_expander")
    return per_user.withColumn("expansion_type", kind)


def status_mix_by_age(orders: DataFrame, users: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      cut: float = 0.88) -> DataFrame:
    """Status mix of recent versus older orders, split at ``cut`` of tenure."""
    cur = current_orders(orders).where(F.col("create_time") < F.lit(as_of).cast("timestamp_ntz"))
    joined = cur.join(users.select("user_id", "registration_date"), "user_id")
    tenure = F.datediff(F.lit(as_of), F.col("registration_date"))
    age = F.datediff(F.to_date("create_time"), F.col("registration_date"))
    bucket = F.when(age >= F.lit(cut) * tenure, F.lit("recent")).otherwise(F.lit("older"))
    per = joined.groupBy(bucket.alias("bucket"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    totals = per.groupBy("bucket").agg(F.sum("orders").alias("_t"))
    return per.join(F.broadcast(totals), "bucket").withColumn("share", ratio("orders", "_t"))


def outcome_arms(rows: DataFrame, in_a: Column, in_b: Column, success: Column) -> DataFrame:
    """2x2 counts of a caller's own experiment: rows per arm and successes among them,
    0 for an arm without rows. Rows in neither arm don't count."""
    return rows.agg(
        F.count_if(in_a).alias("n_a"), F.count_if(in_a & success).alias("success_a"),
        F.count_if(in_b).alias("n_b"), F.count_if(in_b & success).alias("success_b"))


def promotion_arms(activities: DataFrame, activity_id: int = 8) -> DataFrame:
    """2x2 counts of one promotion by stand-in arm (even user ids 'A', odd 'B')."""
    inv = invitations(activities.where(F.col("activity_id") == activity_id))
    arm_a = (F.col("user_id") % 2) == 0
    return outcome_arms(inv, arm_a, ~arm_a, F.col("joined") == 1)


def ab_chi_square(arms: DataFrame) -> DataFrame:
    """Pearson chi-square of a 2x2 table without continuity correction."""
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    s_a, s_b = F.col("success_a").cast("double"), F.col("success_b").cast("double")
    n = n_a + n_b
    s = s_a + s_b
    cells = [(s_a, n_a * s / n), (n_a - s_a, n_a * (n - s) / n),
             (s_b, n_b * s / n), (n_b - s_b, n_b * (n - s) / n)]
    any_zero = None
    chi = None
    for obs, exp in cells:
        z = (exp == 0) | exp.isNull()
        any_zero = z if any_zero is None else (any_zero | z)
        term = (obs - exp) * (obs - exp) / exp
        chi = term if chi is None else chi + term
    chi2 = F.when((n > 0) & ~any_zero, chi)
    return arms.select("n_a", "success_a", "n_b", "success_b", chi2.alias("chi2"),
                       F.lit(1).alias("dof")).withColumn(
        "p_value", erfc(F.sqrt(F.col("chi2") / 2)))


def ab_proportion_ztest(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided two-sample proportion z-test with pooled variance."""
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    rate_a = F.when(n_a > 0, F.col("success_a") / n_a)
    rate_b = F.when(n_b > 0, F.col("success_b") / n_b)
    p = (F.col("success_a") + F.col("success_b")) / (n_a + n_b)
    den = F.sqrt(p * (1 - p) * (1 / n_a + 1 / n_b))
    out = arms.select("n_a", "n_b", rate_a.alias("rate_a"), rate_b.alias("rate_b"),
                      F.when((n_a > 0) & (n_b > 0) & (den > 0),
                             (rate_b - rate_a) / den).alias("z"))
    return (out.withColumn("p_value", erfc(F.abs(F.col("z")) / F.sqrt(F.lit(2.0))))
            .withColumn("significant", F.col("p_value") < alpha))


def customer_summary(users: DataFrame, orders: DataFrame, activities: DataFrame) -> DataFrame:
    """One row: customers, orders, paying customers and promotion rows."""
    cur = current_orders(orders)
    paying = F.count_distinct(F.when(F.col("order_status").isin(*PAID_STATUSES), F.col("user_id")))
    return (users.agg(F.count(F.lit(1)).alias("users"))
            .withColumn("orders", cur.agg(F.count(F.lit(1))).scalar())
            .withColumn("paying_users", cur.agg(paying).scalar())
            .withColumn("promotion_rows", activities.agg(F.count(F.lit(1))).scalar()))


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each registration-month cohort with a paid order in each month
    after registration (month 0 is the registration month)."""
    cohort = users.select("user_id", month_start("registration_date").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (paid_orders(orders).select("user_id", month_start("create_time").alias("_m"))
              .distinct().join(cohort, "user_id")
              .withColumn("months_since",
                          F.months_between("_m", "cohort_month").cast("int"))
              .where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_month")
            .withColumn("retention", ratio("active_users", "cohort_users")))


def promotion_uplift_by_segment(segments: DataFrame, orders: DataFrame, activities: DataFrame,
                                window_days: int = 30) -> DataFrame:
    """Per segment and promotion: invitations, participation, and the mean paid
    spend in the ``window_days`` days from the promotion date for participants
    against non-participants, to check each segment's strategy.

    A customer has a bounded number of invitations (one per promotion), so the
    join of their paid orders to their invitations stays proportional to orders.
    """
    inv = (activities.groupBy("user_id", "activity_id").agg(
        F.max(F.coalesce(F.col("is_participated"), F.lit(0)) == 1).cast("int").alias("joined"),
        F.min("activity_date").alias("activity_date"))
        .join(segments.select("user_id", "segment"), "user_id"))
    paid = paid_orders(orders).select("user_id", F.to_date("create_time").alias("_d"), "amount")
    in_window = (F.col("_d") >= F.col("activity_date")) & (
        F.col("_d") < F.date_add("activity_date", window_days))
    spend = (inv.select("user_id", "activity_id", "activity_date").join(paid, "user_id")
             .where(in_window).groupBy("user_id", "activity_id")
             .agg(F.sum("amount").alias("_spend")))
    rows = inv.join(spend, ["user_id", "activity_id"], "left").withColumn(
        "_spend", F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)))
    out = rows.groupBy("segment", "activity_id").agg(
        F.count(F.lit(1)).alias("invited"), F.sum("joined").cast("long").alias("joined"),
        F.avg(F.when(F.col("joined") == 1, F.col("_spend"))).alias("avg_spend_joined"),
        F.avg(F.when(F.col("joined") == 0, F.col("_spend"))).alias("avg_spend_not_joined"))
    return (out.withColumn("participation_rate", ratio("joined", "invited"))
            .withColumn("spend_uplift", F.col("avg_spend_joined") - F.col("avg_spend_not_joined")))


def segment_migration(segments: Mapping[dt.date, DataFrame]) -> DataFrame:
    """How many customers moved from each segment to each other between neighbouring
    dates. ``segments`` maps a date to the customers segmented on it; those segmented
    only on the later date come from the null segment.

    The dates meet in one grouping by customer, so no date is joined to another.
    """
    dates = sorted(segments)
    seen = reduce(DataFrame.unionByName, [
        segments[d].select("user_id", F.lit(i).alias("at"), "segment") for i, d in enumerate(dates)])
    per_user = seen.groupBy("user_id").agg(*[
        F.max(F.when(F.col("at") == i, F.col("segment"))).alias(f"at_{i}") for i in range(len(dates))])
    moves = F.array(*[
        F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date"),
                 F.col(f"at_{i}").alias("from_segment"), F.col(f"at_{i + 1}").alias("to_segment"))
        for i, (a, b) in enumerate(pairwise(dates))])
    counts = (per_user.select(F.explode(moves).alias("m")).select("m.*").where(F.col("to_segment").isNotNull())
              .groupBy("from_date", "to_date", "from_segment", "to_segment")
              .agg(F.count(F.lit(1)).alias("customers")))
    # A few rows by now: pairs of segments for each pair of dates.
    left = Window.partitionBy("from_date", "to_date", "from_segment")
    return counts.withColumn("share", ratio("customers", F.sum("customers").over(left)))


def repurchase_timing(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers who ordered again within so many days, after a first order and after
    later ones (Kaplan-Meier estimate).

    Customers who haven't ordered again yet are at risk until ``as_of`` and don't count as lost.
    """
    gaps = gaps_to_next(_paid_before(orders, as_of))
    days = F.coalesce("days_to_next", F.date_diff(F.lit(as_of), F.to_date("create_time")))
    waits = (gaps.groupBy((F.col("_pos") == 0).alias("first_order"), days.cast("int").alias("days"))
             .agg(F.count(F.lit(1)).alias("waits"), F.count("days_to_next").alias("reordered")))
    # One row per day of the calendar from here on.
    per = Window.partitionBy("first_order")
    at_risk = F.sum("waits").over(per.orderBy(F.desc("days")))
    stays = 1 - F.col("reordered") / F.col("at_risk")
    return (waits.withColumn("at_risk", at_risk).withColumn("share_reordered", 1 - F.product(stays).over(per.orderBy("days")))
            .where(F.col("reordered") > 0).select("first_order", "days", "at_risk", "reordered", "share_reordered"))


def gmv_growth_sources(orders: DataFrame) -> DataFrame:
    """Each month's change in paid GMV by what its customers did: ``new``, ``returned``, ``more``,
    ``less`` or ``lost`` compared with the calendar month before.

    A customer's month is set against the next one by adding it there with the opposite
    sign, so no join is needed and only a customer's months meet.
    """
    spend = (paid_orders(orders).groupBy("user_id", month_start("create_time").alias("month"))
             .agg(F.sum("amount").alias("spend")))
    first = spend.groupBy("user_id").agg(F.min("month").alias("first_month"))
    zero = F.lit(0).cast("decimal(22,2)")
    moves = (spend.select("user_id", "month", F.col("spend").alias("now"), F.lit(None).alias("before"))
             .unionByName(spend.select("user_id", F.add_months("month", 1).alias("month"), F.lit(None).alias("now"),
                                       F.col("spend").alias("before")))
             .groupBy("user_id", "month").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    movement = label_by_rules([
        (F.col("now").isNull(), "lost"), (F.col("month") == F.col("first_month"), "new"),
        (F.col("before").isNull(), "returned"), (F.col("now") >= F.col("before"), "more")], "less")
    found = moves.join(first, "user_id").groupBy("month", movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.coalesce("now", zero) - F.coalesce("before", zero)).alias("gmv_change"))
    span = spend.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    grid = (span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
            .select("month", F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement")))
    return grid.join(found, ["month", "movement"], "left").select(
        "month", "movement", F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("gmv_change", zero).alias("gmv_change"))
