"""Store operations: traffic, pay rate, funnels, repurchase and RFM value tiers.

Behaviour feeds count a row when its normalised action is one of the four
funnel actions; a re-delivered event id counts once. Existence, min and max
statistics are unaffected by identical copies, so only counts pay for a dedup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import (
    ACTIONS,
    clean_text,
    day_type,
    label_by_rules,
    month_start,
    normalized_action,
    ratio,
)
from stridekit.functions.ranking import ordered_prefix, quintile_scores
from stridekit.operators.cleaning import counted_events, paid_orders

DEFAULT_AS_OF = dt.date(2026, 1, 15)
STEP_NAMES = {i + 1: a for i, a in enumerate(ACTIONS)}


def valid_events(events: DataFrame) -> DataFrame:
    """Rows with a normalised funnel action, copies still present."""
    return (events.withColumn("action", normalized_action("action"))
            .where(F.col("action").isin(*ACTIONS))
            .withColumn("event_date", F.to_date("create_time")))


def daily_traffic(events: DataFrame) -> DataFrame:
    """Page views (every counted action), unique visitors and PV per visitor by day.

    One exchange on (day, user) both dedups event ids and counts them; the
    per-day rollup then only moves one row per user-day.
    """
    per_user_day = (valid_events(events).groupBy("event_date", "user_id")
                    .agg(F.count_distinct("id").alias("pv")))
    return (per_user_day.groupBy("event_date")
            .agg(F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"))
            .withColumn("pv_per_uv", ratio("pv", "uv")))


def approx_daily_uv(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Daily page views (exact) with a HyperLogLog visitor estimate.

    Each day keeps a fixed-size mergeable sketch (2^lg_config_k registers,
    about 0.4% standard error at the default) instead of shuffling users; small
    days stay in the sketch's exact coupon mode.
    """
    ev = counted_events(events, "user_id", "event_date")
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (ev.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.hll_sketch_estimate(sketch).cast("double").alias("uv_approx")))


def daily_pay_rate(events: DataFrame) -> DataFrame:
    """Share of each day's active users who paid that day."""
    per_user_day = (valid_events(events).groupBy("event_date", "user_id")
                    .agg(F.max((F.col("action") == "pay").cast("int")).alias("paid")))
    return (per_user_day.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.sum("paid").cast("long").alias("paying_users"))
            .withColumn("pay_rate", ratio("paying_users", "active_users")))


def hourly_activity(events: DataFrame) -> DataFrame:
    """Share of counted behaviour by hour of day; all 24 hours are listed."""
    ev = counted_events(events, "create_time")
    by_hour = ev.groupBy(F.hour("create_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"))
    hours = ev.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    full = hours.join(F.broadcast(by_hour), "hour", "left").fillna(0, ["events"])
    total = full.agg(F.sum("events")).scalar()
    return full.select("hour", "events", ratio("events", total).alias("share"))


def calendar_uplift(events: DataFrame) -> DataFrame:
    """Mean daily page views per calendar day type, relative to plain weekdays."""
    daily = daily_traffic(events).select("event_date", "pv")
    by_type = (daily.groupBy(day_type("event_date").alias("day_type"))
               .agg(F.count(F.lit(1)).alias("days"), F.avg("pv").alias("avg_pv")))
    base = by_type.agg(F.max(F.when(F.col("day_type") == "weekday", F.col("avg_pv")))).scalar()
    return by_type.select("day_type", "days", "avg_pv", ratio("avg_pv", base).alias("uplift"))


def user_action_matrix(events: DataFrame) -> DataFrame:
    """Per-user counts of each funnel action, zero-filled."""
    ev = counted_events(events, "user_id", "action")
    names = {"view": "views", "add_to_cart": "carts", "place_order": "orders", "pay": "pays"}
    return ev.groupBy("user_id").agg(*[
        F.count_if(F.col("action") == a).alias(n) for a, n in names.items()])


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Units (user-days) reaching each action on its own, with step and overall rates."""
    units = (valid_events(events).groupBy("user_id", "event_date")
             .agg(*[F.max((F.col("action") == a).cast("int")).alias(f"s{i + 1}")
                    for i, a in enumerate(ACTIONS)]))
    totals = units.agg(*[F.sum(f"s{i}").cast("long").alias(f"s{i}") for i in range(1, 5)])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(STEP_NAMES[i]).alias("step"),
                 F.col(f"s{i}").alias("units"))
        for i in range(1, 5)])).alias("r")).select("r.*")
    w = Window.orderBy("step_no")
    first = F.first("units").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("step_no", "step", F.coalesce("units", F.lit(0)).alias("units"),
                       ratio("units", F.lag("units").over(w)).alias("step_rate"),
                       ratio("units", first).alias("overall_rate"))


def chained_funnel(events: DataFrame) -> DataFrame:
    """Conditional funnel over user-days, unordered and in time order.

    Unordered: a unit reaches step k when it has every action 1..k. Ordered: it also has
    them in time order, equal times included. A row continues a chain when the action
    before it was reached at or before its time, which running maxima over one sort tell.
    Only a unit's first view matters, so views shrink to one row before the shuffle.
    """
    keys = ["user_id", "event_date"]
    later = F.when(F.col("action") != ACTIONS[0], F.col("create_time")).alias("_later")
    rows = (valid_events(events).groupBy(*keys, "action", later)
            .agg(F.min("create_time").alias("_t")))
    so_far = Window.partitionBy(*keys).orderBy("_t")
    chain = rows.withColumn("c1", (F.col("action") == ACTIONS[0]).cast("int"))
    for k in range(2, 5):
        chain = chain.withColumn(f"c{k}", F.when(F.col("action") == ACTIONS[k - 1], F.max(f"c{k - 1}").over(so_far)).otherwise(0))
    units = chain.groupBy(*keys).agg(
        *[F.max((F.col("action") == a).cast("int")).alias(f"has{i}") for i, a in enumerate(ACTIONS, start=1)],
        *[F.max(f"c{k}").alias(f"c{k}") for k in range(1, 5)])
    both = units.agg(
        *[F.count_if(F.expr(" AND ".join(f"has{j} = 1" for j in range(1, k + 1)))).alias(f"u{k}")
          for k in range(1, 5)],
        *[F.count_if(F.col(f"c{k}") == 1).alias(f"o{k}") for k in range(1, 5)])
    rows = both.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("step_no"), F.lit(STEP_NAMES[k]).alias("step"),
                 F.col(f"u{k}").alias("reached_unordered"),
                 F.col(f"o{k}").alias("reached_ordered"),
                 ratio(f"u{k}", "u1").alias("rate_unordered"),
                 ratio(f"o{k}", "o1").alias("rate_ordered"))
        for k in range(1, 5)])).alias("r")).select("r.*")
    return rows


def filter_action(events: DataFrame, action: str) -> DataFrame:
    """Rows of one normalised action with their event date (copies kept)."""
    return valid_events(events).where(F.col("action") == action)


def distinct_user_days(events: DataFrame, action: str) -> DataFrame:
    """Distinct (user_id, event_date) pairs with at least one row of ``action``."""
    return filter_action(events, action).select("user_id", "event_date").distinct()


def orders_from_events(events: DataFrame) -> DataFrame:
    """One order per distinct place-order moment of a user, paid when the same
    user has any payment on the order's calendar day."""
    orders = (filter_action(events, "place_order")
              .select("user_id", F.col("create_time").alias("order_time"),
                      F.col("event_date").alias("order_date")).distinct())
    pay_days = (distinct_user_days(events, "pay")
                .select("user_id", F.col("event_date").alias("order_date"))
                .withColumn("is_paid", F.lit(1)))
    return (orders.join(pay_days, ["user_id", "order_date"], "left")
            .select("user_id", "order_time", "order_date",
                    F.coalesce("is_paid", F.lit(0)).alias("is_paid")))


def session_metrics(events: DataFrame) -> DataFrame:
    """One row per browsing session: who, where, when, how long, views, paid."""
    ev = (valid_events(events).where(F.col("session_id").isNotNull())
          .select("session_id", "id", "user_id", clean_text("platform").alias("platform"),
                  "action", "create_time").distinct())
    return (ev.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("platform").alias("platform"),
        F.min("create_time").alias("start_time"),
        F.max("create_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.max((F.col("action") == "pay").cast("int")).alias("has_pay"))
        .select("session_id", "user_id", "platform", "start_time", "end_time", "events",
                F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
                .cast("long").alias("duration_seconds"),
                "views", "has_pay"))


# ---------------------------------------------------------------- orders side


def repurchase_rate(orders: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Share of buyers in [start, end] with at least two paid orders there."""
    paid = paid_orders(orders)
    d = F.to_date("create_time")
    if start is not None:
        paid = paid.where(d >= F.lit(start))
    if end is not None:
        paid = paid.where(d <= F.lit(end))
    per_user = paid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.agg(F.count(F.lit(1)).alias("buyers"),
                         F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repurchase_rate", ratio("repeat_buyers", "buyers")))


def repeat_buyer_profile(orders: DataFrame) -> DataFrame:
    """Customers with two or more paid orders: count, spend, mean, first and last date."""
    paid = paid_orders(orders)
    return (paid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("amount").alias("total_amount"),
        F.min(F.to_date("create_time")).alias("first_order_date"),
        F.max(F.to_date("create_time")).alias("last_order_date"))
        .where(F.col("paid_orders") >= 2)
        .select("user_id", "paid_orders", "total_amount",
                ratio("total_amount", "paid_orders").alias("avg_amount"),
                "first_order_date", "last_order_date"))


def rfm_base(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since last paid order), frequency and monetary per buyer,
    over paid orders created before ``as_of``."""
    paid = paid_orders(orders).where(F.col("create_time") < F.lit(as_of).cast("timestamp_ntz"))
    return paid.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max(F.to_date("create_time"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"))


def rfm_scores(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM values and 1-5 quintile scores; recent buyers score high on R."""
    base = rfm_base(orders, as_of)
    scored = quintile_scores(base, {"r_score": ("recency_days", True),
                                    "f_score": ("frequency", False),
                                    "m_score": ("monetary", False)})
    return scored.select("user_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Value tier from the sum of the three RFM scores."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scores.select("user_id", total.alias("rfm_total")).withColumn(
        "segment", label_by_rules([(F.col("rfm_total") >= 13, "high value"),
                                   (F.col("rfm_total") >= 10, "mid-high value"),
                                   (F.col("rfm_total") >= 7, "mid value")], "low value"))


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of paid amounts per month.

    ``percentile_approx`` keeps a bounded sketch per month and merges sketches
    map-side, so a month with billions of orders costs no more than a small one.
    """
    paid = paid_orders(orders).withColumn("month", month_start("create_time"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (paid.groupBy("month").agg(F.count(F.lit(1)).alias("paid_orders"), q.alias("_q"))
            .select("month", "paid_orders",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def assign_surrogate_ids(events: DataFrame) -> DataFrame:
    """Dense sequence 1..N over distinct event ids, by create_time then id."""
    distinct = events.select("id", "create_time").distinct()
    return (ordered_prefix(distinct, ["create_time", "id"], out="_pos")
            .select("id", (F.col("_pos") + 1).alias("seq")))


def operations_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: counted events, orders and active users of the store."""
    ev = counted_events(events, "user_id")
    return (ev.agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct("user_id").alias("active_users"))
            .withColumn("orders", orders.agg(F.count_distinct("order_id")).scalar())
            .select("events", "orders", "active_users"))
