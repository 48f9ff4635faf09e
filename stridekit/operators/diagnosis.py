"""Three-level diagnosis: the cockpit KPIs, their trend and anomalies, drill-down
breakdowns and a root-cause split of a revenue change.

Day series are built with equi-joins on shifted dates (the previous day, the
seven days before) rather than windows over the whole series, so no step
funnels the series through a single task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, label_by_rules, ratio
from stridekit.operators import marketing, operations, products as prod
from stridekit.operators.cleaning import paid_orders
from stridekit.operators.customers import SEGMENTS


def kpi_cockpit(events: DataFrame, orders: DataFrame, campaigns: DataFrame,
                inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """GMV, paid orders, pay rate, repurchase rate, advertising ROI and sell-through."""
    paid = paid_orders(orders).agg(F.sum("amount").cast("double").alias("gmv"),
                                   F.count(F.lit(1)).cast("double").alias("paid_orders"))
    users = (operations.valid_events(events).groupBy("user_id")
             .agg(F.max((F.col("action") == "pay").cast("int")).alias("paid")))
    pay = users.agg(ratio(F.sum("paid"), F.count(F.lit(1))).alias("pay_rate"))
    rep = operations.repurchase_rate(orders).select(F.col("repurchase_rate"))
    roi = marketing.overall_roi(campaigns).select("roi")
    stock = prod.current_stock(inventory, sales).where(F.col("initial_stock").isNotNull())
    sell = stock.agg(ratio(F.sum(F.col("initial_stock") - F.col("current_stock")),
                           F.sum("initial_stock")).alias("sell_through"))
    board = (paid.withColumn("pay_rate", pay.scalar())
             .withColumn("repurchase_rate", rep.scalar())
             .withColumn("roi", roi.scalar())
             .withColumn("sell_through", sell.scalar()))
    names = ["gmv", "paid_orders", "pay_rate", "repurchase_rate", "roi", "sell_through"]
    return board.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("kpi"), F.col(n).cast("double").alias("value")) for n in names]))
        .alias("k")).select("k.*")


def gmv_trend(orders: DataFrame) -> DataFrame:
    """Daily paid GMV and orders over every calendar day of the paid period,
    with the previous day's GMV and the change."""
    paid = paid_orders(orders).withColumn("order_date", F.to_date("create_time"))
    daily = paid.groupBy("order_date").agg(F.count(F.lit(1)).alias("paid_orders"),
                                           F.sum("amount").alias("gmv"))
    span = daily.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("order_date"))
    full = (days.join(daily, "order_date", "left")
            .select("order_date", F.coalesce("paid_orders", F.lit(0)).alias("paid_orders"),
                    F.coalesce("gmv", F.lit(0).cast("decimal(22,2)")).alias("gmv")))
    prev = full.select(F.date_add("order_date", 1).alias("order_date"),
                       F.col("gmv").alias("prev_gmv"))
    return (full.join(prev, "order_date", "left")
            .withColumn("change", F.when(F.col("prev_gmv") != 0,
                                         F.col("gmv").cast("double")
                                         / F.col("prev_gmv").cast("double") - 1)))


def kpi_anomalies(series: DataFrame, periods: int = 7, tolerance: float = 0.2) -> DataFrame:
    """Days whose GMV deviates from the mean of the preceding ``periods`` days.

    Each day is sent to the ``periods`` days after it and summed there: an
    equi-join on the shifted date instead of a window over the whole series.
    """
    day = series.select("order_date", "gmv")
    contrib = (day.select(F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"),
                          "order_date", "gmv")
               .select(F.date_add("order_date", F.col("_k")).alias("order_date"),
                       F.col("gmv").cast("double").alias("_g")))
    base = contrib.groupBy("order_date").agg(F.sum("_g").alias("_s"),
                                             F.count(F.lit(1)).alias("_n"))
    out = day.join(base, "order_date", "left").withColumn(
        "baseline", F.when(F.col("_n") == periods, F.col("_s") / periods))
    dev = F.when(F.col("baseline") != 0, F.col("gmv").cast("double") / F.col("baseline") - 1)
    return (out.withColumn("deviation", dev)
            .withColumn("is_anomaly", F.coalesce(F.abs("deviation") > tolerance, F.lit(False)))
            .select("order_date", "gmv", "baseline", "deviation", "is_anomaly"))


def _sales_cells(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (sales.select("product_id", clean_text("platform").alias("platform"), "sale_date",
                         "sales_volume", "sales_amount")
            .join(products.select("product_id", "category_id"), "product_id", "left"))


def kpi_breakdown(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by platform, by category and in total (grouping sets)."""
    rows = _sales_cells(sales, products)
    sets = rows.groupingSets([["platform"], ["category_id"], []], "platform", "category_id").agg(
        F.sum("sales_amount").alias("revenue"), F.sum("sales_volume").alias("units"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits: platform is the high bit, category the low bit.
    dim = label_by_rules([(F.col("_gid") == 1, "platform"), (F.col("_gid") == 2, "category")],
                         "total")
    member = F.when(F.col("_gid") == 1, F.col("platform")).when(
        F.col("_gid") == 2, F.col("category_id").cast("string"))
    out = sets.select(dim.alias("dimension"), member.alias("member"), "revenue", "units")
    total = out.where(F.col("dimension") == "total").select("revenue").scalar()
    return out.select("dimension", "member", "revenue", "units",
                      ratio("revenue", total).alias("share"))


def category_channel_cross(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Category x platform revenue and units with every subtotal (cube)."""
    rows = _sales_cells(sales, products)
    return rows.cube("category_id", "platform").agg(
        F.grouping("category_id").cast("boolean").alias("all_categories"),
        F.grouping("platform").cast("boolean").alias("all_platforms"),
        F.sum("sales_amount").alias("revenue"), F.sum("sales_volume").alias("units"))


def root_cause(sales: DataFrame, products: DataFrame,
               before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Revenue change between two periods per (category, platform) cell, split into
    volume and price effects, ranked by size, with advice."""
    rows = _sales_cells(sales, products)
    in_b = F.col("sale_date").between(F.lit(before[0]), F.lit(before[1]))
    in_a = F.col("sale_date").between(F.lit(after[0]), F.lit(after[1]))
    zero_m = F.lit(0).cast("decimal(22,2)")
    cells = (rows.where(in_b | in_a).groupBy("category_id", "platform").agg(
        F.coalesce(F.sum(F.when(in_b, F.col("sales_amount"))), zero_m).alias("revenue_before"),
        F.coalesce(F.sum(F.when(in_a, F.col("sales_amount"))), zero_m).alias("revenue_after"),
        F.coalesce(F.sum(F.when(in_b, F.col("sales_volume"))), F.lit(0)).alias("_u0"),
        F.coalesce(F.sum(F.when(in_a, F.col("sales_volume"))), F.lit(0)).alias("_u1")))
    change = F.col("revenue_after") - F.col("revenue_before")
    cells = cells.withColumn("change", change)
    vol = F.when(F.col("_u0") != 0, (F.col("_u1") - F.col("_u0")).cast("double")
                 * F.col("revenue_before").cast("double") / F.col("_u0")).otherwise(
        F.col("change").cast("double"))
    cells = cells.withColumn("volume_effect", vol).withColumn(
        "price_effect", F.col("change").cast("double") - F.col("volume_effect"))
    # One row per (category, platform) cell: a bounded handful of rows.
    everything = Window.partitionBy()
    total = F.sum("change").over(everything)
    rank = F.rank().over(Window.orderBy(F.abs(F.col("change")).desc()))
    advice = label_by_rules([
        (F.col("change") >= 0, "keep"),
        (F.abs("volume_effect") >= F.abs("price_effect"), "boost traffic")], "review pricing")
    return cells.select(
        "category_id", "platform", "revenue_before", "revenue_after", "change",
        F.when(total != 0, F.col("change").cast("double") / total.cast("double"))
        .alias("share_of_change"),
        "volume_effect", "price_effect", rank.alias("change_rank"), advice.alias("advice"))


DIMENSIONS = ("platform", "category_id", "curve_type", "product_id")


def revenue_change_causes(sales: DataFrame, products: DataFrame, before: tuple[dt.date, dt.date],
                          after: tuple[dt.date, dt.date], k: int = 5, least_score: float = 0.01) -> DataFrame:
    """Up to ``k`` combinations of DIMENSIONS that best explain a revenue change, one by one.

    A combination fixes one or more dimensions. Its score is how far its revenue ended from
    where the overall growth g would have led it: (r1 - g r0)^2 / (r1 + g r0). The best one
    is taken, its rows are set aside, and the rest is searched again with its own growth;
    of equally good ones the most detailed counts. '*' stands for any value.

    Sales are first added up per product and platform, which the catalogue bounds; each
    search groups those cells in all fifteen ways and brings one row back.
    """
    in_b, in_a = (F.col("sale_date").between(F.lit(a), F.lit(b)) for a, b in (before, after))
    money = "decimal(22,2)"
    sold = (sales.where((in_b | in_a) & F.col("sales_amount").isNotNull())
            .groupBy(clean_text("platform").alias("platform"), "product_id")
            .agg(*(F.coalesce(F.sum(F.when(when, F.col("sales_amount"))), F.lit(0)).cast(money).alias(r)
                   for r, when in (("r0", in_b), ("r1", in_a)))))
    held = (sold.join(products.select("product_id", "category_id", "curve_type"), "product_id", "left")
             .select(*(F.col(d).cast("string").alias(d) for d in DIMENSIONS), "r0", "r1")).persist()
    cells, causes = held, []
    try:
        while len(causes) < k:
            total = cells.agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1")).first()
            if not (total.r0 and total.r0 > 0 and total.r1 > 0):
                break
            growth = float(total.r1) / float(total.r0)
            expected = F.col("r0").cast("double") * growth
            actual = F.col("r1").cast("double")
            best = (cells.cube(*DIMENSIONS).agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1"), F.grouping_id().alias("free"))
                    .where((F.col("free") < (1 << len(DIMENSIONS)) - 1) & (F.col("r0") >= 0) & (F.col("r1") >= 0))
                    .withColumn("expected", expected)
                    .withColumn("score", F.try_divide((actual - expected) * (actual - expected), actual + expected))
                    .where(F.col("score") > least_score)
                    .orderBy(F.desc("score"), F.bit_count("free"), *DIMENSIONS).first())
            if best is None:
                break
            # grouping_id has a bit for every dimension, the first one highest, set where it is free.
            fixed = {d: best[d] for i, d in enumerate(DIMENSIONS) if not best.free >> (len(DIMENSIONS) - 1 - i) & 1}
            causes.append((len(causes) + 1, *(fixed.get(d, "*") for d in DIMENSIONS), best.r0, best.r1, best.expected, best.score))
            cells = cells.where(~reduce(Column.__and__, (F.col(d).eqNullSafe(F.lit(v)) for d, v in fixed.items())))
    finally:
        held.unpersist()
    return sales.sparkSession.createDataFrame(
        causes, "cause_rank int, " + ", ".join(f"{d} string" for d in DIMENSIONS)
        + f", revenue_before {money}, revenue_after {money}, expected_after double, score double")


def kpi_breakdown_by_segment(segments: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """The cockpit's customer KPIs within each segment; users without one form the null segment."""
    bought = paid_orders(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    active = operations.valid_events(events).groupBy("user_id").agg(
        F.max((F.col("action") == "pay").cast("int")).alias("pays"))
    per = (bought.join(active, "user_id", "full").join(segments.select("user_id", "segment"), "user_id", "left")
           .groupBy("segment").agg(
               F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("gmv"),
               F.coalesce(F.sum("n").cast("double"), F.lit(0.0)).alias("paid_orders"),
               ratio(F.sum("pays"), F.count("pays")).alias("pay_rate"),
               ratio(F.count_if(F.col("n") >= 2), F.count("n")).alias("repurchase_rate")))
    names = [(name,) for name in (*SEGMENTS, None)]
    every = segments.sparkSession.createDataFrame(names, "name string")
    kpis = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value"))
                     for k in ("gmv", "paid_orders", "pay_rate", "repurchase_rate")])
    # One row per segment from here on.
    rows = (every.join(per, F.col("name").eqNullSafe(F.col("segment")), "left").fillna(0.0, ["gmv", "paid_orders"])
            .select(F.col("name").alias("segment"), F.explode(kpis).alias("k")).select("segment", "k.*"))
    whole = F.sum("value").over(Window.partitionBy("kpi"))
    return rows.withColumn("share", F.when(F.col("kpi").isin("gmv", "paid_orders"), ratio("value", whole)))
