"""Product range: stock, health grades, sales trends, replenishment and
clearance.

The catalogue (``products``) and stock parameters (``inventory_data``) keep
one store's size however much sales history accumulates, so per-product
windows and product x day grids here are bounded by the catalogue and the
calendar, never by the number of sales rows. Sales are always aggregated to
product (or product-day) grain before they meet the catalogue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, label_by_rules, ratio

DEFAULT_AS_OF = dt.date(2026, 1, 15)
FIRST_SALES_DAY = dt.date(2024, 1, 16)
LAST_SALES_DAY = dt.date(2026, 1, 14)


def product_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per product over every sales row (nulls skipped)."""
    return sales.groupBy("product_id").agg(F.sum("sales_volume").alias("units_sold"),
                                           F.sum("sales_amount").alias("revenue"))


def current_stock(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """max(0, initial stock - units sold) per stocked product."""
    sold = product_sales(sales).select("product_id", "units_sold")
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    return (inventory.join(sold, "product_id", "left")
            .select("product_id", "initial_stock", "lead_time_days", units.alias("units_sold"),
                    F.when(F.col("initial_stock").isNotNull(),
                           F.greatest(F.col("initial_stock") - units, F.lit(0)))
                    .alias("current_stock")))


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold per product and day on all platforms; rows without a volume don't count."""
    return (sales.where(F.col("sales_volume").isNotNull()).groupBy("product_id", "sale_date")
            .agg(F.sum("sales_volume").alias("units")))


def stockout_days(units: DataFrame, inventory: DataFrame) -> DataFrame:
    """The first day on which a product's units sold so far reach its initial stock.

    ``units`` are those of ``daily_units``. Later returns don't undo a stockout; products
    that never sold out have no row.
    """
    so_far = F.sum("units").over(Window.partitionBy("product_id").orderBy("sale_date"))
    return (units.join(inventory.select("product_id", "initial_stock"), "product_id")
            .withColumn("units_sold", so_far).where(F.col("units_sold") >= F.col("initial_stock"))
            .groupBy("product_id").agg(F.min(F.struct("sale_date", "units_sold")).alias("first"))
            .select("product_id", F.col("first.sale_date").alias("stockout_date"), "first.units_sold"))


def safety_stock(stock: DataFrame, days: int = 350, factor: float = 1.5,
                 minimum: int = 15) -> DataFrame:
    """max(minimum, floor(units sold / days x lead time x factor)) per stocked product."""
    raw = F.floor(F.col("units_sold") / F.lit(float(days)) * F.col("lead_time_days") * factor)
    return stock.withColumn("safety_stock", F.when(
        F.col("lead_time_days").isNotNull(), F.greatest(F.lit(minimum).cast("long"), raw)))


def stock_value(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Capital in stock: sum of current units x unit cost."""
    rows = (stock.join(products.select("product_id", "cost"), "product_id")
            .where(F.col("current_stock").isNotNull() & F.col("cost").isNotNull()))
    return rows.agg(F.count(F.lit(1)).alias("products"),
                    F.sum("current_stock").alias("stock_units"),
                    F.sum(F.col("current_stock").cast("decimal(20,0)") * F.col("cost"))
                    .alias("stock_value"))


def product_health(products: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sell-through and gross margin of every catalogue product."""
    stock = current_stock(inventory, sales).select("product_id", "initial_stock",
                                                   "current_stock")
    sold = product_sales(sales)
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    base = (products.select("product_id", "cost").join(sold, "product_id", "left")
            .join(stock, "product_id", "left")
            .select("product_id", units.alias("units_sold"), revenue.alias("revenue"), "cost",
                    "initial_stock", "current_stock"))
    sell = F.when(F.col("initial_stock") != 0,
                  (F.col("initial_stock") - F.col("current_stock")).cast("double")
                  / F.col("initial_stock"))
    margin = F.when((F.col("revenue") != 0) & F.col("cost").isNotNull(),
                    (F.col("revenue").cast("double")
                     - F.col("units_sold") * F.col("cost").cast("double"))
                    / F.col("revenue").cast("double"))
    return base.select("product_id", "units_sold", "revenue", sell.alias("sell_through"),
                       margin.alias("gross_margin"))


def product_quadrants(health: DataFrame) -> DataFrame:
    """Hit, best-seller, average or slow by sell-through and margin vs their medians."""
    med_sell = health.agg(F.median("sell_through")).scalar()
    med_margin = health.agg(F.median("gross_margin")).scalar()
    hi_s = F.coalesce(F.col("sell_through") > med_sell, F.lit(False))
    hi_m = F.coalesce(F.col("gross_margin") > med_margin, F.lit(False))
    grade = label_by_rules([(F.col("units_sold") == 0, "slow"), (hi_s & hi_m, "hit"),
                            (hi_s, "best-seller"), (hi_m, "average")], "slow")
    return health.withColumn("grade", grade)


def sales_trend(products: DataFrame, sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                window_days: int = 30) -> DataFrame:
    """Least-squares trend of daily units over the window before ``as_of``.

    Days without sales count as 0 units. Those days add nothing to the y sums
    and the x sums over a product's days x0..W-1 have closed forms, so the
    fit needs only the product-days that have sales -- no day grid.
    """
    start = as_of - dt.timedelta(days=window_days)
    end = as_of - dt.timedelta(days=1)
    w = window_days
    x0 = F.when(F.col("launch_date").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.datediff("launch_date", F.lit(start))))
    span = (products.select("product_id", x0.alias("x0")).where(F.col("x0") <= w - 1))
    daily = (sales.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
             .groupBy("product_id", "sale_date").agg(F.sum("sales_volume").alias("y"))
             .withColumn("x", F.datediff("sale_date", F.lit(start))))
    sums = (daily.join(span, "product_id").where(F.col("x") >= F.col("x0"))
            .groupBy("product_id").agg(
                F.sum(F.coalesce("y", F.lit(0))).cast("double").alias("sy"),
                F.sum(F.col("x") * F.coalesce("y", F.lit(0))).cast("double").alias("sxy"),
                F.sum(F.coalesce("y", F.lit(0)) * F.coalesce("y", F.lit(0))).cast("double")
                .alias("syy")))
    n = (F.lit(w) - F.col("x0")).cast("double")
    lo, hi = F.col("x0").cast("double"), F.lit(float(w - 1))

    def sq_sum(m):
        return m * (m + 1) * (2 * m + 1) / 6

    sx = (lo + hi) * n / 2
    sxx = sq_sum(hi) - sq_sum(lo - 1)
    fit = span.join(sums, "product_id", "left").fillna(0.0, ["sy", "sxy", "syy"]).select(
        "product_id", n.alias("n"), sx.alias("sx"), sxx.alias("sxx"), "sy", "sxy", "syy")
    n, sx, sxx = F.col("n"), F.col("sx"), F.col("sxx")
    sy, sxy, syy = F.col("sy"), F.col("sxy"), F.col("syy")
    dxx = sxx - sx * sx / n
    slope = F.when(n >= 2, (sxy - sx * sy / n) / dxx)
    intercept = F.when(n >= 2, (sy - slope * sx) / n)
    tss = syy - sy * sy / n
    r2 = F.when((n >= 2) & (tss > 1e-12 * F.greatest(F.lit(1.0), syy)),
                F.least(F.lit(1.0), slope * slope * dxx / tss))
    return fit.select(
        "product_id", n.cast("int").alias("days"), (sy / n).alias("mean_units"),
        slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"),
        F.when(slope.isNotNull(), F.greatest(F.lit(0.0), intercept + slope * F.lit(float(w))))
        .alias("forecast_daily"))


def trend_class(trend: DataFrame, window_days: int = 30, threshold: float = 0.2) -> DataFrame:
    """Rising, flat or falling from slope x window / mean units against a threshold."""
    rel = F.when(F.col("slope").isNotNull() & (F.col("mean_units") != 0),
                 F.col("slope") * window_days / F.col("mean_units"))
    out = trend.select("product_id", "slope", "mean_units", rel.alias("relative_change"))
    return out.withColumn("trend", label_by_rules([
        (F.col("relative_change") > threshold, "rising"),
        (F.col("relative_change") < -threshold, "falling")], "flat"))


def replenishment_list(trend: DataFrame, stock: DataFrame) -> DataFrame:
    """Products at or below their reorder point, with the quantity to order."""
    rows = (trend.select("product_id", "forecast_daily")
            .join(stock.select("product_id", "current_stock", "lead_time_days", "safety_stock"),
                  "product_id")
            .where(F.col("forecast_daily").isNotNull() & F.col("lead_time_days").isNotNull()
                   & F.col("current_stock").isNotNull()))
    rop = F.col("forecast_daily") * F.col("lead_time_days") + F.col("safety_stock")
    return (rows.withColumn("reorder_point", rop)
            .where(F.col("current_stock") <= F.col("reorder_point"))
            .withColumn("order_qty", F.ceil(F.col("reorder_point") - F.col("current_stock"))))


def _best_platform(sums: DataFrame, key: str) -> DataFrame:
    """Top platform per key by units, then revenue, then smallest name.

    Each key has at most one row per platform, a handful.
    """
    order = Window.partitionBy(key).orderBy(F.col("units").desc_nulls_last(),
                                            F.col("revenue").desc_nulls_last(),
                                            F.col("platform").asc())
    return (sums.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
            .select(key, F.col("platform").alias("best_platform")))


def clearance_channels(quadrants: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Best platform to clear each slow product: its own best, else its category's."""
    rows = (sales.where(F.col("platform").isNotNull())
            .select("product_id", clean_text("platform").alias("platform"), "sales_volume",
                    "sales_amount"))
    per_pp = rows.groupBy("product_id", "platform").agg(
        F.sum("sales_volume").alias("units"), F.sum("sales_amount").alias("revenue"))
    own = _best_platform(per_pp, "product_id")
    cats = products.select("product_id", "category_id")
    per_cp = (per_pp.join(cats, "product_id").where(F.col("category_id").isNotNull())
              .groupBy("category_id", "platform").agg(
                  F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    cat_best = _best_platform(per_cp, "category_id").withColumnRenamed("best_platform", "_cat")
    slow = (quadrants.where(F.col("grade") == "slow").select("product_id")
            .join(cats, "product_id", "left"))
    joined = (slow.join(own, "product_id", "left")
              .join(F.broadcast(cat_best), "category_id", "left"))
    best = F.coalesce("best_platform", "_cat")
    source = F.when(F.col("best_platform").isNotNull(), F.lit("own")).when(
        F.col("_cat").isNotNull(), F.lit("category"))
    return joined.select("product_id", "category_id", best.alias("best_platform"),
                         source.alias("source"))


def new_products(products: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 days: int = 30) -> DataFrame:
    """Products launched within ``days`` of ``as_of`` (inclusive)."""
    age = F.datediff(F.lit(as_of), F.col("launch_date"))
    return (products.select("product_id", "product_name", "launch_date",
                            age.alias("days_since_launch"))
            .where(F.col("days_since_launch").between(0, days)))


def platform_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Unit share and realised price / list price per platform."""
    rows = (sales.where(F.col("platform").isNotNull())
            .select("product_id", clean_text("platform").alias("platform"), "sales_volume",
                    "sales_amount")
            .join(products.select("product_id", F.col("price").alias("_list")),
                  "product_id", "left"))
    priced = (F.col("sales_volume").isNotNull() & F.col("sales_amount").isNotNull()
              & F.col("_list").isNotNull())
    per = rows.groupBy("platform").agg(
        F.sum("sales_volume").alias("units"),
        F.sum(F.when(priced, F.col("sales_amount"))).alias("_num"),
        F.sum(F.when(priced, F.col("sales_volume") * F.col("_list"))).alias("_den"))
    total = per.agg(F.sum("units")).scalar()
    return per.select("platform", "units", ratio("units", total).alias("unit_share"),
                      ratio("_num", "_den").alias("price_ratio"))


def lifecycle_curves(products: DataFrame, sales: DataFrame, max_age: int = 90,
                     first_day: dt.date = FIRST_SALES_DAY,
                     last_day: dt.date = LAST_SALES_DAY) -> DataFrame:
    """Mean daily units by days since launch for each planned curve type."""
    prods = products.where(F.col("curve_type").isNotNull() & F.col("launch_date").isNotNull()
                           & (F.col("launch_date") >= F.lit(first_day)))
    grid = (prods.select("product_id", "curve_type", "launch_date",
                         F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age_days"))
            .where(F.date_add("launch_date", F.col("age_days")) <= F.lit(last_day)))
    counts = grid.groupBy("curve_type", "age_days").agg(F.count(F.lit(1)).alias("products"))
    sold = (sales.join(prods.select("product_id", "curve_type", "launch_date"), "product_id")
            .withColumn("age_days", F.datediff("sale_date", "launch_date"))
            .where(F.col("age_days").between(0, max_age)
                   & (F.col("sale_date") <= F.lit(last_day)))
            .groupBy("curve_type", "age_days").agg(F.sum("sales_volume").alias("_units")))
    return (counts.join(sold, ["curve_type", "age_days"], "left")
            .select("curve_type", "age_days", "products",
                    (F.coalesce(F.col("_units"), F.lit(0)) / F.col("products")).alias("avg_units")))


def sales_moving_average(sales: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily units per product, gaps counting as 0."""
    daily = sales.groupBy("product_id", "sale_date").agg(F.sum("sales_volume").alias("_u"))
    span = daily.groupBy("product_id").agg(F.min("sale_date").alias("_lo"),
                                           F.max("sale_date").alias("_hi"))
    grid = span.select("product_id", F.explode(F.sequence("_lo", "_hi")).alias("sale_date"))
    dense = grid.join(daily, ["product_id", "sale_date"], "left").withColumn(
        "units", F.coalesce(F.col("_u"), F.lit(0)))
    w = Window.partitionBy("product_id").orderBy("sale_date").rowsBetween(-(days - 1), 0)
    return dense.select("product_id", "sale_date", "units",
                        (F.sum("units").over(w) / F.lit(float(days))).alias("ma7"))


def top_products_per_platform(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products per platform by units, revenue, then id."""
    per = (sales.where(F.col("platform").isNotNull())
           .groupBy(clean_text("platform").alias("platform"), "product_id")
           .agg(F.sum("sales_volume").alias("units"), F.sum("sales_amount").alias("revenue")))
    order = Window.partitionBy("platform").orderBy(
        F.col("units").desc_nulls_last(), F.col("revenue").desc_nulls_last(),
        F.col("product_id").asc())
    return (per.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row: sales upload rows, units and revenue."""
    return sales.agg(F.count(F.lit(1)).alias("sales_rows"), F.sum("sales_volume").alias("units"),
                     F.sum("sales_amount").alias("revenue"))


def stock_cover_days(trend: DataFrame, stock: DataFrame) -> DataFrame:
    """Days the current stock lasts at the forecast daily rate, and whether that
    is shorter than the reorder lead time. A zero forecast never runs out."""
    rows = (trend.select("product_id", "forecast_daily")
            .join(stock.select("product_id", "current_stock", "lead_time_days"), "product_id")
            .where(F.col("forecast_daily").isNotNull() & F.col("current_stock").isNotNull()))
    cover = F.when(F.col("forecast_daily") > 0, F.col("current_stock") / F.col("forecast_daily"))
    return rows.withColumn("cover_days", cover).withColumn(
        "short_of_lead_time", F.coalesce(F.col("cover_days") < F.col("lead_time_days"),
                                         F.lit(False)))


def return_rate_by_product(sales: DataFrame) -> DataFrame:
    """Units sold, units returned (negative volumes) and their ratio per product and platform."""
    units = F.col("sales_volume")
    return (sales.where(units.isNotNull())
            .groupBy("product_id", clean_text("platform").alias("platform")).agg(
                F.sum(F.greatest(units, F.lit(0))).alias("units_sold"),
                F.sum(F.greatest(-units, F.lit(0))).alias("units_returned"))
            .withColumn("return_rate", ratio("units_returned", "units_sold")))


def forecast_backtest(products: DataFrame, sales: DataFrame, inventory: DataFrame,
                      cutoffs: Sequence[dt.date]) -> DataFrame:
    """Units forecast at each cutoff for a product's lead time against those then sold,
    per category: the bias of the sums, and the summed absolute error over units sold."""
    known = (products.select("product_id", "category_id")
             .join(inventory.where(F.col("lead_time_days") > 0).select("product_id", "lead_time_days"), "product_id"))
    parts = []
    for cutoff in cutoffs:
        trend = sales_trend(products, sales, cutoff).where(F.col("forecast_daily").isNotNull())
        due = known.join(trend.select("product_id", "forecast_daily"), "product_id")
        # Sales are added up by day first, so a best seller brings one row a day to the join.
        later = (sales.where(F.col("sale_date") >= F.lit(cutoff)).groupBy("product_id", "sale_date")
                 .agg(F.sum("sales_volume").alias("units")))
        sold = (later.join(known.select("product_id", "lead_time_days"), "product_id")
                .where(F.datediff("sale_date", F.lit(cutoff)) < F.col("lead_time_days"))
                .groupBy("product_id").agg(F.sum("units").alias("actual")))
        parts.append(due.join(sold, "product_id", "left").select(
            F.lit(cutoff).alias("cutoff"), "category_id",
            (F.col("forecast_daily") * F.col("lead_time_days")).alias("forecast"),
            F.coalesce("actual", F.lit(0)).alias("actual")))
    totals = reduce(DataFrame.unionByName, parts).groupBy("cutoff", "category_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("forecast").alias("forecast_units"),
        F.sum("actual").alias("actual_units"), F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("_off"))
    sold_any = F.col("actual_units") > 0
    return totals.select(
        "cutoff", "category_id", "products", "forecast_units", "actual_units",
        F.when(sold_any, ratio(F.col("forecast_units") - F.col("actual_units"), "actual_units")).alias("bias"),
        F.when(sold_any, ratio("_off", "actual_units")).alias("abs_error"))
