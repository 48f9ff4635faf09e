"""Product range jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import products as ops
from stridekit.plans import conform
from stridekit.sources.tables import Tables

AS_OF = ops.DEFAULT_AS_OF


def _stock(t: Tables) -> DataFrame:
    return ops.safety_stock(ops.current_stock(t.inventory_data, t.sales_data))


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Initial stock minus units sold, never below zero."""
    t = Tables(spark, root)
    return conform(ops.current_stock(t.inventory_data, t.sales_data),
                   "product_id bigint, initial_stock bigint, units_sold bigint, current_stock bigint")


def safety_stock(spark: SparkSession, root: str, days: int = 350, factor: float = 1.5,
                 minimum: int = 15) -> DataFrame:
    """Safety stock from average daily sales, lead time and a factor."""
    t = Tables(spark, root)
    stock = ops.safety_stock(ops.current_stock(t.inventory_data, t.sales_data), days, factor,
                             minimum)
    return conform(stock, "product_id bigint, units_sold bigint, lead_time_days int, "
                          "safety_stock bigint")


def stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Capital tied up in stock."""
    t = Tables(spark, root)
    return conform(ops.stock_value(ops.current_stock(t.inventory_data, t.sales_data), t.products),
                   "products bigint, stock_units bigint, stock_value decimal(38,2)")


def product_health(spark: SparkSession, root: str) -> DataFrame:
    """Sell-through and gross margin of every product."""
    t = Tables(spark, root)
    return conform(ops.product_health(t.products, t.sales_data, t.inventory_data),
                   "product_id bigint, units_sold bigint, revenue decimal(22,2), "
                   "sell_through double, gross_margin double")


def _quadrants(t: Tables) -> DataFrame:
    return ops.product_quadrants(ops.product_health(t.products, t.sales_data, t.inventory_data))


def product_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Hit, best-seller, average or slow grade of every product."""
    return conform(_quadrants(Tables(spark, root)),
                   "product_id bigint, sell_through double, gross_margin double, grade string")


def sales_trend(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                window_days: int = 30) -> DataFrame:
    """Linear trend and next-day forecast of each product's daily units."""
    t = Tables(spark, root)
    return conform(ops.sales_trend(t.products, t.sales_data, as_of, window_days),
                   "product_id bigint, days int, mean_units double, slope double, "
                   "intercept double, r2 double, forecast_daily double")


def trend_class(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Rising, flat or falling recent sales."""
    t = Tables(spark, root)
    trend = ops.sales_trend(t.products, t.sales_data)
    return conform(ops.trend_class(trend, 30, threshold),
                   "product_id bigint, slope double, mean_units double, relative_change double, "
                   "trend string")


def replenishment_list(spark: SparkSession, root: str) -> DataFrame:
    """Products at their reorder point with the quantity to order."""
    t = Tables(spark, root)
    trend = ops.sales_trend(t.products, t.sales_data)
    return conform(ops.replenishment_list(trend, _stock(t)),
                   "product_id bigint, current_stock bigint, forecast_daily double, "
                   "lead_time_days int, safety_stock bigint, reorder_point double, order_qty bigint")


def clearance_channels(spark: SparkSession, root: str) -> DataFrame:
    """Best clearance platform for each slow product."""
    t = Tables(spark, root)
    return conform(ops.clearance_channels(_quadrants(t), t.products, t.sales_data),
                   "product_id bigint, category_id int, best_platform string, source string")


def new_products(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                 days: int = 30) -> DataFrame:
    """Products launched within the last 30 days."""
    return conform(ops.new_products(Tables(spark, root).products, as_of, days),
                   "product_id bigint, product_name string, launch_date date, "
                   "days_since_launch int")


def platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Unit share and realised price ratio per platform."""
    t = Tables(spark, root)
    return conform(ops.platform_mix(t.sales_data, t.products),
                   "platform string, units bigint, unit_share double, price_ratio double")


def lifecycle_curves(spark: SparkSession, root: str, max_age: int = 90) -> DataFrame:
    """Mean daily units by days since launch per curve type."""
    t = Tables(spark, root)
    return conform(ops.lifecycle_curves(t.products, t.sales_data, max_age),
                   "curve_type string, age_days int, products bigint, avg_units double")


def sales_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day moving average of each product's daily units."""
    return conform(ops.sales_moving_average(Tables(spark, root).sales_data),
                   "product_id bigint, sale_date date, units bigint, ma7 double")


def top_products_per_platform(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling products on each platform."""
    return conform(ops.top_products_per_platform(Tables(spark, root).sales_data, k),
                   "platform string, rank int, product_id bigint, units bigint, "
                   "revenue decimal(22,2)")


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales upload rows, units and revenue."""
    return conform(ops.sales_summary(Tables(spark, root).sales_data),
                   "sales_rows bigint, units bigint, revenue decimal(22,2)")


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left at the forecast rate, flagged when shorter than lead time."""
    t = Tables(spark, root)
    trend = ops.sales_trend(t.products, t.sales_data)
    return conform(ops.stock_cover_days(trend, _stock(t)),
                   "product_id bigint, current_stock bigint, forecast_daily double, "
                   "lead_time_days int, cover_days double, short_of_lead_time boolean")


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of sold units that came back, per product and platform."""
    return conform(ops.return_rate_by_product(Tables(spark, root).sales_data),
                   "product_id bigint, platform string, units_sold bigint, units_returned bigint, "
                   "return_rate double")


BACKTEST_FROM = tuple(dt.date(2025, month, 1) for month in range(7, 13))


def forecast_backtest(spark: SparkSession, root: str,
                      cutoffs: tuple[dt.date, ...] = BACKTEST_FROM) -> DataFrame:
    """Past forecasts against what sold over the reorder lead time, per category."""
    t = Tables(spark, root)
    return conform(ops.forecast_backtest(t.products, t.sales_data, t.inventory_data, cutoffs),
                   "cutoff date, category_id int, products bigint, forecast_units double, "
                   "actual_units bigint, bias double, abs_error double")
