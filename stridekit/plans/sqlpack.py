"""Jobs for everyday order, catalogue and behaviour questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridekit.operators import sqlpack as ops
from stridekit.operators.cleaning import paid_orders as _paid
from stridekit.plans import conform
from stridekit.sources.tables import Tables

ORDER_ROW = ("order_id bigint, user_id bigint, amount decimal(12,2), order_status string, "
             "create_time timestamp_ntz")


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders currently paid, shipped or completed, each in its latest state."""
    return conform(_paid(Tables(spark, root).shop_orders), ORDER_ROW)


def orders_in_range(spark: SparkSession, root: str, lo: dt.date = dt.date(2025, 1, 1),
                    hi: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Orders placed between two dates, inclusive, in their current state."""
    return conform(ops.orders_in_range(Tables(spark, root).shop_orders, lo, hi), ORDER_ROW)


def products_name_match(spark: SparkSession, root: str, term: str = "sock") -> DataFrame:
    """Products whose name contains a term, ignoring letter case."""
    return conform(ops.products_name_match(Tables(spark, root).products, term),
                   "product_id bigint, product_name string, category_id int")


def inventory_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Product name, category, price and cost attached to each stock record."""
    t = Tables(spark, root)
    return conform(ops.inventory_with_products(t.inventory_data, t.products),
                   "product_id bigint, product_name string, category_id int, "
                   "price decimal(12,2), cost decimal(12,2), initial_stock bigint, "
                   "lead_time_days int")


def units_sold_with_default(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per catalogue product, zero when never sold."""
    t = Tables(spark, root)
    return conform(ops.units_sold_with_default(t.products, t.sales_data),
                   "product_id bigint, units_sold bigint")


def co_purchased_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Orders containing each pair of different products."""
    return conform(ops.co_purchased_pairs(Tables(spark, root).order_lines),
                   "product_a bigint, product_b bigint, orders bigint")


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the order's current state, customer and product."""
    t = Tables(spark, root)
    return conform(ops.order_details(t.order_lines, t.shop_orders, t.shop_users, t.products),
                   "order_item_id bigint, order_id bigint, user_id bigint, order_status string, "
                   "create_time timestamp_ntz, registration_date date, product_id bigint, "
                   "product_name string, category_id int, quantity int, price decimal(12,2)")


def users_without_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers who never had a paid order."""
    t = Tables(spark, root)
    return conform(ops.users_without_paid_orders(t.shop_users, t.shop_orders),
                   "user_id bigint, registration_date date")


def orders_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders strictly above the mean paid amount."""
    return conform(ops.orders_above_average(Tables(spark, root).shop_orders),
                   "order_id bigint, user_id bigint, amount decimal(12,2), avg_amount double")


def carted_never_paid(spark: SparkSession, root: str) -> DataFrame:
    """User-product pairs carted but never paid for."""
    return conform(ops.carted_never_paid(Tables(spark, root).user_behavior),
                   "user_id bigint, product_id bigint, carts bigint, last_cart_time timestamp_ntz")


def spend_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Paying customers and their spend per spend tier."""
    return conform(ops.spend_tiers(Tables(spark, root).shop_orders),
                   "tier string, users bigint, total_spend decimal(22,2)")


def monthly_gmv_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid GMV with the previous month and month-on-month growth."""
    return conform(ops.monthly_gmv_growth(Tables(spark, root).shop_orders),
                   "month date, gmv decimal(22,2), prev_gmv decimal(22,2), growth double")


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows, units and revenue per product."""
    return conform(ops.sales_by_product(Tables(spark, root).sales_data),
                   "product_id bigint, sales_rows bigint, units bigint, revenue decimal(22,2)")


def frequent_buyers(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Customers with at least a minimum number of paid orders."""
    return conform(ops.frequent_buyers(Tables(spark, root).shop_orders, min_orders),
                   "user_id bigint, paid_orders bigint, total_amount decimal(22,2)")


def median_order_amount(spark: SparkSession, root: str) -> DataFrame:
    """Exact median paid amount per month."""
    return conform(ops.median_order_amount(Tables(spark, root).shop_orders),
                   "month date, paid_orders bigint, median_amount double")


def monthly_platform_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units with one column per sales platform."""
    return conform(ops.monthly_platform_pivot(Tables(spark, root).sales_data),
                   "month date, units_tmall bigint, units_jd bigint, units_dewu bigint, "
                   "units_douyin bigint, total_units bigint")


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders numbered in the order they were placed."""
    return conform(ops.order_sequence(Tables(spark, root).shop_orders),
                   "order_id bigint, user_id bigint, create_time timestamp_ntz, "
                   "order_status string, order_seq int")


def cumulative_user_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each customer's paid spend."""
    return conform(ops.cumulative_user_spend(Tables(spark, root).shop_orders),
                   "order_id bigint, user_id bigint, create_time timestamp_ntz, "
                   "amount decimal(12,2), cumulative_amount decimal(22,2)")


def next_order_gap(spark: SparkSession, root: str) -> DataFrame:
    """Days from each paid order to the customer's next paid order."""
    return conform(ops.next_order_gap(Tables(spark, root).shop_orders),
                   "order_id bigint, user_id bigint, create_time timestamp_ntz, "
                   "next_order_id bigint, days_to_next int")


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rank of products within their category."""
    t = Tables(spark, root)
    return conform(ops.product_rank_in_category(t.products, t.sales_data),
                   "product_id bigint, category_id int, revenue decimal(22,2), revenue_rank int")


def product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Readable product codes."""
    return conform(ops.product_codes(Tables(spark, root).products),
                   "product_id bigint, category_name string, product_code string")


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts rebuilt from order lines."""
    return conform(ops.order_totals(Tables(spark, root).order_lines),
                   "order_id bigint, lines bigint, priced_lines bigint, units bigint, "
                   "amount decimal(22,2)")


def tenured_users(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 15),
                  min_days: int = 180) -> DataFrame:
    """Customers registered for at least six months by a date."""
    return conform(ops.tenured_users(Tables(spark, root).shop_users, as_of, min_days),
                   "user_id bigint, registration_date date, tenure_days int")


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the operations tables, rule by rule."""
    t = Tables(spark, root)
    return conform(ops.constraint_report(t.user_behavior, t.shop_orders),
                   "table_name string, rule string, violations bigint, checked_rows bigint")


def co_purchase_lift(spark: SparkSession, root: str) -> DataFrame:
    """Support, confidence and lift of each co-purchased product pair."""
    return conform(ops.co_purchase_lift(Tables(spark, root).order_lines),
                   "product_a bigint, product_b bigint, orders bigint, support double, "
                   "confidence double, lift double")


def basket_size_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean lines, units and amount per paid order."""
    t = Tables(spark, root)
    return conform(ops.basket_size_trend(t.order_lines, t.shop_orders),
                   "month date, orders bigint, avg_lines double, avg_units double, avg_amount double")


def category_coupon_offers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Products from new categories for each paying customer's expansion coupon."""
    t = Tables(spark, root)
    return conform(ops.category_coupon_offers(t.order_lines, t.shop_orders, t.products, k),
                   "user_id bigint, offer_rank int, product_id bigint, category_id int, score bigint")
