"""Everyday order, catalogue and behaviour questions: filters, joins, subqueries,
grouping, pivots and per-customer sequences.

Per-customer sequences (order numbers, running spend, next order) use exact
distributed prefix sums instead of a window partitioned by customer, so one
very active account (a reseller, a crawler) is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import (
    ACTIONS,
    CATEGORY_NAMES,
    ORDER_STATUSES,
    PLATFORMS,
    clean_text,
    label_by_rules,
    month_start,
    ratio,
)
from stridekit.functions.ranking import exact_median, ordered_prefix
from stridekit.operators.cleaning import counted_events, current_orders, paid_orders


def orders_in_range(orders: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Orders in their current state whose create date lies in [lo, hi]."""
    d = F.to_date("create_time")
    return current_orders(orders).where(d.between(F.lit(lo), F.lit(hi)))


def products_name_match(products: DataFrame, term: str) -> DataFrame:
    """Products whose name contains ``term``, ignoring letter case only."""
    return products.where(F.lower("product_name").contains(term.lower()))


def inventory_with_products(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock records joined to their product (inner join on product_id)."""
    return inventory.join(products, "product_id", "inner")


def units_sold(sales: DataFrame) -> DataFrame:
    """Units per product over every sales row (nulls skipped, returns included)."""
    return sales.groupBy("product_id").agg(F.sum("sales_volume").alias("units_sold"))


def units_sold_with_default(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold per catalogue product, 0 for products that never sold.

    Sales are aggregated to one row per product before the join, so the join
    moves at most one row per product from the fact side.
    """
    return (products.select("product_id").join(units_sold(sales), "product_id", "left")
            .select("product_id", F.coalesce("units_sold", F.lit(0)).alias("units_sold")))


def co_purchased_pairs(lines: DataFrame) -> DataFrame:
    """Orders containing each pair of different products (product_a < product_b).

    Each order's distinct products are self-joined on order_id; the pair
    counts are combined map-side before the shuffle on the pair.
    """
    basket = lines.select("order_id", "product_id").distinct()
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))


def order_details(lines: DataFrame, orders: DataFrame, users: DataFrame,
                  products: DataFrame) -> DataFrame:
    """One row per order line of a known order, with order, customer and product."""
    cur = current_orders(orders).select("order_id", "user_id", "order_status", "create_time")
    return (lines.join(cur, "order_id", "inner")
            .join(users.select("user_id", "registration_date"), "user_id", "left")
            .join(products.select("product_id", "product_name", "category_id"),
                  "product_id", "left"))


def users_without_paid_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no paid order (anti-join)."""
    buyers = paid_orders(orders).select("user_id")
    return users.join(buyers, "user_id", "left_anti").select("user_id", "registration_date")


def orders_above_average(orders: DataFrame) -> DataFrame:
    """Paid orders strictly above the mean paid amount (scalar subquery)."""
    paid = paid_orders(orders)
    spark = orders.sparkSession
    return spark.sql(
        "SELECT order_id, user_id, amount, "
        "(SELECT avg(CAST(amount AS DOUBLE)) FROM {paid}) AS avg_amount "
        "FROM {paid} WHERE amount > (SELECT avg(CAST(amount AS DOUBLE)) FROM {paid})",
        paid=paid)


def carted_never_paid(events: DataFrame) -> DataFrame:
    """User-product pairs added to cart but never paid for (NOT EXISTS)."""
    ev = counted_events(events, "user_id", "product_id", "action", "create_time")
    carts = (ev.where(F.col("action") == "add_to_cart").groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("carts"), F.max("create_time").alias("last_cart_time")))
    pays = ev.where(F.col("action") == "pay").select("user_id", "product_id").distinct()
    return carts.join(pays, ["user_id", "product_id"], "left_anti")


def spend_tiers(orders: DataFrame, high: float = 2000, mid: float = 500) -> DataFrame:
    """Customers and spend per spend tier, as a CTE over paid orders."""
    return orders.sparkSession.sql(
        """WITH spend AS (SELECT user_id, sum(amount) AS spend FROM {paid} GROUP BY user_id),
           tiered AS (SELECT CASE WHEN spend >= {high} THEN 'high'
                                  WHEN spend >= {mid} THEN 'mid' ELSE 'low' END AS tier, spend
                      FROM spend)
           SELECT tier, count(*) AS users, sum(spend) AS total_spend FROM tiered GROUP BY tier""",
        paid=paid_orders(orders), high=high, mid=mid)


def monthly_gmv(orders: DataFrame) -> DataFrame:
    return (paid_orders(orders).groupBy(month_start("create_time").alias("month"))
            .agg(F.sum("amount").alias("gmv")))


def monthly_gmv_growth(orders: DataFrame) -> DataFrame:
    """Monthly paid GMV, the previous calendar month's GMV and growth."""
    return orders.sparkSession.sql(
        """WITH m AS (SELECT * FROM {gmv}),
           joined AS (SELECT m.month, m.gmv, p.gmv AS prev_gmv
                      FROM m LEFT JOIN m p ON p.month = add_months(m.month, -1))
           SELECT month, gmv, prev_gmv,
                  CASE WHEN prev_gmv <> 0 THEN CAST(gmv AS DOUBLE) / CAST(prev_gmv AS DOUBLE) - 1 END
                    AS growth
           FROM joined""",
        gmv=monthly_gmv(orders))


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Upload rows, units and revenue per product over every sales row."""
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("sales_volume").alias("units"),
        F.sum("sales_amount").alias("revenue"))


def frequent_buyers(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Customers with at least ``min_orders`` paid orders (HAVING)."""
    return (paid_orders(orders).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("paid_orders"), F.sum("amount").alias("total_amount"))
            .where(F.col("paid_orders") >= min_orders))


def median_order_amount(orders: DataFrame) -> DataFrame:
    """Exact median paid amount per month."""
    paid = paid_orders(orders).withColumn("month", month_start("create_time"))
    return exact_median(paid, ["month"], "amount", out="median_amount",
                        count_out="paid_orders")


def monthly_platform_pivot(sales: DataFrame) -> DataFrame:
    """Monthly units with one column per platform and a total over all rows."""
    names = ["units_tmall", "units_jd", "units_dewu", "units_douyin"]
    p = clean_text("platform")
    return sales.groupBy(month_start("sale_date").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(p == plat, F.col("sales_volume"))), F.lit(0)).alias(n)
          for plat, n in zip(PLATFORMS, names)],
        F.sum("sales_volume").alias("total_units"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Each customer's orders numbered 1, 2, ... by create_time, then order_id."""
    cur = current_orders(orders).select("order_id", "user_id", "create_time", "order_status")
    seq = ordered_prefix(cur, ["create_time", "order_id"], out="_pos", group_cols=["user_id"])
    return seq.withColumn("order_seq", F.col("_pos") + 1)


def cumulative_user_spend(orders: DataFrame) -> DataFrame:
    """Running total of each customer's paid spend, order by order."""
    paid = paid_orders(orders).select("order_id", "user_id", "create_time", "amount")
    run = ordered_prefix(paid, ["create_time", "order_id"], weight="amount", out="_before",
                         group_cols=["user_id"])
    return run.withColumn("cumulative_amount", F.col("_before") + F.col("amount"))


def next_order_gap(orders: DataFrame) -> DataFrame:
    """Days from each paid order to the same customer's next paid order."""
    return gaps_to_next(paid_orders(orders))


def gaps_to_next(paid: DataFrame) -> DataFrame:
    """The customer's next order and the days until it, for one row per order.

    Orders are numbered per customer, then joined to the order numbered one
    higher: the join key (user, number) is unique, so no customer is skewed.
    """
    seq = ordered_prefix(paid.select("order_id", "user_id", "create_time"), ["create_time", "order_id"],
                         out="_pos", group_cols=["user_id"])
    nxt = seq.select("user_id", (F.col("_pos") - 1).alias("_pos"),
                     F.col("order_id").alias("next_order_id"),
                     F.col("create_time").alias("_next_time"))
    return (seq.join(nxt, ["user_id", "_pos"], "left")
            .withColumn("days_to_next", F.datediff(F.to_date("_next_time"),
                                                   F.to_date("create_time"))))


def product_rank_in_category(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue rank within category; ties share a rank and leave a gap.

    The catalogue has a bounded size, so a window per category is fine here.
    """
    revenue = sales.groupBy("product_id").agg(F.sum("sales_amount").alias("revenue"))
    prod = (products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
            .join(revenue, "product_id", "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)"))))
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc())
    return prod.withColumn("revenue_rank", F.rank().over(w))


def product_codes(products: DataFrame) -> DataFrame:
    """Category name plus the product id zero-padded to at least three digits."""
    name = label_by_rules([(F.col("category_id") == k, v) for k, v in CATEGORY_NAMES.items()],
                          "other")
    return products.select("product_id", name.alias("category_name")).withColumn(
        "product_code", F.format_string("%s-%03d", F.col("category_name"), F.col("product_id")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Order amount rebuilt from lines: sum of price x quantity (null quantity = 1)."""
    qty = F.coalesce("quantity", F.lit(1))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("price").alias("priced_lines"),
        F.sum(qty).alias("units"), F.sum(F.col("price") * qty).alias("amount"))


def tenured_users(users: DataFrame, as_of: dt.date, min_days: int = 180) -> DataFrame:
    """Customers registered at least ``min_days`` before ``as_of``."""
    tenure = F.datediff(F.lit(as_of), F.col("registration_date"))
    return (users.select("user_id", "registration_date", tenure.alias("tenure_days"))
            .where(F.col("tenure_days") >= min_days))


def constraint_report(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Violations of the operations tables' declared constraints, rule by rule.

    One aggregate pass per table counts every rule at once; uniqueness uses an
    exact distinct count of the key.
    """
    def report(df, table, not_null, enum_col, enum_values, enum_rule, key, key_rule):
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
        aggs.append(F.count_if(F.col(enum_col).isNotNull() & ~F.col(enum_col).isin(*enum_values))
                    .alias(enum_rule))
        aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias(key_rule))
        aggs.append(F.count(F.lit(1)).alias("checked_rows"))
        rules = [f"not_null_{c}" for c in not_null] + [enum_rule, key_rule]
        counts = df.agg(*aggs)
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.col(r).cast("long").alias("violations"),
                     F.col("checked_rows").alias("checked_rows"))
            for r in rules])).alias("r")).select("r.*")

    ev = report(events, "user_behavior", ["id", "user_id", "action", "product_id", "create_time"],
                "action", ACTIONS, "action_in_set", "id", "unique_id")
    od = report(orders, "shop_orders",
                ["order_id", "user_id", "amount", "order_status", "create_time"],
                "order_status", ORDER_STATUSES, "status_in_set", "order_id", "unique_order_id")
    return ev.unionByName(od)


def co_purchase_lift(lines: DataFrame) -> DataFrame:
    """Cross-selling strength of each co-purchased pair.

    support = share of orders holding both; confidence = share of product_a's
    orders that also hold product_b; lift = observed over expected co-occurrence
    if the two were bought independently.
    """
    basket = lines.select("order_id", "product_id").distinct()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = basket.agg(F.count_distinct("order_id")).scalar()
    pairs = co_purchased_pairs(lines)
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_na"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders",
                    ratio("orders", total).alias("support"),
                    ratio("orders", "_na").alias("confidence"),
                    ratio(F.col("orders").cast("double") * total, F.col("_na").cast("double") * F.col("_nb")).alias("lift")))


def basket_size_trend(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean lines, units and amount per paid order with lines, by month of the order."""
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("quantity", F.lit(1))).alias("units"))
    return (paid_orders(orders).select("order_id", "create_time", "amount").join(baskets, "order_id")
            .groupBy(month_start("create_time").alias("month")).agg(
                F.count(F.lit(1)).alias("orders"), F.avg("lines").alias("avg_lines"),
                F.avg("units").alias("avg_units"), F.avg(F.col("amount").cast("double")).alias("avg_amount")))


def category_coupon_offers(lines: DataFrame, orders: DataFrame, products: DataFrame,
                           k: int = 3) -> DataFrame:
    """Per customer, the ``k`` products of categories they never bought that most often
    share an order with the products they own (ties: smallest product id).

    A customer's candidates are at most the catalogue, so the ranking window stays small
    also for a reseller. All candidates move once, to their customer, and those of known
    categories not at all.
    """
    kinds = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id").distinct()
    owned = (lines.select("order_id", F.col("product_id").alias("owned_id"))
             .join(paid_orders(orders).select("order_id", "user_id"), "order_id")
             .join(kinds.toDF("owned_id", "_kind"), "owned_id", "left")
             .groupBy("user_id").agg(F.collect_set("owned_id").alias("_ids"), F.collect_set("_kind").alias("_known"))
             .select("user_id", "_known", F.explode("_ids").alias("owned_id")))
    pairs = co_purchased_pairs(lines)
    either = pairs.toDF("owned_id", "product_id", "orders").unionByName(
        pairs.toDF("product_id", "owned_id", "orders"))
    known = F.col("user_id").isNotNull() & F.array_contains("_known", F.col("category_id"))
    scores = (owned.join(either.join(kinds, "product_id"), "owned_id").where(~known)
              .select("user_id", "product_id", "category_id", "orders").repartition("user_id")
              .groupBy("user_id", "product_id", "category_id").agg(F.sum("orders").alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= k)
