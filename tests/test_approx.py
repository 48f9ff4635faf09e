"""Approximate queries stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from stridekit.operators.cleaning import counted_events, paid_orders
from stridekit.plans import operations
from stridekit.sources.tables import Tables


def test_approx_daily_uv_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.event_date: r for r in operations.approx_daily_uv(spark, root).collect()}
    exact = (counted_events(Tables(spark, root).user_behavior, "user_id", "event_date")
             .groupBy("event_date").agg(F.count("*").alias("pv"),
                                        F.count_distinct("user_id").alias("uv")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.event_date].pv == r.pv
        assert abs(got[r.event_date].uv_approx - r.uv) <= 0.05 * r.uv


def test_approx_quantiles_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.month: r for r in operations.approx_order_amount_quantiles(spark, root).collect()}
    paid = paid_orders(Tables(spark, root).shop_orders).withColumn(
        "month", F.trunc("create_time", "month"))
    by_month = {}
    for r in paid.select("month", "amount").collect():
        by_month.setdefault(r.month, []).append(r.amount)
    assert set(by_month) == set(got)
    for month, amounts in by_month.items():
        amounts.sort()
        n = len(amounts)
        assert got[month].paid_orders == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            value = getattr(got[month], col)
            ranks = [i for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
