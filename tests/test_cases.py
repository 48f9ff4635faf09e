"""Hand-computed cases on tiny tables built in the test.

All rows here are made up for the tests; ids, dates and amounts only need to
exercise the rule being checked.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stridekit.functions.ranking import exact_median, ntile_score, quintile_score
from stridekit.operators import customers as cust
from stridekit.operators import marketing as mkt
from stridekit.operators import operations as ops
from stridekit.operators import products as prod
from stridekit.operators import sqlpack
from stridekit.sources.schemas import (
    AD_CAMPAIGNS,
    ATTRIBUTION_DATA,
    INVENTORY_DATA,
    ORDER_LINES,
    PRODUCTS,
    SALES_DATA,
    SHOP_ORDERS,
    SHOP_USERS,
    USER_BEHAVIOR,
)

T = dt.datetime


def events(spark, rows):
    """rows: (id, user, action, time); platform, session and product are fixed."""
    return spark.createDataFrame(
        [(i, u, "s1", "天猫", a, 1, t) for i, u, a, t in rows], USER_BEHAVIOR)


def test_daily_traffic_counts_every_action_and_dedups_ids(spark):
    day = T(2025, 3, 1, 10)
    df = events(spark, [(1, 1, "view", day), (2, 1, " VIEW", day), (3, 1, "pay", day),
                        (3, 1, "pay", day), (4, 2, "view", day), (5, 2, "share", day)])
    row = ops.daily_traffic(df).first()
    assert (row.pv, row.uv, row.pv_per_uv) == (4, 2, 2.0)


def test_chained_funnel_ordered_needs_time_order(spark):
    df = events(spark, [(1, 1, "add_to_cart", T(2025, 3, 1, 9)), (2, 1, "view", T(2025, 3, 1, 10))])
    rows = {r.step_no: r for r in ops.chained_funnel(df).collect()}
    assert rows[2].reached_unordered == 1 and rows[2].reached_ordered == 0
    assert rows[1].reached_ordered == 1


def test_orders_from_events_pay_same_day_only(spark):
    df = events(spark, [(1, 1, "place_order", T(2025, 3, 1, 9)),
                        (2, 1, "place_order", T(2025, 3, 1, 15)),
                        (3, 1, "pay", T(2025, 3, 1, 10)),
                        (4, 2, "place_order", T(2025, 3, 1, 23, 59)),
                        (5, 2, "pay", T(2025, 3, 2, 0, 1))])
    got = {(r.user_id, r.order_time.hour): r.is_paid for r in ops.orders_from_events(df).collect()}
    assert got == {(1, 9): 1, (1, 15): 1, (2, 23): 0}


def test_quintile_and_ntile_scores(spark):
    seven = spark.createDataFrame([(i, float(i)) for i in range(1, 8)], "k long, v double")
    q = [r.s for r in quintile_score(seven, "v", "s").orderBy("v").collect()]
    n = [r.s for r in ntile_score(seven, ["v", "k"], "s").orderBy("v").collect()]
    assert q == [1, 1, 2, 3, 4, 5, 5]
    assert n == [1, 1, 2, 2, 3, 4, 5]
    ten = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 1, 2, 2, 3, 9])],
                                "k long, v double")
    assert [r.s for r in quintile_score(ten, "v", "s").orderBy("v", "k").collect()] == \
        [1, 1, 1, 1, 1, 1, 4, 4, 5, 5]


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 10.0), ("b", 2.0), ("b", 4.0)],
                               "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 3.0}


def test_chi_square_and_ztest_agree(spark):
    arms = spark.createDataFrame([(100, 20, 100, 30)],
                                 "n_a long, success_a long, n_b long, success_b long")
    chi = cust.ab_chi_square(arms).first()
    z = cust.ab_proportion_ztest(arms).first()
    assert chi.chi2 == pytest.approx(2.6667, abs=1e-4)
    assert abs(z.z) == pytest.approx(1.6330, abs=1e-4)
    assert chi.p_value == pytest.approx(0.1025, abs=1e-4)
    assert z.p_value == pytest.approx(chi.p_value, rel=1e-9)
    assert z.z ** 2 == pytest.approx(chi.chi2, rel=1e-9)


def test_category_growth_score_example(spark):
    wide = spark.createDataFrame([(1, 2, Decimal("40.00"), Decimal("60.00"))],
                                 "user_id long, categories long, socks_spend decimal(22,2), "
                                 "apparel_spend decimal(22,2)")
    row = cust.category_growth_score(wide).first()
    assert row.g_score == pytest.approx(3.2)


def test_channel_metrics_example_and_zero_clicks(spark):
    df = spark.createDataFrame(
        [(1, "抖音", "feed", dt.date(2025, 1, 1), Decimal("100"), 1000, 50, 5, Decimal("300")),
         (2, "京东", "feed", dt.date(2025, 1, 1), Decimal("100"), 1000, 0, 0, Decimal("0"))],
        AD_CAMPAIGNS)
    rows = {r.platform: r for r in mkt.channel_metrics(df).collect()}
    r = rows["抖音"]
    assert (r.ctr, r.cvr, r.cpc, r.cpa, r.roi, r.arpu) == (0.05, 0.1, 2.0, 20.0, 3.0, 60.0)
    assert rows["京东"].cpc is None and rows["京东"].cvr is None


def test_quadratic_fit_and_turning_points(spark):
    xs = [1, 2, 3, 4, 7]
    df = spark.createDataFrame(
        [(i, "天猫", None, dt.date(2025, 1, 1), Decimal(x), None, None, None,
          Decimal(-x * x + 10 * x + 5)) for i, x in enumerate(xs)], AD_CAMPAIGNS)
    fit = mkt.quadratic_response(df).first()
    assert (fit.a, fit.b, fit.c) == pytest.approx((-1, 10, 5), abs=1e-9)
    m = mkt.marginal_roi(mkt.quadratic_response(df)).first()
    assert (m.break_even_spend, m.saturation_spend) == pytest.approx((4.5, 5.0))


def test_attribution_examples(spark):
    conv = dt.date(2025, 5, 10)
    df = spark.createDataFrame(
        [(1, 7, "天猫", "京东", conv - dt.timedelta(days=7), conv),
         (2, 7, "抖音", "京东", conv, conv)], ATTRIBUTION_DATA)
    last = {r.channel: r.credit for r in mkt.last_click_attribution(df).collect()}
    decay = {r.channel: r.credit for r in mkt.time_decay_attribution(df).collect()}
    assert last == {"抖音": 1.0}
    assert decay["天猫"] == pytest.approx(1 / 3) and decay["抖音"] == pytest.approx(2 / 3)


def test_budget_reallocation_example(spark):
    metrics = spark.createDataFrame([("a", 3.0, Decimal("100.00")), ("b", 1.0, Decimal("100.00"))],
                                    "platform string, roi double, spend decimal(22,2)")
    marginal = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "platform string, marginal_roi double")
    got = {r.platform: r.budget for r in mkt.reallocate_budget(metrics, marginal, 1000).collect()}
    assert got == {"a": Decimal("650.00"), "b": Decimal("350.00")}


def test_conversion_on_as_of_date_not_yet_happened(spark):
    df = spark.createDataFrame([(1, 1, "天猫", "天猫", dt.date(2026, 1, 1), dt.date(2026, 1, 15))],
                               ATTRIBUTION_DATA)
    row = mkt.conversion_lag(df).first()
    assert row.conversion_time is None and row.lag_days is None


def test_stock_rules(spark):
    inv = spark.createDataFrame([(1, 300, 7), (2, 100, 7), (3, None, 7)], INVENTORY_DATA)
    sales = spark.createDataFrame([(1, 1, "天猫", dt.date(2025, 1, 1), 450, Decimal("1")),
                                   (2, 2, "天猫", dt.date(2025, 1, 1), 700, Decimal("1"))],
                                  SALES_DATA)
    stock = {r.product_id: r for r in prod.safety_stock(prod.current_stock(inv, sales)).collect()}
    assert stock[1].current_stock == 0
    assert stock[2].safety_stock == 21
    assert stock[3].current_stock is None and stock[3].safety_stock == 15


def test_sales_trend_fills_gaps_with_zero(spark):
    products = spark.createDataFrame(
        [(1, "sock", 1, Decimal("10"), Decimal("5"), None, "hot")], PRODUCTS)
    sales = spark.createDataFrame([(1, 1, "天猫", dt.date(2026, 1, 12), 2, Decimal("1")),
                                   (2, 1, "天猫", dt.date(2026, 1, 14), 4, Decimal("1"))],
                                  SALES_DATA)
    row = prod.sales_trend(products, sales, as_of=dt.date(2026, 1, 15), window_days=3).first()
    assert row.days == 3
    assert (row.slope, row.intercept) == pytest.approx((1.0, 1.0))
    assert row.forecast_daily == pytest.approx(4.0)


def test_replenishment_example(spark):
    trend = spark.createDataFrame([(1, 10.0)], "product_id long, forecast_daily double")
    stock = spark.createDataFrame([(1, 60, 5, 20)], "product_id long, current_stock long, "
                                                    "lead_time_days int, safety_stock long")
    row = prod.replenishment_list(trend, stock).first()
    assert row.reorder_point == 70.0 and row.order_qty == 10


def campaigns(spark, rows):
    """rows: (platform, spend, revenue) of made-up campaign days."""
    return spark.createDataFrame(
        [(i, p, "搜索广告", dt.date(2025, 1, 1), Decimal(x), 10, 5, 1, Decimal(y))
         for i, (p, x, y) in enumerate(rows)], AD_CAMPAIGNS)


def test_thin_platforms_have_no_fit_and_stop_nothing(spark):
    df = campaigns(spark, [("京东", "1.00", "2.00"), ("京东", "3.00", "5.00"), ("天猫", "0.00", "0.00")])
    fit = mkt.quadratic_response(df)
    assert all((r.a, r.b, r.c) == (None, None, None) for r in fit.collect())
    assert {r.platform: r.coef_a is None for r in mkt.log_response(df).collect()} == {"京东": False, "天猫": True}
    free = campaigns(spark, [("京东", "1.00", "0.00"), ("天猫", "2.00", "0.00")])
    plan = mkt.reallocate_budget(mkt.channel_metrics(free), mkt.marginal_roi(mkt.quadratic_response(free)))
    assert [r.budget for r in plan.collect()] == [None, None]


def test_arms_without_rows_count_zero(spark):
    empty = spark.createDataFrame([], "grp string, bought boolean")
    arms = cust.outcome_arms(empty, F.col("grp") == "coupon", F.col("grp") == "control", F.col("bought"))
    assert tuple(arms.first()) == (0, 0, 0, 0)
    rows = spark.createDataFrame([("coupon", True), ("coupon", False), ("control", None), ("other", True)], empty.schema)
    arms = cust.outcome_arms(rows, F.col("grp") == "coupon", F.col("grp") == "control", F.col("bought"))
    assert tuple(arms.first()) == (2, 1, 1, 0)


def test_old_cohorts_keep_all_their_months(spark):
    users = spark.createDataFrame([(1, dt.date(2021, 6, 5), "女", 30)], SHOP_USERS)
    orders = spark.createDataFrame([(1, 1, Decimal("5.00"), "paid", T(2025, 6, 1), T(2025, 6, 1))], SHOP_ORDERS)
    row = cust.cohort_retention(users, orders).first()
    assert (row.months_since, row.active_users, row.retention) == (48, 1, 1.0)


def test_attribution_window_has_exact_edges(spark):
    bought = dt.date(2025, 3, 2)
    for shift in range(0, 33, 8):  # the window's edges meet block borders at different places
        day = bought + dt.timedelta(shift)
        rows = [(i, 1, channel, "天猫", day - dt.timedelta(before), day)
                for i, (channel, before) in enumerate([("京东", 31), ("抖音", 30), ("得物", 0), ("天猫", -1)])]
        touches = spark.createDataFrame(rows, ATTRIBUTION_DATA)
        assert {r.channel: r.credit for r in mkt.last_click_attribution(touches).collect()} == {"得物": 1.0}
        credit = {r.channel: r.credit for r in mkt.time_decay_attribution(touches, half_life=30).collect()}
        assert credit == pytest.approx({"抖音": 1 / 3, "得物": 2 / 3})


def test_order_merge_goes_on_in_its_folder(spark, tmp_path):
    from stridekit.plans.loading import upsert_order_state

    feeds = [[(1, 7, "5.00", "unpaid", 1), (2, 7, "6.00", "paid", 3)], [(1, 7, "4.00", "paid", 2), (2, 7, "6.00", "unpaid", 1)]]
    for name, rows in zip(("first", "second"), feeds, strict=True):
        spark.createDataFrame([(o, u, Decimal(a), s, T(2025, 1, 1), T(2025, 1, d)) for o, u, a, s, d in rows],
                              SHOP_ORDERS).write.parquet(f"{tmp_path}/{name}/shop_orders.parquet")
    for name in ("first", "second", "first"):
        got = upsert_order_state(spark, f"{tmp_path}/{name}", batches=2, folder=f"{tmp_path}/table")
    assert {r.order_id: (r.order_status, r.amount) for r in got.collect()} == {
        1: ("paid", Decimal("4.00")), 2: ("paid", Decimal("6.00"))}


def test_repurchase_needs_no_sort(spark):
    orders = spark.createDataFrame([(1, 1, Decimal("5.00"), "paid", T(2025, 6, 1), T(2025, 6, 1))], SHOP_ORDERS)
    plan = ops.repurchase_rate(orders)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan


def test_forecasts_meet_what_sold_in_the_lead_time(spark):
    products = spark.createDataFrame(
        [(i, "sock", 1, Decimal("10"), Decimal("5"), None, "hot") for i in (1, 2)], PRODUCTS)
    inventory = spark.createDataFrame([(1, 100, 2), (2, 100, 0)], INVENTORY_DATA)
    first = dt.date(2025, 7, 1)
    days = [(n, 5) for n in range(-30, 0)] + [(0, 8), (1, None), (1, 12), (2, 1000)]
    sales = spark.createDataFrame([(i, 1, "天猫", first + dt.timedelta(n), units, Decimal("1"))
                                   for i, (n, units) in enumerate(days)], SALES_DATA)
    row = prod.forecast_backtest(products, sales, inventory, [first]).first()
    assert (row.products, row.actual_units) == (1, 20)
    assert (row.forecast_units, row.bias, row.abs_error) == pytest.approx((10.0, -0.5, 0.5))


def test_customers_move_between_segments(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    at = [[(1, "growing"), (2, "growing")], [(1, "growing"), (2, "churn risk")],
          [(1, "growing"), (2, "churn risk"), (3, "high value")]]
    moved = cust.segment_migration({d: spark.createDataFrame(rows, "user_id long, segment string")
                                    for d, rows in zip(days, at, strict=True)})
    assert {tuple(r) for r in moved.collect()} == {
        (days[0], days[1], "growing", "growing", 1, 0.5), (days[0], days[1], "growing", "churn risk", 1, 0.5),
        (days[1], days[2], "growing", "growing", 1, 1.0), (days[1], days[2], "churn risk", "churn risk", 1, 1.0),
        (days[1], days[2], None, "high value", 1, 1.0)}


def test_segments_add_up_to_the_cockpit(spark, data_root):
    from stridekit.plans import diagnosis

    for scale in ("sf0.001", "odd"):
        rows = diagnosis.kpi_breakdown_by_segment(spark, f"{data_root}/{scale}").collect()
        board = {r.kpi: r.value for r in diagnosis.kpi_cockpit(spark, f"{data_root}/{scale}").collect()}
        assert len({(r.segment, r.kpi) for r in rows}) == len(rows) == 20
        for kpi in ("gmv", "paid_orders"):
            assert sum(r.value for r in rows if r.kpi == kpi) == pytest.approx(board[kpi])
            assert sum(r.share for r in rows if r.kpi == kpi) == pytest.approx(1)


def test_coupon_offers_move_candidates_once(spark, capsys):
    day, price = T(2025, 3, 1), Decimal("9.90")
    baskets = {1: (1, 2, 3), 2: (1, 3), 3: (2, 3), 4: (1, 2)}  # 1 and 2 are of one category
    lines = spark.createDataFrame([(10 * o + p, o, p, 1, price) for o, ps in baskets.items() for p in ps], ORDER_LINES)
    orders = spark.createDataFrame([(o, 7 if o == 4 else 8, price, "paid" if o in (1, 4) else "cancelled", day, day) for o in baskets],
                                   SHOP_ORDERS)
    kinds = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "product_id long, category_id int")
    offers = sqlpack.category_coupon_offers(lines, orders, kinds)
    assert [(r.user_id, r.offer_rank, r.product_id, r.category_id, r.score) for r in offers.collect()] == [(7, 1, 3, 6, 4)]
    offers.explain()
    # Candidates go to their customer, and stay there to be summed, filtered and ranked.
    assert not re.search(r"hashpartitioning\(user_id#\w+, (product|category)_id", capsys.readouterr().out)
