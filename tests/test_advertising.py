"""Budgets, journeys and experiments on tiny tables made up for the tests."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stridekit.operators import experiments, journeys
from stridekit.operators import marketing as mkt
from stridekit.plans import marketing as jobs
from stridekit.sources.schemas import AD_CAMPAIGNS, ATTRIBUTION_DATA, EXPERIMENT_USERS
from stridekit.sources.tables import Tables

# Upper 5 % and other points of the chi-square distribution, from published tables.
TAIL = {1: (3.841, 0.05), 2: (5.991, 0.05), 3: (7.815, 0.05), 4: (9.488, 0.05), 5: (11.070, 0.05),
        6: (16.812, 0.01), 7: (18.475, 0.01), 8: (3.490, 0.90), 9: (14.684, 0.10), 10: (29.588, 0.001)}


def test_chi_square_tail_matches_published_tables(spark):
    rows = spark.createDataFrame([(k, x) for k, (x, _) in TAIL.items()] + [(3, 0.0), (1, None), (0, 1.0)], "k int, x double")
    got = {(r.k, r.x): r.p for r in rows.withColumn("p", experiments.chi_square_tail(F.col("x"), F.col("k"))).collect()}
    assert {k: got[k, x] for k, (x, _) in TAIL.items()} == pytest.approx({k: p for k, (_, p) in TAIL.items()}, rel=0.002)
    assert got[3, 0.0] == pytest.approx(1) and got[1, None] is None and got[0, 1.0] is None


def campaigns(spark, revenue):
    """Two campaigns per platform, spending 100 and 300 and earning ``revenue`` times ln(spend + 1)."""
    rows = [(10 * i + k, name, "feed", dt.date(2025, 5, 1), None, 1, 1, 1, None)
            for i, name in enumerate(revenue) for k in (0, 1)]
    spend = F.when(F.col("campaign_id") % 10 == 0, 100).otherwise(300)
    factor = F.create_map(*itertools.chain(*((F.lit(k), F.lit(v)) for k, v in revenue.items())))[F.col("platform")]
    return spark.createDataFrame(rows, AD_CAMPAIGNS).withColumns(
        {"spend": spend.cast("decimal(12,2)"), "revenue": (factor * F.log1p(spend)).cast("decimal(12,2)")})


def test_no_shift_of_the_budget_raises_the_forecast(spark):
    curves = {"A": 900.0, "B": 500.0, "C": 60.0, "D": 0.5, "E": -3.0}
    rows = {r.platform: r for r in mkt.optimal_ad_budget(campaigns(spark, curves), 600).collect()}
    budget = {k: r.budget for k, r in rows.items()}
    assert sum(budget.values()) == pytest.approx(600) and min(budget.values()) >= 0 and budget["E"] == budget["D"] == 0

    def forecast(parts):
        return sum(2 * max(curves[k], 0) * math.log(b / 2 + 1) for k, b in parts.items())

    best = forecast(budget)
    for k, m in itertools.permutations(curves, 2):
        for step in (0.5, 5, 50):
            if budget[k] >= step:
                assert forecast(budget | {k: budget[k] - step, m: budget[m] + step}) < best
    none = mkt.optimal_ad_budget(campaigns(spark, {"A": -1.0})).first()
    assert none.budget is None and none.forecast_new is None and none.forecast_now < 0


def touches(spark, rows):
    """rows: (user, channel, day, conversion day or None), ids in order."""
    day = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(60)]
    return spark.createDataFrame([(i, u, c, "京东", day[d], None if v is None else day[v]) for i, (u, c, d, v) in enumerate(rows)],
                                 ATTRIBUTION_DATA)


def effects(spark, rows):
    return {r.channel: r for r in journeys.removal_effects(journeys.journey_steps(touches(spark, rows))).collect()}


def test_removal_effects_of_two_and_three_channels(spark):
    # A-bought, A-B-lost, B-bought.
    got = effects(spark, [(1, "A", 0, 3), (2, "A", 1, None), (2, "B", 2, None), (3, "B ", 1, 9)])
    assert {k: (r.removal_effect, r.credit) for k, r in got.items()} == {
        "A": pytest.approx((0.75, 1.2)), "B": pytest.approx((0.5, 0.8))}
    # A-B-bought, A-C-lost, C-bought: P = 2/3 (1/2 + 1/2 1/2) + 1/3 1/2 = 2/3. Without A 1/6,
    # without B 2/3 1/4 + 1/6 = 1/3, without C 1/3.
    got = effects(spark, [(1, "A", 0, 3), (1, "B", 1, 3), (2, "A", 0, None), (2, "C", 1, None), (3, "C", 0, 0)])
    assert {k: r.removal_effect for k, r in got.items()} == pytest.approx({"A": 0.75, "B": 0.5, "C": 0.5})
    assert sum(r.credit for r in got.values()) == pytest.approx(2)


def test_removal_effects_without_purchases(spark):
    assert [(r.channel, r.credit) for r in effects(spark, [(1, "A", 0, None)]).values()] == [("A", None)]
    assert effects(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_credits_add_up(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    credits = jobs.removal_effect_attribution(spark, root).agg(F.sum("credit")).first()[0]
    assert credits == pytest.approx(jobs.last_click_attribution(spark, root).agg(F.sum("credit")).first()[0])
    amount = Tables(spark, root).ad_conversions.agg(F.sum("amount")).first()[0]
    got = jobs.revenue_attribution(spark, root).agg(F.sum("last_click_revenue"), F.sum("time_decay_revenue")).first()
    assert got[0] == amount and got[1] == pytest.approx(float(amount))


def test_experiment_counts_first_arms_and_orders_in_time(spark):
    day = [dt.datetime(2025, 3, 1) + dt.timedelta(i) for i in range(40)]
    enrolled = [(1, 1, 1, "control", day[0]), (2, 1, 1, "coupon", day[1]), (3, 1, 2, " Coupon", day[0]), (4, 1, 3, "coupon ", day[0]),
                (5, 1, 4, None, day[0]), (6, 1, 5, "control", day[0]), (7, 2, 1, "winback", day[0]), (8, 1, 2, "control", day[0])]
    orders = [(1, 2, 5, "paid", day[13], day[14]), (2, 3, 5, "paid", day[14], day[15]), (3, 1, 5, "paid", day[2], day[2]),
              (3, 1, 5, "cancelled", day[2], day[3])]
    got = experiments.experiment_report(spark.createDataFrame(enrolled, EXPERIMENT_USERS),
                                        spark.createDataFrame(orders, "order_id long, user_id long, amount int, order_status string, "
                                                              "create_time timestamp_ntz, update_time timestamp_ntz"))
    rows = {(r.experiment_id, r.arm): r for r in got.collect()}
    assert {k: (r.users, r.conversions) for k, r in rows.items()} == {(1, "control"): (2, 0), (1, "coupon"): (2, 1), (2, "winback"): (1, 0)}
    # Pooled rate 1/4: z = 0.5 / sqrt(3/16), and chi-square is its square.
    coupon, control = rows[1, "coupon"], rows[1, "control"]
    assert (coupon.uplift, coupon.z, coupon.chi2) == pytest.approx((0.5, 1.1547, 1.3333), abs=1e-4)
    assert (coupon.p_value, coupon.chi2_p_value, coupon.significant) == (0.2482, 0.2482, False)
    assert (control.uplift, control.z, control.p_value, control.significant, control.chi2) == (None, None, None, None, coupon.chi2)
    assert rows[2, "winback"].z is None and rows[2, "winback"].chi2 is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_experiment_report_equals_plain_counting(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t, first, state, orders = Tables(spark, root), {}, {}, defaultdict(list)
    for r in sorted(t.experiment_users.collect(), key=lambda r: (r.assigned_time, r.assignment_id)):
        if r.arm and r.arm.strip():
            first.setdefault((r.experiment_id, r.user_id), (r.arm.strip().lower(), r.assigned_time))
    for r in t.shop_orders.collect():
        state[r.order_id] = max(state.get(r.order_id, r), r, key=lambda x: x.update_time)
    for r in state.values():
        if r.order_status in ("paid", "shipped", "completed"):
            orders[r.user_id].append(r.create_time)
    counts = defaultdict(lambda: [0, 0])
    for (experiment, user), (arm, time) in first.items():
        counts[experiment, arm][0] += 1
        counts[experiment, arm][1] += any(time <= o < time + dt.timedelta(14) for o in orders[user])
    got = {(r.experiment_id, r.arm): r for r in jobs.experiment_report(spark, root).collect()}
    assert {k: [r.users, r.conversions] for k, r in got.items()} == dict(counts)
    for (experiment, arm), r in got.items():
        n, x = map(sum, zip(*(v for k, v in counts.items() if k[0] == experiment), strict=True))
        if 0 < x < n and sum(k[0] == experiment for k in counts) > 1:
            chi2 = sum((c - a * x / n) ** 2 / (a * x / n * (1 - x / n)) for (e, _), (a, c) in counts.items() if e == experiment)
            assert r.chi2 == pytest.approx(chi2)
        if r.z is not None:
            assert r.p_value == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)), abs=6e-5)
