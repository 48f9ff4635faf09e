"""Stockouts, visitors, lookups, revenue causes and reorder times.

Rows that aren't read from the sample tables are made up for the tests.
"""

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stridekit.operators import customers, diagnosis, products, visitors
from stridekit.operators.operations import valid_events
from stridekit.plans import operations, studies
from stridekit.plans import streams as jobs
from stridekit.sources.schemas import INVENTORY_DATA, PRODUCTS, SALES_DATA, USER_BEHAVIOR
from stridekit.sources.tables import Tables
from stridekit.streaming import stockouts

DAY = [dt.date(2025, 3, 1) + dt.timedelta(i) for i in range(60)]


def sales(spark, rows, first=0):
    """rows: (product, platform, day, units, amount)."""
    return spark.createDataFrame([(first + i, p, f, DAY[d], n, None if a is None else a) for i, (p, f, d, n, a) in enumerate(rows)],
                                 "id long, product_id long, platform string, sale_date date, sales_volume long, sales_amount int"
                                 ).withColumn("sales_amount", F.col("sales_amount").cast("decimal(12,2)"))


def test_returns_do_not_undo_a_stockout(spark):
    inventory = spark.createDataFrame([(1, 10, 7), (2, 10, 7), (3, None, 7), (4, 5, 7)], INVENTORY_DATA)
    units = products.daily_units(sales(spark, [(1, "京东", 1, 6, 1), (1, "天猫", 2, 5, 1), (1, "京东", 3, -3, -1), (2, "京东", 1, 9, 1),
                                               (3, "京东", 1, 9, 1), (4, "京东", 1, 9, 1), (4, "得物", 1, -5, 1), (4, "得物", 5, None, 1)]))
    assert [tuple(r) for r in products.stockout_days(units, inventory).collect()] == [(1, DAY[2], 11)]


@pytest.mark.parametrize("compact_every", [2, 20])
def test_stockout_stream_survives_splits_stops_and_replays(spark, data_root, compact_every):
    t = Tables(spark, f"{data_root}/odd")
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    parts = [t.sales_data.where(F.pmod(F.xxhash64("id"), F.lit(5)) == i) for i in range(5)]
    for turn in (parts[:3], parts[3:]):
        for part in turn:
            part.coalesce(1).write.mode("append").parquet(landing)
        got = stockouts.stream_stockouts(spark, landing, t.inventory_data, state, 1, compact_every)
        want = products.stockout_days(products.daily_units(spark.read.schema(SALES_DATA).parquet(landing)), t.inventory_data)
        assert sorted(got.collect()) == sorted(want.collect())
    # The last batch is applied again, as after a stop before it was noted as done.
    units = stockouts.DailyUnits(spark, state)
    before, last = sorted(units.current().collect()), spark.read.parquet(f"{state}/daily_units/log").agg(F.max("batch_id")).first()[0]
    again = spark.read.parquet(f"{state}/daily_units/log").where(F.col("batch_id") == last)
    units.append(again.withColumnRenamed("units", "sales_volume"), last)
    assert sorted(units.current().collect()) == before


def test_stockout_job_equals_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    t = Tables(spark, root)
    want = products.stockout_days(products.daily_units(t.sales_data), t.inventory_data)
    assert sorted(jobs.stream_stockouts(spark, root).collect()) == sorted(want.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitors_kept_and_lost_are_close_to_exact(spark, data_root, scale):
    root, seen = f"{data_root}/{scale}", defaultdict(set)
    for r in valid_events(Tables(spark, root).user_behavior).select("event_date", F.trim("platform").alias("p"), "user_id").distinct().collect():
        for platform in (r.p, "all"):
            seen[r.event_date.replace(day=1), platform].add(r.user_id)
    got = {(r.month, r.platform): r for r in operations.visitor_retention_summaries(spark, root).collect()}
    assert got.keys() == seen.keys()
    for (month, platform), r in got.items():
        now, before = seen[month, platform], seen.get(((month - dt.timedelta(1)).replace(day=1), platform), set())
        allowed = 0.05 * len(now | before)
        for estimate, exact in ((r.visitors, now), (r.retained, now & before), (r.lost, before - now)):
            assert abs(estimate - len(exact)) <= allowed


def test_small_sketches_answer_any_range_and_ignore_repeats(spark):
    start = dt.datetime(2025, 1, 1)
    events = spark.range(60_000).select(
        "id", (F.col("id") % 20_000).alias("user_id"), F.lit("京东").alias("platform"), F.lit("view").alias("action"),
        (F.lit(start) + F.make_dt_interval(F.floor(F.col("id") / 10_000).cast("int"))).cast("timestamp_ntz").alias("create_time"))
    days = visitors.daily_summaries(events, 12)
    twice = days.unionByName(visitors.daily_summaries(events.where("id % 3 = 0"), 12))
    for table in (days, twice):
        row = visitors.period_summaries(table.where("event_date >= '2025-01-02'"), F.lit("range"), 12).where("platform = '京东'")
        n = row.select(F.theta_sketch_estimate("visitors")).first()[0]
        assert n == pytest.approx(20_000, rel=0.06)
    assert days.agg(F.max(F.octet_length("visitors"))).first()[0] < 70_000


def test_lookup_layout_keeps_rows_and_skips_files(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    rows = {r.column_name: r for r in studies.write_lookup_layout(spark, root, files=32, out_root=str(tmp_path)).collect()}
    events = Tables(spark, root).user_behavior
    back = spark.read.schema(events.schema).parquet(f"{tmp_path}/write_lookup_layout/*/user_behavior")
    assert back.exceptAll(events).isEmpty() and events.exceptAll(back).isEmpty()
    assert {r.rows for r in rows.values()} == {events.count()} and all(16 <= r.files <= 64 for r in rows.values())
    assert rows["user_id"].file_share < 0.5 and rows["product_id"].file_share < 0.5


def test_lookup_layout_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], USER_BEHAVIOR).write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = studies.write_lookup_layout(spark, str(tmp_path), out_root=f"{tmp_path}/out").collect()
    assert [(r.column_name, r.rows, r.file_share) for r in got] == [("user_id", 0, None), ("product_id", 0, None)]


def causes(spark, rows, kinds):
    table = spark.createDataFrame([(p, None, c, None, None, None, k) for p, (c, k) in kinds.items()], PRODUCTS)
    found = diagnosis.revenue_change_causes(sales(spark, rows), table, (DAY[0], DAY[9]), (DAY[10], DAY[19]))
    return [(r.platform, r.category_id, r.curve_type, r.product_id) for r in found.collect()]


def test_causes_of_a_revenue_change(spark):
    kinds = {1: (1, "hot"), 2: (1, "slow"), 3: (2, "hot"), 4: (2, "slow"), 5: (None, None)}
    even = [(p, f, d, 1, 1000) for p in kinds for f in ("京东", "天猫 ") for d in (0, 10)]
    # Socks (category 1) fall on one platform only, whatever their curve.
    fallen = [(p, f, d, n, 200 if d == 10 and p < 3 and f == "京东" else a) for p, f, d, n, a in even]
    assert causes(spark, fallen, kinds)[0] == ("京东", "1", "*", "*")
    # A product fixes its category and curve; null values are values.
    fallen = [(p, f, d, n, 200 if d == 10 and p == 5 else a) for p, f, d, n, a in even]
    assert causes(spark, fallen, kinds) == [("*", None, None, "5")]
    assert causes(spark, even, kinds) == [] and causes(spark, [], kinds) == []


def test_open_waits_count_until_today(spark):
    def order(i, user, day):
        time = dt.datetime.combine(DAY[day], dt.time(12))
        return i, user, 1, "paid", time, time

    orders = spark.createDataFrame([order(1, 1, 0), order(2, 1, 2), order(3, 2, 5), order(4, 3, 0), order(5, 3, 5), order(6, 4, 30)],
                                   "order_id long, user_id long, amount int, order_status string, create_time timestamp_ntz, update_time timestamp_ntz")
    got = customers.repurchase_timing(orders, DAY[7]).collect()
    # First orders wait 2 (ended), 2 (open) and 5 (ended) days.
    assert [(r.first_order, r.days, r.at_risk, r.reordered) for r in got] == [(True, 2, 3, 1), (True, 5, 1, 1)]
    assert [r.share_reordered for r in got] == pytest.approx([1 / 3, 1])
