"""Streams give the batch answer however the feed is split, stopped and resumed."""

import tempfile

from pyspark.sql import functions as F

from stridekit.operators import operations as ops
from stridekit.operators.cleaning import current_orders
from stridekit.sources.tables import Tables
from stridekit.plans import streams as jobs
from stridekit.streaming import behavior as streams


def _land(df, folder, part, parts):
    """Append one random slice of the feed as new files in the landing folder."""
    df.where(F.floor(F.rand(11) * parts) == part).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_traffic_stream_resumes_to_batch_answer(spark, data_root):
    root = f"{data_root}/odd"
    feed = Tables(spark, root).user_behavior
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    for part in (0, 1):
        _land(feed, landing, part, 4)
    streams.stream_daily_traffic(spark, landing, state, max_files_per_trigger=1)
    for part in (2, 3):
        _land(feed, landing, part, 4)
    got = streams.stream_daily_traffic(spark, landing, state, max_files_per_trigger=1)
    _same(got.select("event_date", "pv", "uv", "pv_per_uv"), ops.daily_traffic(feed))


def test_ingest_replay_of_a_batch_changes_nothing(spark, data_root):
    feed = Tables(spark, f"{data_root}/sf0.001").user_behavior
    ingest = streams.BehaviorIngest(spark, tempfile.mkdtemp(prefix="state-"))
    ingest.ingest(feed, 0)
    first = ingest.table().count()
    ingest.ingest(feed, 0)
    assert ingest.table().count() == first
    assert first == feed.select("id").distinct().count() - feed.where(
        ~F.lower(F.trim("action")).isin("view", "add_to_cart", "place_order", "pay")
    ).select("id").distinct().count()


def test_order_state_stream_equals_latest_rows(spark, data_root):
    root = f"{data_root}/odd"
    feed = Tables(spark, root).shop_orders
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    for part in (0, 1, 2):
        _land(feed, landing, part, 3)
        got = streams.stream_order_state(spark, landing, state, max_files_per_trigger=1,
                                         compact_every=2)
    _same(got, current_orders(feed).select(*feed.columns))


def test_ingest_and_new_product_monitor_equal_batch(spark, data_root):
    root = f"{data_root}/odd"
    t = Tables(spark, root)
    feed = t.user_behavior
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    for part in (0, 1, 2):
        _land(feed, landing, part, 3)
        got = streams.stream_new_product_monitor(spark, landing, t.products, state,
                                                 max_files_per_trigger=2)
    clean = streams.BehaviorIngest(spark, state).table()
    valid = (feed.where(F.col("id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("product_id").isNotNull() & F.col("create_time").isNotNull())
             .withColumn("action", F.lower(F.trim("action")))
             .where(F.col("action").isin("view", "add_to_cart", "place_order", "pay"))
             .withColumn("platform", F.trim("platform"))
             .withColumn("event_date", F.to_date("create_time")).distinct())
    _same(clean.select(*valid.columns), valid)
    _same(got.select(*got.columns), streams.new_product_activity(valid, t.products)
          .select(*got.columns))


def test_order_state_compaction_keeps_the_table(spark, data_root):
    from stridekit.streaming.state import OrderStateTable

    feed = Tables(spark, f"{data_root}/odd").shop_orders
    table = OrderStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    half = F.pmod(F.xxhash64("order_id", "update_time"), F.lit(2))
    table.merge(feed.where(half == 0))
    assert table.compact() == 1
    table.merge(feed.where(half == 1))
    table.merge(feed.where(half == 1))
    assert table.compact() == 2
    _same(table.current(), current_orders(feed).select(*feed.columns))


def test_stream_reads_a_feed_written_as_a_folder(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/shop_orders.parquet")
    expected = jobs.stream_order_state(spark, f"{data_root}/sf0.001")
    got = jobs.stream_order_state(spark, str(tmp_path))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
