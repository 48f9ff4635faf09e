"""Structured Streaming over the behaviour and order feeds.

Every stream uses ``foreachBatch`` with writes that are idempotent per batch,
so a batch replayed after a stop or a lost executor changes nothing:

* the clean behaviour table is appended only with event ids it does not hold
  yet -- an anti-join restricted to the ``event_date`` partitions the batch
  touches, so the check reads a few days, not the table;
* derived tables recompute exactly the keys a batch touched from the clean
  table and log them under the batch id (see ``state.KeyedSnapshotLog``).

No state grows in the streaming engine itself: lateness is unbounded (a row
counts in its own day however late it arrives), so a watermark could not
bound it anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from stridekit.functions.columns import clean_text, normalized_action
from stridekit.operators import loading as rules
from stridekit.operators import operations as ops
from stridekit.operators.cleaning import current_orders
from stridekit.sources.schemas import SHOP_ORDERS, USER_BEHAVIOR
from stridekit.streaming.state import KeyedSnapshotLog, OrderStateTable, read_or_empty

CLEAN_BEHAVIOR = StructType(list(USER_BEHAVIOR.fields) + [StructField("event_date", DateType())])
DAILY = StructType([StructField("event_date", DateType()), StructField("pv", LongType()),
                    StructField("uv", LongType()), StructField("pv_per_uv", DoubleType())])
PRODUCT_DAY = StructType(
    [StructField("product_id", LongType()), StructField("event_date", DateType()),
     StructField("days_since_launch", IntegerType())]
    + [StructField(n, LongType()) for n in ("views", "carts", "orders", "pays")])
BATCH_ID = StructType([StructField("batch_id", LongType())])


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Asks the path's own file system, so that any store Spark reads will do."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` (a folder files land in, a glob, or one Parquet file)
    as a stream."""
    reader = spark.readStream.schema(schema)
    if path.rstrip("/").endswith(".parquet") and "*" not in path and not _is_folder(spark, path):
        # A single file: list its folder and keep only that file name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, in order, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BehaviorIngest:
    """Clean, deduplicated behaviour table partitioned by event_date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.clean_path = f"{folder}/user_behavior"
        self.quarantine_path = f"{folder}/_quarantine/user_behavior"

    def table(self) -> DataFrame:
        return read_or_empty(self.spark, self.clean_path, CLEAN_BEHAVIOR)

    def _quarantine(self, bad: DataFrame, batch_id: int) -> None:
        seen = read_or_empty(self.spark, self.quarantine_path, BATCH_ID)
        if seen.where(F.col("batch_id") == batch_id).limit(1).count() == 0:
            (bad.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").partitionBy("batch_id").parquet(self.quarantine_path))

    def ingest(self, batch: DataFrame, batch_id: int) -> list:
        """Append the batch's new valid events; return the event dates it touched."""
        valid, bad = rules.split_valid(batch, rules.rules_for("user_behavior"))
        self._quarantine(bad, batch_id)
        clean = (valid.withColumn("action", normalized_action("action"))
                 .withColumn("platform", clean_text("platform"))
                 .withColumn("event_date", F.to_date("create_time"))
                 .select(*[f.name for f in CLEAN_BEHAVIOR.fields]).distinct()).persist()
        try:
            # One row per calendar day in the batch: bounded by the calendar.
            dates = [r[0] for r in clean.select("event_date").distinct().collect()]
            if not dates:
                return []
            held = self.table().where(F.col("event_date").isin(dates)).select("event_date", "id")
            new = clean.join(held, ["event_date", "id"], "left_anti")
            # Range partitions on (day, id): tasks of even size, each writing
            # files for only a few days instead of every task touching every day.
            (new.repartitionByRange("event_date", "id").write.mode("append")
             .partitionBy("event_date").parquet(self.clean_path))
            return dates
        finally:
            clean.unpersist()


def ingest_behavior_stream(spark: SparkSession, source: str, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the behaviour feed into the clean table under ``folder``; resumable
    with the same folder."""
    ingest = BehaviorIngest(spark, folder)
    run_available(read_feed_stream(spark, source, USER_BEHAVIOR, max_files_per_trigger),
                  lambda df, bid: ingest.ingest(df, bid), f"{folder}/_checkpoint/ingest")
    return ingest.table()


def stream_daily_traffic(spark: SparkSession, source: str, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily PV, UV and PV per visitor kept current as the feed streams in."""
    ingest = BehaviorIngest(spark, folder)
    daily = KeyedSnapshotLog(spark, f"{folder}/daily_traffic", ["event_date"], DAILY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = ingest.ingest(batch, batch_id)
        if dates:
            touched = ingest.table().where(F.col("event_date").isin(dates))
            daily.append(ops.daily_traffic(touched), batch_id)

    run_available(read_feed_stream(spark, source, USER_BEHAVIOR, max_files_per_trigger),
                  handle, f"{folder}/_checkpoint/daily_traffic")
    return daily.current()


def new_product_activity(events: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Per new product and day: counted views, carts, orders and payments within
    ``days`` of launch. ``events`` must already be clean (one row per id)."""
    launched = products.where(F.col("launch_date").isNotNull()).select("product_id",
                                                                       "launch_date")
    rows = (events.join(launched, "product_id")
            .withColumn("days_since_launch", F.datediff("event_date", "launch_date"))
            .where(F.col("days_since_launch").between(0, days)))
    names = {"view": "views", "add_to_cart": "carts", "place_order": "orders", "pay": "pays"}
    return rows.groupBy("product_id", "event_date", "days_since_launch").agg(
        *[F.count_if(F.col("action") == a).alias(n) for a, n in names.items()])


def stream_new_product_monitor(spark: SparkSession, source: str, products: DataFrame,
                               folder: str, max_files_per_trigger: int | None = None,
                               days: int = 30) -> DataFrame:
    """New products' daily funnel counts in their first ``days`` days, streaming."""
    ingest = BehaviorIngest(spark, folder)
    log = KeyedSnapshotLog(spark, f"{folder}/new_product_monitor",
                           ["product_id", "event_date"], PRODUCT_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = ingest.ingest(batch, batch_id)
        if dates:
            touched = ingest.table().where(F.col("event_date").isin(dates))
            log.append(new_product_activity(touched, products, days), batch_id)

    run_available(read_feed_stream(spark, source, USER_BEHAVIOR, max_files_per_trigger),
                  handle, f"{folder}/_checkpoint/new_product_monitor")
    return log.current()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk instead of the JVM heap,
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(key, ROCKSDB)


def _append_and_compact(table: OrderStateTable, changed: DataFrame, batch_id: int,
                        compact_every: int) -> None:
    table.append(changed)
    if compact_every and batch_id % compact_every == compact_every - 1:
        table.compact()


def stream_order_state(spark: SparkSession, source: str, folder: str,
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 20) -> DataFrame:
    """Current-state order table kept up to date from the status feed.

    A stateful aggregation holds each order's latest row (``max_by`` on
    update_time) in the checkpointed state store, so a micro-batch costs a
    lookup per order it carries, not a read of the table. Each batch appends
    the orders whose state it touched; a replayed batch appends identical rows,
    which the table's reduction collapses. Every ``compact_every`` batches the
    log is folded into a new snapshot.
    """
    use_disk_state_store(spark)
    table = OrderStateTable(spark, folder)
    feed = read_feed_stream(spark, source, SHOP_ORDERS, max_files_per_trigger)
    latest = current_orders(feed).select(*[f.name for f in SHOP_ORDERS.fields])
    query = (latest.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _append_and_compact(table, df, bid, compact_every))
             .option("checkpointLocation", f"{folder}/_checkpoint/order_state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current()
