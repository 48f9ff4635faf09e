"""Sold-out days kept up to date from the sales feed.

Sales add up, so unlike a latest state they would count twice if a batch were applied
twice. Each batch is therefore reduced to one sum per product and day and logged under its
number; a replayed batch logs the same rows again, which reading collapses. Late rows add
to their own day, so earlier answers move, appear or disappear with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from stridekit.operators.products import daily_units, stockout_days
from stridekit.sources.schemas import SALES_DATA
from stridekit.streaming.behavior import read_feed_stream, run_available
from stridekit.streaming.state import read_or_empty

SUMS = StructType([StructField("product_id", LongType()), StructField("sale_date", DateType()),
                   StructField("units", LongType())])
LOGGED = StructType([*SUMS.fields, StructField("batch_id", LongType())])
SNAPSHOTS = StructType([StructField("through", LongType()), StructField("path", StringType())])


class DailyUnits:
    """Units sold per product and day: a snapshot of the batches up to one, and a log of later ones.

    A snapshot is written to a folder of its own and then registered with the last batch it
    holds, so a stop in between leaves the earlier one in force and a replayed batch that it
    already holds is not read again. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/daily_units"

    def append(self, sales: DataFrame, batch_id: int) -> None:
        """Log a batch of the feed."""
        (daily_units(sales).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{self.folder}/log"))

    def current(self) -> DataFrame:
        """``product_id, sale_date, units`` over all batches so far."""
        snapshots = read_or_empty(self.spark, f"{self.folder}/snapshots", SNAPSHOTS)
        last = snapshots.orderBy(F.col("through").desc(), "path").first()
        log = read_or_empty(self.spark, f"{self.folder}/log", LOGGED)
        if last is None:
            rows = log
        else:
            held = self.spark.read.schema(SUMS).parquet(last.path).withColumn("batch_id", F.lit(last.through))
            rows = log.where(F.col("batch_id") > last.through).unionByName(held)
        # A batch has one row per product and day, so rows alike are one row logged twice.
        once = rows.groupBy("batch_id", "product_id", "sale_date").agg(F.first("units").alias("units"))
        return once.groupBy("product_id", "sale_date").agg(F.sum("units").alias("units"))

    def compact(self, through: int) -> None:
        """Fold all batches up to ``through``, the last one logged, into a snapshot."""
        path = f"{self.folder}/snapshot_{through}_{uuid.uuid4().hex}"
        self.current().write.parquet(path)
        self.spark.createDataFrame([(through, path)], SNAPSHOTS).write.mode("append").parquet(f"{self.folder}/snapshots")


def stream_stockouts(spark: SparkSession, source: str, inventory: DataFrame, folder: str,
                     max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """The day each stocked product sold out, from the sales feed read as a stream; goes on
    where it stopped when given the same ``folder``."""
    units = DailyUnits(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        units.append(batch, batch_id)
        if batch_id % compact_every == compact_every - 1:
            units.compact(batch_id)

    run_available(read_feed_stream(spark, source, SALES_DATA, max_files_per_trigger), handle, f"{folder}/_checkpoint/stockouts")
    return stockout_days(units.current(), inventory)
