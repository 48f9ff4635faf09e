"""Tables kept current by merging batches, without a table format that has MERGE.

Both tables here are append-only logs that are reduced on read:

* ``OrderStateTable`` keeps, the latest row of each order per batch; the current
  table is each order's row with the greatest ``update_time``. Replaying a
  batch appends rows identical to ones already there, which the reduction
  collapses, so merges are idempotent and survive a stop at any point.
  Compaction folds the log into a new snapshot so reads stay proportional to
  the table, not to its history.
* ``KeyedSnapshotLog`` keeps recomputed rows of a derived table tagged with
  the batch that produced them; the current table takes, per key, the rows of
  the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stridekit.operators.cleaning import current_orders
from stridekit.sources.schemas import SHOP_ORDERS


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table not yet written has no folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame when nothing is written yet."""
    df = read_if_exists(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


VERSIONS = StructType([StructField("version", LongType()), StructField("snapshot", StringType()),
                       StructField("log", StringType())])


class OrderStateTable:
    """Order table keyed by order_id holding each order's latest observed state.

    Storage is a snapshot plus an append log, both plain Parquet. A small
    versions table names the current pair; ``compact`` writes the reduced table
    as a new snapshot under a fresh folder and only then registers it, so a
    stop in the middle leaves the previous version in force. Nothing is ever
    overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions_path = f"{folder}/order_state/_versions"
        self._current_version: tuple[int, str | None, str] | None = None

    def _version(self) -> tuple[int, str | None, str]:
        """(version, snapshot folder, log folder) in force. One object is the
        single writer of its folder, so the answer is kept until ``compact``."""
        if self._current_version is None:
            versions = read_if_exists(self.spark, self.versions_path, VERSIONS)
            rows = ([] if versions is None
                    else versions.orderBy(F.col("version").desc()).limit(1).collect())
            self._current_version = (
                (rows[0]["version"], rows[0]["snapshot"], rows[0]["log"]) if rows
                else (0, None, f"{self.folder}/order_state/log_0"))
        return self._current_version

    def _rows(self) -> DataFrame:
        _, snapshot, log = self._version()
        rows = read_or_empty(self.spark, log, SHOP_ORDERS)
        if snapshot:
            rows = rows.unionByName(self.spark.read.schema(SHOP_ORDERS).parquet(snapshot))
        return rows

    def current(self) -> DataFrame:
        """One row per order: its row with the greatest update_time so far."""
        cols = [f.name for f in SHOP_ORDERS.fields]
        return current_orders(self._rows()).select(*cols)

    def append(self, rows: DataFrame) -> None:
        """Append rows that already are the latest state of their orders."""
        log = self._version()[2]
        rows.select(*[f.name for f in SHOP_ORDERS.fields]).write.mode("append").parquet(log)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Apply a batch: append the latest row of each of its orders.

        ``current`` keeps the latest row of all, so late rows and a batch applied twice
        change nothing, and a merge reads only its own batch.
        """
        self.append(current_orders(batch))

    def compact(self) -> int:
        """Fold the log into a new snapshot; returns the new version number."""
        version = self._version()[0] + 1
        tag = uuid.uuid4().hex
        snapshot = f"{self.folder}/order_state/snapshot_{version}_{tag}"
        log = f"{self.folder}/order_state/log_{version}_{tag}"
        self.current().write.mode("errorifexists").parquet(snapshot)
        (self.spark.createDataFrame([(version, snapshot, log)], VERSIONS)
         .write.mode("append").parquet(self.versions_path))
        self._current_version = (version, snapshot, log)
        return version


class KeyedSnapshotLog:
    """A small derived table whose rows are recomputed for the keys a batch touched."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            self.path)

    def current(self) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        logged = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        log = read_or_empty(self.spark, self.path, logged)
        last = log.groupBy(*self.keys).agg(F.max("batch_id").alias("_last"))
        return (log.join(last, self.keys).where(F.col("batch_id") == F.col("_last"))
                .select(*cols).distinct())
