"""Two-pass external shuffle of records into shards of equal length.

The first pass scatters records over buckets that fit in memory, by a seeded hash. The
second deals each bucket's places in random order: ``shuffle`` on an array is a
Fisher-Yates shuffle, here of the bucket's place numbers instead of the records, which
so can be sorted on disk. A record's place among all then gives its shard and slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, stored, whole_text

BUCKET_BYTES = 64 << 20
SHARDS = 24
SEED = 20_240_611


def shuffled_shards(records: DataFrame, shards: int = SHARDS, seed: int = SEED,
                    size: Column | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All columns of ``records`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0,
    without gaps), which replace columns of those names.

    Shards differ by one record at most. The order depends on ``seed`` and the records'
    ``doc_id`` and ``text``. ``size`` gives a record's bytes. Null ids and texts and
    repeated rows are placed like any others; an empty table gives an empty result.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    held = records.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
                          F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("row"))
    total = records.agg(F.sum(size if size is not None else F.octet_length(whole_text()) + 64)).first()[0] or 0
    buckets = max(math.ceil(total / bucket_bytes), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod("draw", F.lit(buckets))

    # One row per bucket: the places before it, and its own places in random order.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(held.groupBy(bucket.alias("bucket")).agg(F.count("*").cast("int").alias("n"))
                  .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), "n")
                  .withColumn("places", F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), F.lit(seed))).drop("n"),
                  "shuffle-plan")
    numbered = held.withColumn("bucket", bucket).withColumn(
        "i", F.row_number().over(Window.partitionBy("bucket").orderBy("draw", "row.doc_id")))
    place = F.col("first") + F.element_at("places", F.col("i"))
    return numbered.join(plan, "bucket").select(
        "row.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("bigint").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder under the new folder ``path``, in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shards_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes, with its size and checksum. Equal row counts are the law;
    another number of shards moves all documents, so there is no grown shard to tell."""
    text = F.encode(whole_text(), "UTF-8")
    return shuffled_shards(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
