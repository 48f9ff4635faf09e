"""Writers: published tables, quarantine, clustered layout and CSV export.

Every job writes into a folder it created for that run (see
``stridekit.session.run_folder``) and never overwrites or deletes a path it
was given. "Replacing" a table means writing a complete new copy and then pointing
the catalog name at it, so a failed run leaves the previous copy untouched. The name
is dropped and created again, so for a moment readers by name may find no table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """CREATE DATABASE IF NOT EXISTS, located in the run folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} "
              f"LOCATION '{folder}/_namespace_{namespace}'")


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` instrumented to count its rows while a write runs, so the count
    needs no second pass; read ``obs.get["rows"]`` after the write."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def replace_table(df: DataFrame, folder: str, name: str, namespace: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet copy under ``folder/name`` and, when a
    namespace is given, drop and recreate the catalog table over that copy.

    The copy is written with ``errorifexists``: a run never overwrites data.
    Returns the path of the copy.
    """
    return replace_table_counted(df, folder, name, namespace, partition_by, count=False)[0]


def replace_table_counted(df: DataFrame, folder: str, name: str, namespace: str | None = None,
                          partition_by: list[str] | None = None,
                          count: bool = True) -> tuple[str, int | None]:
    """``replace_table`` that also returns the number of rows written."""
    spark = df.sparkSession
    path = f"{folder}/{name}"
    obs = None
    if count:
        df, obs = counted(df)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if namespace:
        ensure_namespace(spark, namespace, folder)
        qualified = f"{_quote(namespace)}.{_quote(name)}"
        # External table: dropping it removes the catalog entry, not files.
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")
    return path, (int(obs.get["rows"]) if obs is not None else None)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 batch_size: int | None = None) -> None:
    """Append rows to a Parquet table (``batch_size`` caps rows per file)."""
    writer = df.write.mode("append").format("parquet")
    if batch_size:
        writer = writer.option("maxRecordsPerFile", batch_size)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_clustered(df: DataFrame, path: str, partition_by: list[str],
                    sort_by: list[str]) -> str:
    """Lay rows out for data skipping: one folder per ``partition_by`` value and,
    inside each, files sorted by ``sort_by`` so Parquet min/max statistics let
    scans skip row groups. The shuffle is on the partition columns plus the
    leading sort column, so one large day is spread over several writers."""
    (df.repartitionByRange(*partition_by, *sort_by[:1])
     .sortWithinPartitions(*partition_by, *sort_by)
     .write.mode("errorifexists").partitionBy(*partition_by).parquet(path))
    return path


def _interleaved(buckets: list[Column], bits: int) -> Column:
    """One number from the bits of several, highest first and in turn (a Z-order curve)."""
    key = F.lit(0)
    for bit in reversed(range(bits)):
        for bucket in buckets:
            key = F.shiftleft(key, 1).bitwiseOR(F.shiftright(bucket, bit).bitwiseAND(1))
    return key


def write_interleaved(df: DataFrame, path: str, columns: list[str], files: int, bits: int = 5) -> str:
    """Lay rows out in about ``files`` files so that a filter on any one of ``columns`` skips most.

    Each column's values are cut into 2^bits ranges of about equal row counts, and the bits
    of a row's ranges are interleaved: rows near each other on that curve are near in every
    column. The columns themselves follow as sort keys, so that a value with many rows can
    be spread over several files.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    # Up to 2^bits - 1 numbers a column.
    bounds = df.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in columns)).first()
    buckets = [sum(((F.col(c) > b).cast("int") for b in sorted(set(bounds[c] or []))), F.lit(0)) for c in columns]
    key = "_curve"
    (df.withColumn(key, _interleaved(buckets, bits)).repartitionByRange(files, key, *columns)
     .sortWithinPartitions(key, *columns).drop(key).write.mode("errorifexists").parquet(path))
    return path


def lookup_shares(table: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, rows, files, file_share`` of a written table: the mean share of files whose
    range of a column holds a value of it, over the column's different values."""
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))))
    # Four numbers a file.
    held = ranges.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("files"),
                      *(F.collect_list(f"{name}_{c}").alias(f"{name}_{c}") for c in columns for name in ("low", "high"))).first()
    parts = []
    for c in columns:
        low, high = (F.array(*map(F.lit, held[f"{name}_{c}"])) for name in ("low", "high"))
        inside = F.size(F.filter(low, lambda x: x <= F.col(c))) - F.size(F.filter(high, lambda x: x < F.col(c)))
        share = F.avg(inside / F.lit(held["files"])) if held["files"] else F.lit(None).cast("double")
        parts.append(table.select(c).distinct().agg(share.alias("file_share")).select(
            F.lit(c).alias("column_name"), F.lit(held["rows"]).alias("rows"), F.lit(held["files"]).alias("files"), "file_share"))
    return reduce(DataFrame.unionByName, parts)


def export_csv(df: DataFrame, path: str) -> tuple[str, int]:
    """UTF-8 CSV with a header row, one folder per dataset; returns rows written."""
    df, obs = counted(df)
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)
    return path, int(obs.get["rows"])
