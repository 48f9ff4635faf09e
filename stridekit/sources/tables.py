"""Readers for the store feeds stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridekit.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read every row of a Parquet table, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the feeds under ``root`` with its fixed schema."""
    return scan_table(spark, table_path(root, name), SCHEMAS[name])


class Tables:
    """Lazy access to the feeds of one root: ``Tables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def conform_schema(df: DataFrame, schema: StructType,
                   defaults: dict[str, object] | None = None) -> DataFrame:
    """Columns of ``schema`` in order, each converted with ``try_cast`` (a value
    that does not convert becomes null instead of failing the job), with nulls
    of the ``defaults`` columns filled."""
    fills = defaults or {}
    cols = []
    for field in schema.fields:
        c = F.col(field.name).try_cast(field.dataType)
        if field.name in fills:
            c = F.coalesce(c, F.lit(fills[field.name]).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, in one job: (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
