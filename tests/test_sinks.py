"""Writers never overwrite, and the clustered layout lets scans skip data."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stridekit.sources.sinks import append_table, replace_table_counted, write_clustered
from stridekit.sources.tables import Tables


def test_replace_table_never_overwrites(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = spark.range(5)
    path, rows = replace_table_counted(df, folder, "t", namespace="sink_test")
    assert rows == 5 and spark.table("sink_test.t").count() == 5
    with pytest.raises(Exception):
        replace_table_counted(df, folder, "t")


def test_append_adds_rows_in_files_of_limited_size(spark):
    path = f"{tempfile.mkdtemp(prefix='sink-')}/t"
    for _ in range(2):
        append_table(spark.range(10).coalesce(1), path, batch_size=4)
    back = spark.read.parquet(path)
    assert back.count() == 20 and len(back.inputFiles()) == 6


def test_clustered_layout_prunes_days_and_pushes_user_filter(spark, data_root):
    events = Tables(spark, f"{data_root}/sf0.001").user_behavior.withColumn(
        "event_date", F.to_date("create_time"))
    path = write_clustered(events, f"{tempfile.mkdtemp(prefix='layout-')}/ub", ["event_date"],
                           ["user_id", "create_time"])
    back = spark.read.parquet(path)
    q = back.where((F.col("event_date") == "2025-06-01") & (F.col("user_id") == 5))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "EqualTo(user_id,5)" in plan
    # Within each file rows follow user_id, so row-group statistics are tight.
    files = back.select(F.input_file_name().alias("f"), "user_id", F.monotonically_increasing_id()
                        .alias("pos"))
    unsorted = (files.groupBy("f").agg(F.collect_list(F.struct("pos", "user_id")).alias("rows"))
                .collect())
    for r in unsorted:
        users = [u for _, u in sorted((p, u) for p, u in r.rows)]
        assert users == sorted(users)
