"""Distributed ranks agree with plain window functions, also under heavy skew.

The rows are made up: one key holds a third of all rows, with ties on the
ordering value, as a very active account would.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stridekit.functions.ranking import ordered_prefix, quintile_score


def _skewed(spark, n=3000):
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("user_id"),
        (F.col("id") % 97).alias("t"), F.col("id").alias("k"),
        (F.col("id") % 13).cast("decimal(12,2)").alias("amount"))


def test_group_positions_match_row_number(spark):
    df = _skewed(spark)
    got = ordered_prefix(df, ["t", "k"], out="pos", total="n", group_cols=["user_id"])
    w = Window.partitionBy("user_id").orderBy("t", "k")
    want = df.select("k", (F.row_number().over(w) - 1).alias("pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("n"))
    assert got.select("k", "pos", "n").exceptAll(want).count() == 0
    assert got.count() == df.count()


def test_weighted_running_sum_matches_window(spark):
    df = _skewed(spark)
    got = ordered_prefix(df, ["t", "k"], weight="amount", out="before", group_cols=["user_id"])
    w = Window.partitionBy("user_id").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", F.coalesce(F.sum("amount").over(w), F.lit(0)).alias("before"))
    assert got.select("k", "before").exceptAll(want).count() == 0


def test_quintile_score_matches_rank_formula(spark):
    df = _skewed(spark).select("k", (F.col("t") % 11).alias("v"))
    got = quintile_score(df, "v", "s")
    w = Window.orderBy("v")
    n = df.count()
    want = df.select("k", F.greatest(F.lit(1), F.ceil(5 * (F.rank().over(w) - 1) / (n - 1)))
                     .cast("int").alias("s"))
    assert got.select("k", "s").exceptAll(want).count() == 0
