"""Exact ranks, quantile scores and medians without a single-partition window.

A window with no PARTITION BY (``rank() over (order by v)``) sends every row to
one task. Instead, rows are range-partitioned on the sort key, each range
computes its local running sum, and the per-range totals -- one row per
partition, so their size is bounded by the partition count and not by the data
-- are turned into offsets that are broadcast back. The result is an exact
global prefix sum with every step distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.session import checkpoint_root


RANGES_PER_TASK = 4


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_prefix(df: DataFrame, order_cols: list[str], weight: str | None = None,
                   out: str = "prefix", total: str | None = None,
                   group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 per row when None) over all rows that
    come strictly before each row in the order of ``group_cols + order_cols``,
    restarting at every group. ``order_cols`` must make the order total within a
    group. ``total`` optionally names a column holding the group's grand total.
    """
    keys = list(group_cols) + list(order_cols)
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    # Ranges are dealt to tasks by a hash of their number: with several for each
    # task, all tasks get about the same share.
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(RANGES_PER_TASK * _partitions(df), *keys)
              .withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    # Range bounds come from sampling, so two evaluations could disagree on
    # which partition a row lands in. A reliable checkpoint fixes one
    # assignment for both the local sums and the per-partition totals, and
    # survives the loss of an executor.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    # One row per range partition: bounded by the partition count.
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_pt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_pt").over(before), F.lit(0)).alias("_offset"))
    res = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_local") + F.col("_offset"))
    if group_cols:
        starts = res.groupBy(*group_cols).agg(
            F.min("_global").alias("_gstart"), F.sum("_w").alias("_gtotal"))
        res = res.join(starts, list(group_cols)).withColumn(
            out, F.col("_global") - F.col("_gstart"))
        if total:
            res = res.withColumn(total, F.col("_gtotal"))
        res = res.drop("_gstart", "_gtotal")
    else:
        res = res.withColumn(out, F.col("_global"))
        if total:
            res = res.withColumn(total, totals.agg(F.sum("_pt")).scalar())
    return res.drop("_w", "_pid", "_local", "_offset", "_global")


def quintile_score(df: DataFrame, value: str, out: str, n: int = 5,
                   reverse: bool = False) -> DataFrame:
    """Quantile score 1..n of ``value`` among all rows of ``df``.

    With L rows strictly below the value out of N, the score is
    max(1, ceil(n * L / (N - 1))), or 1 when N = 1. Equal values share a score
    and repeated quantile edges simply leave a score unused. ``reverse`` turns
    the score around (n + 1 - score), so that small values score high.
    """
    return quintile_scores(df, {out: (value, reverse)}, n)


# Exact for integer counts, day numbers and DECIMAL(22,2) money, and order- and
# tie-preserving for the small doubles scored here, so several measures can
# share one ranking pass.
_SCORE_KEY = "decimal(38,18)"


def quintile_scores(df: DataFrame, measures: dict[str, tuple[str, bool]],
                    n: int = 5) -> DataFrame:
    """Several quantile scores at once: ``measures`` maps each output column to
    (value column, reverse). The per-value counts of all measures are ranked in
    one distributed pass, grouped by measure."""
    counts = None
    for out, (value, _) in measures.items():
        c = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
             .select(F.lit(out).alias("_measure"), F.col(value).cast(_SCORE_KEY).alias("_v"),
                     "_cnt"))
        counts = c if counts is None else counts.unionByName(c)
    ranked = ordered_prefix(counts, ["_v"], weight="_cnt", out="_below", total="_n",
                            group_cols=["_measure"])
    score = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(n) * F.col("_below") / (F.col("_n") - 1))))
    ranked = ranked.select("_measure", "_v", score.cast("int").alias("_score"))
    res = df
    for out, (value, reverse) in measures.items():
        s = F.lit(n + 1) - F.col("_score") if reverse else F.col("_score")
        part = ranked.where(F.col("_measure") == out).select("_v", s.cast("int").alias(out))
        res = (res.withColumn("_v", F.col(value).cast(_SCORE_KEY))
               .join(part, "_v", "left").drop("_v"))
    return res


def ntile_score(df: DataFrame, order_cols: list[str], out: str, n: int = 5) -> DataFrame:
    """NTILE(n) over the total order ``order_cols`` (all ascending): consecutive
    groups whose sizes differ by at most one, larger groups first. Ties on the
    measure are split by the remaining order columns; for a descending measure
    pass a negated copy of it."""
    pos = ordered_prefix(df, list(order_cols), out="_pos", total="_n")
    return pos.withColumn(out, _ntile(n)).drop("_pos", "_n")


def _ntile(n: int) -> Column:
    """The group of the row at place ``_pos`` (from 0) of ``_n``."""
    q = F.floor(F.col("_n") / n)
    r = F.col("_n") - q * n
    big = r * (q + 1)
    group = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_pos") - big) / q) + 1)
    return group.cast("int")


def ntile_scores(df: DataFrame, key: str, measures: dict[str, tuple[str, bool]],
                 n: int = 5) -> DataFrame:
    """Several NTILE(n) scores in one ranking pass: ``measures`` maps each output column
    to (value column, descending). Ties are split by ``key``, which must be unique."""
    values = F.array(*[
        F.struct(F.lit(out).alias("_measure"),
                 (-F.col(value) if descending else F.col(value)).cast(_SCORE_KEY).alias("_v"))
        for out, (value, descending) in measures.items()])
    rows = df.select(key, F.explode(values).alias("_m")).select(key, "_m.*")
    placed = ordered_prefix(rows, ["_v", key], out="_pos", total="_n", group_cols=["_measure"])
    scores = placed.withColumn("_score", _ntile(n)).groupBy(key).agg(*[
        F.max(F.when(F.col("_measure") == out, F.col("_score"))).alias(out) for out in measures])
    return df.join(scores, key)


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median",
                 count_out: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count), from per-value counts and a distributed prefix sum, so no group
    is ever gathered into one task."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = ordered_prefix(counts, [value], weight="_cnt", out="_below", total="_n",
                            group_cols=group_cols)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    def covers(k: Column) -> Column:
        return (F.col("_below") <= k) & (k < F.col("_below") + F.col("_cnt"))

    v = F.col(value).cast("double")
    aggs = [((F.max(F.when(covers(lo), v)) + F.max(F.when(covers(hi), v))) / 2).alias(out)]
    if count_out:
        aggs.append(F.max("_n").alias(count_out))
    return ranked.groupBy(*group_cols).agg(*aggs)
