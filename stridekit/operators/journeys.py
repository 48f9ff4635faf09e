"""Advertising journeys: revenue and removal effect of the channels that customers touched."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, ratio
from stridekit.operators.marketing import conversion_journeys

BOUGHT, LOST = "bought", "lost"


def journey_steps(touches: DataFrame, lookback: int = 30) -> DataFrame:
    """How often journeys lead from one place to the next: (kind, from_channel, to_channel, times).

    ``kind`` says what a step ends in: a channel (``step``), ``bought`` or ``lost``; a null
    ``from_channel`` is the start. A conversion's journey are its touches within ``lookback``
    days. A user's touches that led to no conversion are one lost journey.
    """
    won = conversion_journeys(touches, lookback)
    touched = touches.where(F.col("touchpoint").isNotNull() & F.col("event_time").isNotNull())
    lost = touched.join(won.select("id").distinct(), "id", "left_anti").select(
        "user_id", F.lit(None).cast("date").alias("conversion_time"), F.lit(1).alias("mult"), "event_time", "id",
        clean_text("touchpoint").alias("channel"))
    steps = won.select(lost.columns).unionByName(lost)
    journey = Window.partitionBy("user_id", "conversion_time").orderBy("event_time", "id")
    steps = steps.select("mult", "conversion_time", "channel", F.lead("channel").over(journey).alias("next"),
                         (F.row_number().over(journey) == 1).alias("is_first"))
    end = F.when(F.col("conversion_time").isNull(), LOST).otherwise(BOUGHT)
    onward = F.struct(F.when(F.col("next").isNull(), end).otherwise("step").alias("kind"),
                      F.col("channel").alias("from_channel"), F.col("next").alias("to_channel"))
    entry = F.struct(F.lit("step").alias("kind"), F.lit(None).cast("string").alias("from_channel"),
                     F.col("channel").alias("to_channel"))
    moves = F.when(F.col("is_first"), F.array(entry, onward)).otherwise(F.array(onward))
    return (steps.select("mult", F.explode(moves).alias("move")).select("mult", "move.*")
            .groupBy("kind", "from_channel", "to_channel").agg(F.sum("mult").alias("times")))


def _chance_to_buy(start: np.ndarray, steps: np.ndarray, bought: np.ndarray) -> float:
    return float(start @ np.linalg.solve(np.eye(len(start)) - steps, bought))


def removal_effects(steps: DataFrame) -> DataFrame:
    """``channel, removal_effect, credit, credit_share``: the share of purchases that would be
    lost if a channel led nowhere, by a random walk that moves on as often as journeys do.

    ``steps`` are those of ``journey_steps``: one number for each pair of channels, which is
    all that reaches the driver to be solved. Without purchases the results are null.
    """
    moves = steps.collect()
    names = sorted({m.from_channel for m in moves if m.from_channel is not None})
    schema = "channel string, removal_effect double, credit double, credit_share double"
    place = {name: i for i, name in enumerate(names)}
    start, between, bought, leaves = (np.zeros(shape) for shape in (len(names), (len(names),) * 2, len(names), len(names)))
    for m in moves:
        if m.from_channel is None:
            start[place[m.to_channel]] += m.times
            continue
        leaves[place[m.from_channel]] += m.times
        if m.kind == BOUGHT:
            bought[place[m.from_channel]] += m.times
        elif m.kind == "step":
            between[place[m.from_channel], place[m.to_channel]] += m.times
    conversions = bought.sum()
    if not conversions:
        return steps.sparkSession.createDataFrame([(name, None, None, None) for name in names], schema)
    start, between, bought = start / start.sum(), between / leaves[:, None], bought / leaves
    whole = _chance_to_buy(start, between, bought)
    effects = np.empty(len(names))
    for i in range(len(names)):
        rest = np.arange(len(names)) != i
        effects[i] = 1 - _chance_to_buy(start[rest], between[np.ix_(rest, rest)], bought[rest]) / whole
    shares = effects / effects.sum()
    return steps.sparkSession.createDataFrame(
        [(name, float(e), float(s * conversions), float(s)) for name, e, s in zip(names, effects, shares, strict=True)], schema)


def revenue_attribution(conversions: DataFrame, touches: DataFrame, campaigns: DataFrame,
                        lookback: int = 30, half_life: float = 7) -> DataFrame:
    """Each order's amount credited to its last touch, and split by time decay, per channel
    with what the channel spent. The null channel holds orders that no touch led to.

    An order's touches are its user's within ``lookback`` days. Users are joined on blocks
    of that length, so an order meets two blocks of touches at most.
    """
    def block(day: str):
        return F.floor(F.unix_date(day) / F.lit(lookback + 1))

    money = "decimal(22,2)"
    orders = conversions.select("conversion_id", "user_id", "conversion_time",
                                F.coalesce("amount", F.lit(0)).cast(money).alias("amount"))
    touched = touches.where(F.col("touchpoint").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_id", "event_time", "id", clean_text("touchpoint").alias("channel"), block("event_time").alias("_block"))
    pairs = (orders.withColumn("_block", F.explode(F.array(block("conversion_time"), block("conversion_time") - 1)))
             .join(touched, ["user_id", "_block"]).withColumn("days", F.date_diff("conversion_time", "event_time"))
             .where(F.col("days").between(0, lookback))
             .withColumn("weight", F.pow(F.lit(0.5), F.col("days") / F.lit(float(half_life)))))
    # One row per order and channel, with the order's latest touch on it.
    per = pairs.groupBy("conversion_id", "amount", "channel").agg(
        F.sum("weight").alias("weight"), F.max(F.struct("event_time", "id")).alias("latest"))
    order = Window.partitionBy("conversion_id")
    credit = per.select(
        "conversion_id", "channel", F.when(F.col("latest") == F.max("latest").over(order), F.col("amount")).alias("last_click"),
        (F.col("amount").cast("double") * F.col("weight") / F.sum("weight").over(order)).alias("time_decay"))
    unled = orders.join(pairs.select("conversion_id").distinct(), "conversion_id", "left_anti").select(
        F.lit(None).cast("string").alias("channel"), F.col("amount").alias("last_click"),
        F.col("amount").cast("double").alias("time_decay"), F.lit(None).cast(money).alias("spend"))
    spent = campaigns.select(clean_text("platform").alias("channel"), F.lit(None).cast(money).alias("last_click"),
                             F.lit(None).cast("double").alias("time_decay"), F.col("spend").cast(money).alias("spend"))
    every = credit.drop("conversion_id").withColumn("spend", F.lit(None).cast(money)).unionByName(unled).unionByName(spent)
    sums = every.groupBy("channel").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in
          (("last_click", "last_click_revenue"), ("time_decay", "time_decay_revenue"), ("spend", "spend"))))
    return sums.select("*", ratio("last_click_revenue", "spend").alias("last_click_roi"),
                       ratio("time_decay_revenue", "spend").alias("time_decay_roi"))
