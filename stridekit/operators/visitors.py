"""Visitors of any period from stored daily summaries.

A summary is a theta sketch: a bounded sample of the hashes of a day's visitors. Sketches
can be joined, intersected and subtracted, so the table of summaries answers how many
visitors any days and platforms had, shared or lost, without the behaviour rows. Adding a
visitor twice changes nothing: late or repeated rows are simply summarised once more and
appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.columns import clean_text, month_start
from stridekit.operators.operations import valid_events

LOG_ENTRIES = 14  # 16,384 hashes, at most 128 KB a day: one part in 128 as standard error
ALL_PLATFORMS = "all"


def daily_summaries(events: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``event_date, platform, visitors``: one sketch of the users with a counted event per day
    and platform."""
    rows = valid_events(events).withColumn("platform", clean_text("platform"))
    return rows.groupBy("event_date", "platform").agg(F.theta_sketch_agg("user_id", log_entries).alias("visitors"))


def period_summaries(summaries: DataFrame, period: Column, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``period, platform, visitors``: the daily summaries of each period joined, per platform
    and for all platforms together."""
    days = summaries.withColumn("period", period)
    per = days.groupBy("period", "platform").agg(F.theta_union_agg("visitors", log_entries).alias("visitors"))
    every = per.groupBy("period").agg(F.theta_union_agg("visitors", log_entries).alias("visitors"))
    return per.unionByName(every.withColumn("platform", F.lit(ALL_PLATFORMS)))


def retention(summaries: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """``month, platform, visitors, retained, lost``: estimated visitors of each month, those who
    had also come in the calendar month before, and those of that month who came no more."""
    months = period_summaries(summaries, month_start("event_date"), log_entries)
    before = months.select(F.add_months("period", 1).alias("_period"), F.col("platform").alias("_platform"),
                           F.col("visitors").alias("_before"))
    both = months.join(before, (F.col("period") == F.col("_period")) & F.col("platform").eqNullSafe(F.col("_platform")), "left")

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    return both.select(F.col("period").alias("month"), "platform", estimate(F.col("visitors")).alias("visitors"),
                       estimate(F.theta_intersection("visitors", "_before")).alias("retained"),
                       estimate(F.theta_difference("_before", "visitors")).alias("lost"))
