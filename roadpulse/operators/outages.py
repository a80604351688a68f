"""Gaps in the polls of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.timecols import millis_to_ts

POLL_INTERVAL_MS = 120_000
DAY_MS = 86_400_000


def feed_outages(polls: DataFrame, interval_ms: int = POLL_INTERVAL_MS) -> DataFrame:
    """Stretches between two polls of a city in which at least one scheduled poll is missing.

    ``polls`` has one or more rows of (city_prefix, start_ms) for each delivered poll.  Neighbours are found within each
    day, and then between the last poll of a day and the first of the next one with polls, so the largest
    group is a city's day or its list of days.
    """
    polls = polls.select("city_prefix", "start_ms", F.call_function("div", F.col("start_ms"), F.lit(DAY_MS)).alias("day")).distinct()
    within = Window.partitionBy("city_prefix", "day").orderBy("start_ms")
    gaps = polls.select("city_prefix", F.lag("start_ms").over(within).alias("last"), F.col("start_ms").alias("next"))
    days = polls.groupBy("city_prefix", "day").agg(F.min("start_ms").alias("next"), F.max("start_ms").alias("latest"))
    between = Window.partitionBy("city_prefix").orderBy("day")
    gaps = gaps.unionByName(days.select("city_prefix", F.lag("latest").over(between).alias("last"), "next"))
    missed = F.call_function("div", F.col("next") - F.col("last") + interval_ms // 2, F.lit(interval_ms)) - 1
    return gaps.withColumn("missed_polls", missed).filter("missed_polls >= 1").select(
        "city_prefix", millis_to_ts(F.col("last")).alias("last_before"), millis_to_ts(F.col("next")).alias("first_after"), "missed_polls")
