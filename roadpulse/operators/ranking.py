"""Recurring-jam ranking over daily jam history.

Daily rows in a date range are grouped by (city, band, street, merged line):
two stretches merge only when their segment sets are equal, so a street may
appear several times.  The top ``n`` groups per (city, band) are kept by days
jammed, then day-hours (duplicates kept), then street (binary order), then the
merged line, which makes the order total and the result deterministic.

The per-(city, band) top-n is a ``row_number`` window filtered with ``<= n``;
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so only
``n`` rows per band and map task cross the network even though there are only
a handful of (city, band) partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geometry import geojson_segments
from roadpulse.functions.timecols import day_text

RANKING_COLUMNS = ["city_prefix", "level", "street", "total_days", "hours_agg", "hours_json", "geojson"]


def history_range_filter(daily: DataFrame, start, end, levels) -> DataFrame:
    """Daily rows strictly between ``start`` and ``end`` at the requested bands."""
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return daily.filter((F.col("gdate_days") > lo) & (F.col("gdate_days") < hi) & F.col("level").isin(*list(levels)))


def _day_hours() -> F.Column:
    return F.collect_list(F.struct(F.col("gdate_days").alias("day"), F.col("hours")))


def _hours_json(day_hours) -> F.Column:
    ordered = F.sort_array(day_hours)
    return F.to_json(F.transform(ordered, lambda e: F.create_map(day_text(e["day"]), e["hours"])))


def _recurring(daily: DataFrame, start, end, levels, keys) -> DataFrame:
    return history_range_filter(daily, start, end, levels).groupBy(*keys, "level", "street", "the_geom").agg(
        F.count(F.lit(1)).cast("int").alias("total_days"),
        F.sort_array(F.flatten(F.collect_list("hours"))).alias("agg_hours"),
        _day_hours().alias("day_hours"),
    )


def jam_recurrence(daily: DataFrame, start, end, levels, keys=("city_prefix",)) -> DataFrame:
    """Per (city, band, street, merged line): days jammed, all hours, day-by-day hours JSON."""
    groups = _recurring(daily, start, end, levels, keys)
    return groups.withColumn("hours_json", _hours_json(F.col("day_hours"))).drop("day_hours")


def top_recurring_jams(daily: DataFrame, n: int, start, end, levels=(1, 2, 3), keys=("city_prefix",)) -> DataFrame:
    """Top ``n`` recurring stretches per (city, band); a band listed twice repeats its rows."""
    levels = list(levels)
    groups = _recurring(daily, start, end, sorted(set(levels)), keys)
    w = Window.partitionBy(*keys, "level").orderBy(
        F.col("total_days").desc(), F.size("agg_hours").desc(), F.col("street").asc(), F.col("the_geom").asc()
    )
    top = groups.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    ranked = top.select(
        *keys,
        "level",
        "street",
        "total_days",
        F.sort_array(F.array_distinct("agg_hours")).alias("hours_agg"),
        _hours_json(F.col("day_hours")).alias("hours_json"),
        geojson_segments(F.col("the_geom")).alias("geojson"),
        "_rank",
    )
    return _fan_out(ranked, levels).drop("_rank")


def report_order(ranked: DataFrame) -> DataFrame:
    """The ranking as reports print it: by band, then by days jammed, the highest first."""
    return ranked.orderBy(F.col("level").desc(), F.col("total_days").desc())


def _fan_out(ranked: DataFrame, levels: list[int]) -> DataFrame:
    """Repeat each band's rows once per occurrence in ``levels``, tagging the list position.

    The request list is a handful of literals; it is joined as an inline table
    that Spark broadcasts.
    """
    if len(levels) == len(set(levels)):
        pos = {lv: i for i, lv in enumerate(levels)}
        expr = F.lit(None).cast("int")
        for lv, i in pos.items():
            expr = F.when(F.col("level") == lv, F.lit(i)).otherwise(expr)
        return ranked.withColumn("level_position", expr)
    spark = ranked.sparkSession
    req = spark.createDataFrame([(i, lv) for i, lv in enumerate(levels)], "level_position int, level int")
    return ranked.join(F.broadcast(req), "level")


def level_fanout(daily: DataFrame, n: int, start, end, levels, keys=("city_prefix",)) -> DataFrame:
    out = top_recurring_jams(daily, n, start, end, levels, keys)
    return out.select("level_position", *keys, "level", "street", "total_days", "hours_agg", "hours_json", "geojson")


def hours_concat(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("city_prefix", "level", "street").agg(
        F.count(F.lit(1)).cast("int").alias("total_days"),
        F.sort_array(F.flatten(F.collect_list("hours"))).alias("agg_hours"),
    )
    return g.select(
        "city_prefix", "level", "street", "total_days", "agg_hours",
        F.size("agg_hours").alias("agg_hr_ln"),
        F.sort_array(F.array_distinct("agg_hours")).alias("hours_distinct"),
    )


def hours_by_day(daily: DataFrame) -> DataFrame:
    return daily.groupBy("city_prefix", "level", "street").agg(
        _hours_json(_day_hours()).alias("hours_json")
    )
