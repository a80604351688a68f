"""History rollups of jam and alert observations, keyed by city and street.

Rollups follow the event clock (``date``), not the poll clock, so a long-lived
jam whose event time never changes keeps adding to one old hour.

Hourly jams are keyed by (city, hour, street, **raw** level) and report the
severity band, so two rows may show the same band for one hour and street.
Daily jams count hourly *rows* (not observations) per (city, day, street,
band).  The alert rollup keeps every alert type unless ``types`` is given.

Scale notes: every rollup is one hash aggregation whose partial (map-side)
step already deduplicates geometry and ids, so a hot street only ships its
distinct lines, not its rows.  Whole-history merges (``line_union``) first
deduplicate (street, segment) pairs on a key that includes the segment, which
spreads a hot street over all reducers before the final collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geometry import (
    clean_point,
    line_segments,
    merge_segment_sets,
)
from roadpulse.functions.labels import level_band, named_street
from roadpulse.functions.timecols import day_bucket, hour_bucket, hour_of_day

HOURLY_COLUMNS = ["city_prefix", "gdate_hours", "street", "level", "total_jams", "n_uuid", "n_geom", "the_geom"]
DAILY_COLUMNS = ["city_prefix", "gdate_days", "street", "level", "total_jams", "hours", "the_geom"]
ACCIDENT_COLUMNS = ["city_prefix", "gdate_days", "street", "total_jams", "the_geom"]


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def history_input_filter(rows: DataFrame, since=None) -> DataFrame:
    """Rows history may use: non-null ``date`` after ``since`` (exclusive) on a named street.

    Only the legacy text ``'NULL'`` and real nulls are dropped; ``''`` or
    ``'null'`` are street names like any other.
    """
    cond = F.col("date").isNotNull() & named_street(F.col("street"))
    if since is not None:
        cond = cond & (F.col("date") > _ts(since))
    return rows.filter(cond)


def distinct_with_null(col: Column) -> Column:
    """Aggregate: number of distinct values where null counts as one more value if present."""
    return (F.size(F.collect_set(col)) + F.max(col.isNull().cast("int"))).cast("int")


def jams_hourly(jams: DataFrame, since=None) -> DataFrame:
    """Hourly jam rollup per (city, UTC hour, street, raw level)."""
    rows = history_input_filter(jams, since).select(
        "city_prefix",
        hour_bucket(F.col("date")).alias("gdate_hours"),
        "street",
        F.col("level").alias("raw_level"),
        "uuid",
        "the_geom",
    )
    # A jam is seen in many polls: each distinct line is cut into segments once, not once an observation.
    lines = F.collect_set("the_geom")
    agg = rows.groupBy("city_prefix", "gdate_hours", "street", "raw_level").agg(
        F.count(F.lit(1)).cast("int").alias("total_jams"),
        distinct_with_null(F.col("uuid")).alias("n_uuid"),
        distinct_with_null(F.col("the_geom")).alias("n_geom"),
        merge_segment_sets(F.transform(lines, line_segments)).alias("the_geom"),
    )
    return agg.select(
        "city_prefix", "gdate_hours", "street", level_band(F.col("raw_level")).alias("level"),
        "total_jams", "n_uuid", "n_geom", "the_geom",
    )


def jams_daily(hourly: DataFrame, since=None) -> DataFrame:
    """Daily jam rollup from hourly rows: hourly row count, distinct hours of day, merged line."""
    rows = hourly
    if since is not None:
        rows = rows.filter(F.col("gdate_hours") > _ts(since))
    return rows.groupBy(
        "city_prefix", day_bucket(F.col("gdate_hours")).alias("gdate_days"), "street", "level"
    ).agg(
        F.count(F.lit(1)).cast("int").alias("total_jams"),
        F.sort_array(F.collect_set(hour_of_day(F.col("gdate_hours")))).alias("hours"),
        merge_segment_sets(F.collect_set("the_geom")).alias("the_geom"),
    ).select(*DAILY_COLUMNS)


def accidents_daily(alerts: DataFrame, since=None, types=None) -> DataFrame:
    """Daily alert rollup per (city, UTC day, street): count and sorted distinct points.

    Every alert type counts unless ``types`` lists the ones to keep (exact
    match).  Rows are first counted per (city, day, street, point): that
    shuffle is keyed by the point too, so a street-day holding a large share
    of all alerts is spread over every reducer, and only its distinct points
    reach the final per-street step.
    """
    rows = history_input_filter(alerts, since)
    if types is not None:
        rows = rows.filter(F.col("type").isin(*list(types)))
    keys = ["city_prefix", "gdate_days", "street"]
    per_point = rows.groupBy(
        "city_prefix", day_bucket(F.col("date")).alias("gdate_days"), "street", clean_point(F.col("the_geom")).alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_point.groupBy(*keys).agg(
        F.sum("n").cast("int").alias("total_jams"),
        F.sort_array(F.collect_list("p")).alias("the_geom"),
    ).select(*ACCIDENT_COLUMNS)


def time_buckets(rows: DataFrame) -> DataFrame:
    d = F.col("date")
    return rows.select(
        "city_prefix", "georss_date", "position", "batch_key", "date",
        hour_bucket(d).alias("gdate_hours"), day_bucket(d).alias("gdate_days"), hour_of_day(d).alias("hour"),
    )


def jam_level_band(jams: DataFrame) -> DataFrame:
    return jams.select(
        "city_prefix", "georss_date", "position", "batch_key", "uuid", "level", level_band(F.col("level")).alias("band")
    )


def line_union(jams: DataFrame) -> DataFrame:
    """Merged line and distinct line count of every named street of every city, over all time.

    Distinct (street, segment) and (street, line) pairs are formed first on
    keys that include the geometry, so a street holding a large share of the
    rows is spread over all reducers; only distinct geometry reaches the final
    per-street step.
    """
    named = jams.filter(named_street(F.col("street"))).select("city_prefix", "street", "the_geom")
    segs = (
        named.select("city_prefix", "street", F.explode(line_segments(F.col("the_geom"))).alias("seg"))
        .distinct()
        .groupBy("city_prefix", "street")
        .agg(F.sort_array(F.collect_list("seg")).alias("the_geom"))
    )
    lines = (
        named.select("city_prefix", "street", "the_geom").distinct()
        .groupBy("city_prefix", "street")
        .agg(F.count(F.lit(1)).cast("int").alias("n_lines"))
    )
    empty = F.array().cast(segs.schema["the_geom"].dataType.simpleString())
    return lines.join(segs, ["city_prefix", "street"], "left").select(
        "city_prefix", "street", "n_lines", F.coalesce(F.col("the_geom"), empty).alias("the_geom")
    )


def point_union(alerts: DataFrame) -> DataFrame:
    """Sorted distinct points and row count of every named street of every city.

    Points are deduplicated per (street, point) before the per-street collect.
    """
    named = alerts.filter(named_street(F.col("street"))).select(
        "city_prefix", "street", clean_point(F.col("the_geom")).alias("p")
    )
    per_point = named.groupBy("city_prefix", "street", "p").agg(F.count(F.lit(1)).alias("n"))
    return per_point.groupBy("city_prefix", "street").agg(
        F.sum("n").cast("int").alias("n_rows"),
        F.sort_array(F.collect_list("p")).alias("the_geom"),
    )


def distinct_counts(jams: DataFrame) -> DataFrame:
    """Rows, distinct ids and distinct lines per city and poll day (null counts as one value).

    Written as exact distinct aggregates so Spark plans them with ``Expand``:
    rows are shuffled on (key, value), which stays balanced however large a
    city's day grows.
    """
    return jams.groupBy("city_prefix", "poll_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.countDistinct("uuid") + F.max(F.col("uuid").isNull().cast("long"))).alias("n_uuid"),
        (F.countDistinct("the_geom") + F.max(F.col("the_geom").isNull().cast("long"))).alias("n_geom"),
    )


def hours_affected(jams: DataFrame) -> DataFrame:
    rows = history_input_filter(jams)
    return rows.groupBy("city_prefix", day_bucket(F.col("date")).alias("gdate_days"), "street").agg(
        F.sort_array(F.collect_set(hour_of_day(F.col("date")))).alias("hours")
    ).withColumn("n_hours", F.size("hours"))
