"""Map layers: GeoJSON text, Web Mercator coordinates and stable row ids.

A row id is the SHA-256 of the row's identifying columns.  Where the table can
hold identical repeated rows (observation tables), the id also carries the
copy's ordinal among its identical copies; that window is keyed by the hash
itself, so each partition holds only the copies of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geometry import (
    geojson_line,
    geojson_point,
    geojson_points,
    geojson_segments,
    mercator_line,
    mercator_x,
    mercator_y,
    segment_bounds,
)


def _hash(cols: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def with_unique_row_id(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """``row_id`` for a table whose ``key_cols`` are unique."""
    return df.withColumn("row_id", _hash(key_cols))


def with_copy_row_id(df: DataFrame) -> DataFrame:
    """``row_id`` for a table that may hold identical rows: content hash plus copy ordinal."""
    h = df.withColumn("_h", _hash(df.columns))
    w = Window.partitionBy("_h").orderBy("_h")
    return h.withColumn("row_id", F.concat_ws("-", F.col("_h"), F.row_number().over(w).cast("string"))).drop("_h")


def current_alerts_map(current_alerts: DataFrame) -> DataFrame:
    df = with_copy_row_id(current_alerts)
    p = F.col("the_geom")
    return df.select(
        "row_id", "city_prefix", "georss_date", "position", "uuid", "type_level",
        geojson_point(p).alias("geojson"), mercator_x(p["x"]).alias("mx"), mercator_y(p["y"]).alias("my"),
    )


def current_jams_map(current_jams: DataFrame) -> DataFrame:
    df = with_copy_row_id(current_jams)
    line = F.col("the_geom")
    return df.select(
        "row_id", "city_prefix", "georss_date", "position", "uuid", "street", "level",
        geojson_line(line).alias("geojson"), mercator_line(line).alias("merc"),
    )


def jam_history_map(daily: DataFrame) -> DataFrame:
    df = with_unique_row_id(daily, ["city_prefix", "gdate_days", "street", "level"])
    bounds = segment_bounds(F.col("the_geom"))
    return df.select(
        "row_id", "city_prefix", "gdate_days", "street", "level", "total_jams",
        geojson_segments(F.col("the_geom")).alias("geojson"),
        *[c.alias(name) for name, c in bounds.items()],
    )


def accident_history_map(daily_alerts: DataFrame) -> DataFrame:
    df = with_unique_row_id(daily_alerts, ["city_prefix", "gdate_days", "street"])
    return df.select(
        "row_id", "city_prefix", "gdate_days", "street", "total_jams",
        geojson_points(F.col("the_geom")).alias("geojson"), mercator_line(F.col("the_geom")).alias("merc"),
    )


def geojson_export(rows: DataFrame) -> DataFrame:
    """Irregularity lines as GeoJSON LineString text."""
    return rows.select("city_prefix", "georss_date", "position", "id", "street", geojson_line(F.col("the_geom")).alias("geojson"))
