"""Geometry on plain Spark types.

A point is ``struct<x:double,y:double>`` (x longitude, y latitude, WGS 84); a
line is ``array<point>`` in travel order.  A merged line is a sorted distinct
``array<struct<a:point,b:point>>`` of undirected segments: each consecutive
vertex pair ordered so that ``a`` is the smaller point (by x, then y),
zero-length pairs dropped.  Merging is associative and commutative, so hourly
merges can be merged again into daily ones, and the result is usable as a
grouping key.  Everything is a built-in (JVM-side) expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0

POINT_TYPE = "struct<x:double,y:double>"
LINE_TYPE = f"array<{POINT_TYPE}>"
SEGMENT_TYPE = f"struct<a:{POINT_TYPE},b:{POINT_TYPE}>"
SEGMENTS_TYPE = f"array<{SEGMENT_TYPE}>"


def point(x: Column, y: Column) -> Column:
    """Point from two numeric columns; ``+ 0.0`` turns -0.0 into 0.0 so equal points compare equal."""
    return F.struct((x.cast("double") + F.lit(0.0)).alias("x"), (y.cast("double") + F.lit(0.0)).alias("y"))


def clean_point(p: Column) -> Column:
    """Normalise -0.0 in a stored point (null stays null)."""
    return F.when(p.isNotNull(), point(p["x"], p["y"]))


def line_segments(line: Column) -> Column:
    """Undirected, sorted, distinct segments of one line (empty for lines of < 2 distinct vertices).

    One ``zip_with`` pass pairs each vertex with the next; each pair is
    normalised (-0.0 -> 0.0) and ordered with ``least``/``greatest``.
    """
    k = F.greatest(F.size(line) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(line, 1, k),
        F.slice(line, 2, k),
        lambda p, q: F.struct(
            F.least(point(p["x"], p["y"]), point(q["x"], q["y"])).alias("a"),
            F.greatest(point(p["x"], p["y"]), point(q["x"], q["y"])).alias("b"),
        ),
    )
    nonzero = F.filter(pairs, lambda s: s["a"] != s["b"])
    return F.sort_array(F.array_distinct(nonzero))


def merge_segment_sets(collected: Column) -> Column:
    """Union of collected segment arrays (``collect_set``/``collect_list`` output)."""
    return F.sort_array(F.array_distinct(F.flatten(collected)))


# --- projections ---------------------------------------------------------------------------

def mercator_x(x: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(x)


def mercator_y(y: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(3.141592653589793 / 4.0) + F.radians(y) / 2.0))


def mercator_point(p: Column) -> Column:
    return F.struct(mercator_x(p["x"]).alias("x"), mercator_y(p["y"]).alias("y"))


def mercator_line(line: Column) -> Column:
    return F.transform(line, mercator_point)


# --- GeoJSON ------------------------------------------------------------------------------

def _coord(p: Column) -> Column:
    return F.array(p["x"], p["y"])


def geojson_point(p: Column) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"), _coord(p).alias("coordinates")))


def geojson_line(line: Column) -> Column:
    return F.to_json(F.struct(F.lit("LineString").alias("type"), F.transform(line, _coord).alias("coordinates")))


def geojson_segments(segs: Column) -> Column:
    """One segment -> LineString; none or several -> MultiLineString of two-point lines."""
    seg_coords = F.transform(segs, lambda s: F.array(_coord(s["a"]), _coord(s["b"])))
    single = F.to_json(F.struct(F.lit("LineString").alias("type"), F.element_at(seg_coords, 1).alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiLineString").alias("type"), seg_coords.alias("coordinates")))
    return F.when(F.size(segs) == 1, single).otherwise(multi)


def geojson_points(pts: Column) -> Column:
    """One point -> Point; several -> MultiPoint in stored order."""
    single = F.to_json(F.struct(F.lit("Point").alias("type"), _coord(F.element_at(pts, 1)).alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPoint").alias("type"), F.transform(pts, _coord).alias("coordinates")))
    return F.when(F.size(pts) == 1, single).otherwise(multi)


def segment_bounds(segs: Column) -> dict[str, Column]:
    """Web Mercator bounds of the endpoints of a segment set (nulls when empty)."""
    pts = F.flatten(F.transform(segs, lambda s: F.array(s["a"], s["b"])))
    xs = F.transform(pts, lambda p: mercator_x(p["x"]))
    ys = F.transform(pts, lambda p: mercator_y(p["y"]))
    return {
        "min_mx": F.array_min(xs),
        "min_my": F.array_min(ys),
        "max_mx": F.array_max(xs),
        "max_my": F.array_max(ys),
    }
