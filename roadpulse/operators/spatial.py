"""Polygons of interest: point-in-polygon and line-touches-polygon on plain arrays.

Rings are closed ``array<point>`` (last vertex repeats the first), planar in
degrees, inside by the even-odd rule, boundary included.  Tests are built from
``aggregate`` and ``exists`` over the ring's edges, so they run JVM-side in
generated code.  Areas are a small fixed table (a few per city): they are
broadcast and joined to observations on ``city_prefix``, and a bounding-box
predicate runs before the exact edge tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-9


def _edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(
        F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.element_at(ring, i).alias("p"), F.element_at(ring, i + 1).alias("q")),
    )


def _near_box(px: Column, py: Column, x1, y1, x2, y2) -> Column:
    return (
        (px >= F.least(x1, x2) - EPS) & (px <= F.greatest(x1, x2) + EPS)
        & (py >= F.least(y1, y2) - EPS) & (py <= F.greatest(y1, y2) + EPS)
    )


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    """Point within ``EPS`` of segment ``e`` (p -> q); a box test short-circuits far points."""
    x1, y1, x2, y2 = e["p"]["x"], e["p"]["y"], e["q"]["x"], e["q"]["y"]
    return _near_box(px, py, x1, y1, x2, y2) & _distance_ok(px, py, x1, y1, x2, y2)


def _distance_ok(px, py, x1, y1, x2, y2) -> Column:
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2))).otherwise(F.lit(0.0))
    cx, cy = x1 + t * dx, y1 + t * dy
    return (px - cx) * (px - cx) + (py - cy) * (py - cy) <= F.lit(EPS * EPS)


def _crosses(px: Column, py: Column, e: Column) -> Column:
    """Even-odd ray test: the horizontal ray to +x from (px, py) crosses edge ``e``."""
    x1, y1, x2, y2 = e["p"]["x"], e["p"]["y"], e["q"]["x"], e["q"]["y"]
    straddles = (y1 > py) != (y2 > py)
    x_at = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    return straddles & (px < x_at)


def point_in_ring(p: Column, ring: Column) -> Column:
    """True when point ``p`` lies inside ``ring`` or on its boundary."""
    px, py = p["x"], p["y"]
    edges = _edges(ring)
    on_edge = F.exists(edges, lambda e: _on_segment(px, py, e))
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(_crosses(px, py, e), 1).otherwise(0))
    return on_edge | (crossings % 2 == 1)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _segments_meet(s: Column, e: Column) -> Column:
    """Segments ``s`` and ``e`` (structs p, q) intersect or touch (within ``EPS``)."""
    ax, ay, bx, by = s["p"]["x"], s["p"]["y"], s["q"]["x"], s["q"]["y"]
    cx, cy, dx, dy = e["p"]["x"], e["p"]["y"], e["q"]["x"], e["q"]["y"]
    boxes = (
        (F.least(ax, bx) <= F.greatest(cx, dx) + EPS) & (F.greatest(ax, bx) >= F.least(cx, dx) - EPS)
        & (F.least(ay, by) <= F.greatest(cy, dy) + EPS) & (F.greatest(ay, by) >= F.least(cy, dy) - EPS)
    )
    d1 = _orient(cx, cy, dx, dy, ax, ay)
    d2 = _orient(cx, cy, dx, dy, bx, by)
    d3 = _orient(ax, ay, bx, by, cx, cy)
    d4 = _orient(ax, ay, bx, by, dx, dy)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    touch = _on_segment(ax, ay, e) | _on_segment(bx, by, e) | _on_segment(cx, cy, s) | _on_segment(dx, dy, s)
    return boxes & (proper | touch)


def line_touches_ring(line: Column, ring: Column) -> Column:
    """Some vertex inside/on the ring, or some line segment meets a ring edge."""
    vertex_in = F.exists(line, lambda v: point_in_ring(v, ring))
    segs = _edges(line)
    edges = _edges(ring)
    crossing = F.exists(segs, lambda s: F.exists(edges, lambda e: _segments_meet(s, e)))
    return vertex_in | crossing


def _bbox(ring: Column, prefix: str) -> list[Column]:
    xs = F.transform(ring, lambda v: v["x"])
    ys = F.transform(ring, lambda v: v["y"])
    return [
        F.array_min(xs).alias(f"{prefix}min_x"),
        F.array_max(xs).alias(f"{prefix}max_x"),
        F.array_min(ys).alias(f"{prefix}min_y"),
        F.array_max(ys).alias(f"{prefix}max_y"),
    ]


def _areas(areas: DataFrame) -> DataFrame:
    return F.broadcast(areas.select("area_id", F.col("city_prefix"), "ring", *_bbox(F.col("ring"), "r_")))


def area_filter(alerts: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (area, alert) of the same city with the alert's point inside or on the area."""
    a = _areas(areas)
    p = F.col("the_geom")
    in_box = (
        (p["x"] >= F.col("r_min_x") - EPS) & (p["x"] <= F.col("r_max_x") + EPS)
        & (p["y"] >= F.col("r_min_y") - EPS) & (p["y"] <= F.col("r_max_y") + EPS)
    )
    joined = alerts.join(a, "city_prefix").filter(p.isNotNull() & in_box)
    return joined.filter(point_in_ring(p, F.col("ring"))).drop("ring", "r_min_x", "r_max_x", "r_min_y", "r_max_y")


def area_jams(jams: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per (area, jam) of the same city whose line touches the area."""
    a = _areas(areas)
    line = F.col("the_geom")
    lb = jams.select("*", *_bbox(line, "l_"))
    overlap = (
        (F.col("l_min_x") <= F.col("r_max_x") + EPS) & (F.col("l_max_x") >= F.col("r_min_x") - EPS)
        & (F.col("l_min_y") <= F.col("r_max_y") + EPS) & (F.col("l_max_y") >= F.col("r_min_y") - EPS)
    )
    joined = lb.join(a, "city_prefix").filter((F.size(line) > 0) & overlap)
    keep = joined.filter(line_touches_ring(line, F.col("ring")))
    return keep.drop("ring", "r_min_x", "r_max_x", "r_min_y", "r_max_y", "l_min_x", "l_max_x", "l_min_y", "l_max_y")
