"""Point-in-polygon and line-touches-polygon against a plain-Python brute force."""

import random

from roadpulse.operators import spatial as S

AREA_DDL = "area_id bigint, city_prefix string, ring array<struct<x:double,y:double>>"
ALERT_DDL = "city_prefix string, uuid string, the_geom struct<x:double,y:double>"
JAM_DDL = "city_prefix string, uuid string, the_geom array<struct<x:double,y:double>>"

# A concave ring (an L shape), closed.
RING = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0)]


def inside(px, py, ring):
    n, hit = len(ring) - 1, False
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[i + 1]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            hit = not hit
    return hit


def on_boundary(px, py, ring):
    for i in range(len(ring) - 1):
        (x1, y1), (x2, y2) = ring[i], ring[i + 1]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if abs(cross) < 1e-12 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
    return False


def seg_meet(p, q, r, s):
    def o(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return 0 if abs(v) < 1e-12 else (1 if v > 0 else -1)

    def on(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = o(p, q, r), o(p, q, s), o(r, s, p), o(r, s, q)
    if o1 != o2 and o3 != o4 and 0 not in (o1, o2, o3, o4):
        return True
    return (o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p)) or (o4 == 0 and on(r, s, q))


def touches(line, ring):
    if not line:
        return False
    if any(inside(x, y, ring) or on_boundary(x, y, ring) for x, y in line):
        return True
    return any(seg_meet(line[i], line[i + 1], ring[j], ring[j + 1]) for i in range(len(line) - 1) for j in range(len(ring) - 1))


def areas(spark):
    ring = [{"x": float(x), "y": float(y)} for x, y in RING]
    return spark.createDataFrame([(1, "c", ring), (2, "other", ring)], AREA_DDL)


def test_points(spark):
    rnd = random.Random(7)
    pts = [(rnd.randint(-2, 10) / 2, rnd.randint(-2, 10) / 2) for _ in range(300)]
    pts += [(0.5, 0.5), (2, 0), (1, 2), (4, 4), (0, 0)]
    rows = [("c", str(i), {"x": float(x), "y": float(y)}) for i, (x, y) in enumerate(pts)]
    rows.append(("c", "dup", {"x": 0.5, "y": 0.5}))
    rows.append(("c", "dup", {"x": 0.5, "y": 0.5}))
    got = sorted((r.area_id, r.uuid) for r in S.area_filter(spark.createDataFrame(rows, ALERT_DDL), areas(spark)).collect())
    want = sorted(
        (1, u) for u, _, p in [(r[1], None, r[2]) for r in rows] if inside(p["x"], p["y"], RING) or on_boundary(p["x"], p["y"], RING)
    )
    assert got == want


def test_lines(spark):
    rnd = random.Random(11)
    lines = []
    for _ in range(200):
        n = rnd.randint(0, 4)
        lines.append([(rnd.randint(-4, 12) / 2, rnd.randint(-4, 12) / 2) for _ in range(n)])
    lines += [[(2, 2), (2, 3)], [(2, 2), (-1, 2)], [(5, 0.5), (3, 0.5)], [(2, 2)], [(4, 4), (5, 5)]]
    rows = [("c", str(i), [{"x": float(x), "y": float(y)} for x, y in ln]) for i, ln in enumerate(lines)]
    got = sorted(r.uuid for r in S.area_jams(spark.createDataFrame(rows, JAM_DDL), areas(spark)).collect())
    want = sorted(str(i) for i, ln in enumerate(lines) if touches(ln, RING))
    assert got == want
