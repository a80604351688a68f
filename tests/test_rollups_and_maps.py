"""Alert rollups, merged geometry, map layers, single jams and outages on hand-worked rows."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadpulse.operators import history as H
from roadpulse.operators import jams as J
from roadpulse.operators import maplayer as M
from roadpulse.operators import ranking as R
from roadpulse.operators.outages import feed_outages
from tests.helpers import jams, line, ts

ALERTS = "city_prefix string, georss_date timestamp_ntz, position int, date timestamp_ntz, street string, type string, uuid string, jam_uuid string, the_geom struct<x:double,y:double>"


def alerts(spark, rows):
    """rows: (date, street, type, uuid, jam_uuid, point)"""
    out = [("tst", ts("2026-05-04 08:00:00"), i, d and ts(d), s, t, u, j, p and {"x": p[0], "y": p[1]}) for i, (d, s, t, u, j, p) in enumerate(rows)]
    return spark.createDataFrame(out, ALERTS)


def test_daily_alerts_and_merged_points(spark):
    rows = alerts(spark, [
        ("2026-05-04 08:00:00", "Main", "ACCIDENT", "a", None, (2.0, 1.0)),
        ("2026-05-04 23:59:59", "Main", "HAZARD", "b", None, (-0.0, 1.0)),
        ("2026-05-04 09:00:00", "Main", "ACCIDENT", "c", None, (2.0, 1.0)),
        ("2026-05-05 00:00:00", "Main", "ACCIDENT", "d", None, (0.0, 1.0)),
        ("2026-05-04 08:00:00", "NULL", "ACCIDENT", "e", None, (1.0, 1.0)),
        (None, "Main", "ACCIDENT", "f", None, (5.0, 5.0)),
    ])
    daily = {(r.gdate_days.day, r.street): (r.total_jams, [tuple(p) for p in r.the_geom]) for r in H.accidents_daily(rows).collect()}
    assert daily == {(4, "Main"): (3, [(0.0, 1.0), (2.0, 1.0)]), (5, "Main"): (1, [(0.0, 1.0)])}
    assert {r.gdate_days.day: r.total_jams for r in H.accidents_daily(rows, types=["ACCIDENT"]).collect()} == {4: 2, 5: 1}
    assert [r.total_jams for r in H.accidents_daily(rows, since="2026-05-04 09:00:00").orderBy("gdate_days").collect()] == [1, 1]
    merged = H.point_union(rows).collect()
    assert [(r.street, r.n_rows, [tuple(p) for p in r.the_geom]) for r in merged] == [("Main", 5, [(0.0, 1.0), (2.0, 1.0), (5.0, 5.0)])]
    layer = {r.gdate_days.day: json.loads(r.geojson) for r in M.accident_history_map(H.accidents_daily(rows)).collect()}
    assert layer == {4: {"type": "MultiPoint", "coordinates": [[0, 1], [2, 1]]}, 5: {"type": "Point", "coordinates": [0, 1]}}


def test_merged_lines_hours_and_layers(spark):
    there, back, longer = line((0, 0), (1, 0)), line((1, 0), (0, 0)), line((0, 0), (1, 0), (1, 1))
    rows = jams(spark, [
        ("2026-05-04 08:00:00", "Main", 4, "a", there), ("2026-05-04 08:30:00", "Main", 5, "b", back),
        ("2026-05-05 09:00:00", "Main", 4, "c", longer), ("2026-05-05 10:00:00", "Dot", 1, "d", line((3, 3))),
    ])
    union = {r.street: (r.n_lines, [(tuple(s.a), tuple(s.b)) for s in r.the_geom]) for r in H.line_union(rows).collect()}
    assert union == {"Main": (3, [((0, 0), (1, 0)), ((1, 0), (1, 1))]), "Dot": (1, [])}
    daily = H.jams_daily(H.jams_hourly(rows))
    hours = {(r.street, r.level): (r.total_days, r.agg_hours, r.agg_hr_ln, r.hours_distinct) for r in R.hours_concat(daily).collect()}
    # Raw levels 4 and 5 are two hourly rows of one band and hour.
    assert hours == {("Main", 3): (2, [8, 9], 2, [8, 9]), ("Dot", 1): (1, [10], 1, [10])}
    layer = {(r.street, r.gdate_days.day): (json.loads(r.geojson), r.min_mx, r.max_my) for r in M.jam_history_map(daily).collect()}
    assert layer[("Main", 4)] == ({"type": "LineString", "coordinates": [[0, 0], [1, 0]]}, 0.0, layer[("Main", 4)][2])
    assert layer[("Main", 5)][0]["type"] == "MultiLineString" and round(layer[("Main", 5)][2]) == 111325
    assert layer[("Dot", 5)] == ({"type": "MultiLineString", "coordinates": []}, None, None)
    twice = M.current_jams_map(rows.unionByName(rows)).collect()
    assert len({r.row_id for r in twice}) == 8 and json.loads(twice[0].geojson)["type"] == "LineString"
    exported = M.geojson_export(rows.withColumn("id", F.lit(1))).filter("street = 'Dot'").first()
    assert json.loads(exported.geojson) == {"type": "LineString", "coordinates": [[3, 3]]}


def test_jam_causes_in_both_directions(spark):
    stored = jams(spark, [("2026-05-04 08:00:00", "Main", 4, u, line((0, 0), (1, 0))) for u in ["1", "1", "2", "", None]])
    links = {"1": "b", "2": "gone"}
    stored = stored.withColumn("blockingalert_uuid", F.create_map(*[F.lit(x) for kv in links.items() for x in kv])[F.col("uuid")])
    reports = alerts(spark, [
        ("2026-05-04 09:00:00", None, "JAM", "a", "1", None), ("2026-05-04 07:00:00", None, None, "a", None, None),
        ("2026-05-04 08:00:00", None, "ACCIDENT", "b", "none", None), (None, None, "X", "", "1", None), (None, None, "X", "c", "", None),
    ])
    found = [tuple(r) for r in J.jam_causes(stored, reports).collect()]
    assert found == [("tst", "1", ["a", "b"], ["ACCIDENT", "JAM"], datetime(2026, 5, 4, 7))]


def test_jam_lifetimes_merge_days(spark):
    g = line((0, 0), (1, 0))
    rows = jams(spark, [
        ("2026-05-04 23:00:00", "b", 2, "1", g, "2026-05-04 23:58:00"), ("2026-05-04 22:00:00", "NULL", 4, "1", g, "2026-05-05 00:00:00"),
        ("2026-05-04 23:00:00", "B", 1, "1", g, "2026-05-05 00:00:00"), ("2026-05-04 23:00:00", "b", 2, None, g),
    ]).withColumn("delay", F.when(F.col("level") == 4, -1).otherwise(F.col("level") * 10))
    found = [tuple(r) for r in J.merge_lifetimes(J.lifetimes_by_day(rows)).collect()]
    assert found == [("tst", "1", ts("2026-05-04 22:00:00"), ts("2026-05-04 23:58:00"), ts("2026-05-05 00:00:00"), 2, 4, 20, True, ["B", "b"])]
    bare = rows.filter("level = 4").withColumns({"georss_date": F.lit(None).cast("timestamp_ntz"), "delay": F.lit(None).cast("int")})
    found = J.merge_lifetimes(J.lifetimes_by_day(bare)).first()
    assert (found.n_polls, found.first_seen, found.peak_delay, found.blocked, found.streets) == (0, None, None, False, [])


def test_usual_congestion_counts_earlier_days_of_the_street(spark):
    g = line((0, 0), (1, 0))
    past = [("2026-05-01 08:10:00", "Main", 4, "a", g), ("2026-05-01 08:20:00", "Main", 1, "a", g), ("2026-05-02 09:00:00", "Main", 1, "b", g),
            ("2026-05-04 08:00:00", "Main", 4, "c", g), ("2026-05-01 08:00:00", "main", 4, "d", g)]
    now = [("2026-05-04 08:30:00", s, 4, "n", g, "2026-05-04 08:40:00") for s in ("Main", "Main", "Oak", "NULL", None)]
    daily = H.jams_daily(H.jams_hourly(jams(spark, past)))
    found = sorted((r.street or "", r.days_jammed, r.days_at_hour) for r in J.usual_congestion(jams(spark, now), daily).collect())
    assert found == [("", 0, 0), ("Main", 2, 1), ("Main", 2, 1), ("NULL", 0, 0), ("Oak", 0, 0)]


def test_outages_within_and_across_days(spark):
    minute, day = 60_000, 86_400_000
    starts = [0, 2 * minute, 2 * minute, 5 * minute - 1, 10 * minute, day - minute, day + minute, 3 * day]
    polls = spark.createDataFrame([("tst", s) for s in reversed(starts)] + [("one", 5)], "city_prefix string, start_ms long")
    found = sorted((r.city_prefix, r.last_before, r.missed_polls) for r in feed_outages(polls).collect())

    def at(ms):
        return datetime(1970, 1, 1) + timedelta(milliseconds=ms)

    assert found == [("tst", at(5 * minute - 1), 2), ("tst", at(10 * minute), 714), ("tst", at(day + minute), 1439)]
