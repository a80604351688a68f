"""The jam history and ranking on a small hand-worked case."""

from pyspark.sql import functions as F

from roadpulse.operators import history as H
from roadpulse.operators import ranking as R
from tests.helpers import jams, line, ts

A = line((0, 0), (1, 0))
B = line((1, 0), (2, 0))
C = line((5, 5), (6, 5))
SEG_A = {"a": {"x": 0.0, "y": 0.0}, "b": {"x": 1.0, "y": 0.0}}
SEG_B = {"a": {"x": 1.0, "y": 0.0}, "b": {"x": 2.0, "y": 0.0}}
SEG_C = {"a": {"x": 5.0, "y": 5.0}, "b": {"x": 6.0, "y": 5.0}}

ROWS = [
    ("2017-10-20 08:05:00", "Main", 4, "j1", A),
    ("2017-10-20 08:05:00", "Main", 4, "j1", A),
    ("2017-10-20 08:40:00", "Main", 5, "j2", A),
    ("2017-10-20 09:10:00", "Main", 4, "j3", A),
    ("2017-10-21 08:15:00", "Main", 4, "j4", A),
    ("2017-10-22 18:00:00", "Main", 4, "j5", A),
    ("2017-10-22 18:30:00", "Main", 4, None, C),
    ("2017-10-20 00:00:00", "Oak", 2, "j6", B),
    ("2017-10-20 00:30:00", "Oak", 2, "j7", B),
    ("2017-10-20 07:00:00", "Oak", 3, "j8", B),
    ("2017-10-21 07:00:00", "Oak", None, "j9", B),
    ("2017-10-21 07:10:00", None, 4, "j10", B),
]


def _segs(rowval):
    return [s.asDict(recursive=True) for s in rowval]


def test_hourly_rows(spark):
    h = H.jams_hourly(jams(spark, ROWS), "2017-10-19 00:00:00")
    got = sorted(
        (str(r.gdate_hours), r.street, r.level, r.total_jams, r.n_uuid, r.n_geom, len(r.the_geom)) for r in h.collect()
    )
    assert got == sorted([
        ("2017-10-20 08:00:00", "Main", 3, 2, 1, 1, 1),
        ("2017-10-20 08:00:00", "Main", 3, 1, 1, 1, 1),
        ("2017-10-20 09:00:00", "Main", 3, 1, 1, 1, 1),
        ("2017-10-21 08:00:00", "Main", 3, 1, 1, 1, 1),
        ("2017-10-22 18:00:00", "Main", 3, 2, 2, 2, 2),
        ("2017-10-20 00:00:00", "Oak", 2, 2, 2, 1, 1),
        ("2017-10-20 07:00:00", "Oak", 2, 1, 1, 1, 1),
        ("2017-10-21 07:00:00", "Oak", 1, 1, 1, 1, 1),
    ])
    ac = h.filter(F.col("gdate_hours") == F.lit("2017-10-22 18:00:00").cast("timestamp_ntz")).first()
    assert _segs(ac.the_geom) == [SEG_A, SEG_C]


def test_daily_rows(spark):
    d = H.jams_daily(H.jams_hourly(jams(spark, ROWS), "2017-10-19 00:00:00"), "2017-10-19 00:00:00")
    got = sorted((str(r.gdate_days), r.street, r.level, r.total_jams, list(r.hours)) for r in d.collect())
    assert got == sorted([
        ("2017-10-20 00:00:00", "Main", 3, 3, [8, 9]),
        ("2017-10-21 00:00:00", "Main", 3, 1, [8]),
        ("2017-10-22 00:00:00", "Main", 3, 1, [18]),
        ("2017-10-20 00:00:00", "Oak", 2, 2, [0, 7]),
        ("2017-10-21 00:00:00", "Oak", 1, 1, [7]),
    ])


def _daily(spark):
    return H.jams_daily(H.jams_hourly(jams(spark, ROWS), "2017-10-19 00:00:00"), "2017-10-19 00:00:00")


def test_ranking(spark):
    top = R.top_recurring_jams(_daily(spark), 10, "2017-10-19", "2017-10-31", [1, 2, 3])
    got = sorted((r.level, r.street, r.total_days, list(r.hours_agg)) for r in top.collect())
    assert got == [(1, "Oak", 1, [7]), (2, "Oak", 1, [0, 7]), (3, "Main", 1, [18]), (3, "Main", 2, [8, 9])]
    main2 = [r for r in top.collect() if r.level == 3 and r.total_days == 2][0]
    assert main2.hours_json == '[{"2017-10-20T00:00:00":[8,9]},{"2017-10-21T00:00:00":[8]}]'
    assert main2.geojson == '{"type":"LineString","coordinates":[[0.0,0.0],[1.0,0.0]]}'


def test_ranking_limit_and_bounds(spark):
    one = R.top_recurring_jams(_daily(spark), 1, "2017-10-19", "2017-10-31", [1, 2, 3]).collect()
    assert sorted((r.level, r.total_days) for r in one) == [(1, 1), (2, 1), (3, 2)]
    later = R.top_recurring_jams(_daily(spark), 10, "2017-10-20", "2017-10-31", [1, 2, 3]).collect()
    assert not [r for r in later if r.level == 2]


def test_repeated_level_repeats_rows(spark):
    out = R.level_fanout(_daily(spark), 10, "2017-10-19", "2017-10-31", [3, 1, 3]).collect()
    assert sorted((r.level_position, r.level) for r in out) == [(0, 3), (0, 3), (1, 1), (2, 3), (2, 3)]
