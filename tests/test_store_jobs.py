"""Store-backed jobs: reruns and retries are idempotent, other cities stay untouched."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import history as H
from roadpulse.plans import jobs as J
from roadpulse.plans.runs import setup_cities
from roadpulse.plans.store import KINDS, ObservationStore
from tests.helpers import jams, line

FILES_DDL = "file_path string, city_prefix string, landed_at timestamp_ntz, size_bytes bigint, body string"


def _doc(start, jams_=None, alerts=None):
    d = {"startTimeMillis": start, "endTimeMillis": start + 120000}
    if jams_ is not None:
        d["jams"] = jams_
    if alerts is not None:
        d["alerts"] = alerts
    return json.dumps(d)


def _files(spark, rows):
    return spark.createDataFrame([(p, c, datetime(2026, 5, 4, 0, i), 1, b) for i, (p, c, b) in enumerate(rows)], FILES_DDL)


# Made-up feed records for the test.
JAM = {"line": [{"x": 1, "y": 1}, {"x": 2, "y": 1}], "pubMillis": 1777852800000, "street": "Main", "level": 3, "uuid": 1}
ALERT = {"location": {"x": 1, "y": 1}, "pubMillis": 1777852800000, "type": "ACCIDENT", "subtype": "ACCIDENT_MAJOR"}


def test_ingest_rerun_and_newest_poll(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    files = _files(spark, [
        ("p1", "aaa", _doc(1777852800000, jams_=[JAM, JAM], alerts=[ALERT])),
        ("p2", "aaa", _doc(1777852920000, alerts=[ALERT, {"pubMillis": 5}])),
        ("p1-copy", "aaa", _doc(1777852800000, jams_=[JAM])),
        ("bad", "aaa", "{"),
        ("q1", "bbb", _doc(1777852800000, jams_=[JAM])),
    ])
    out = {r.file_path: r for r in J.ingest_files(store, files, "w1").collect()}
    assert {k: v.status for k, v in out.items()} == {
        "p1": "stored", "p2": "stored", "p1-copy": "duplicate", "bad": "rejected", "q1": "stored"}
    assert (out["p1"].n_jams, out["p1"].n_alerts, out["p2"].n_rejected) == (2, 1, 1)
    assert store.read_obs("jams").count() == 3
    J.refresh_current(store)
    cur = {(r.city_prefix, r.kind): (r.georss_date, r.n_rows) for r in J.refresh_current(store).collect()}
    # aaa's newest poll has no jams: its earlier jams stay current.
    assert cur[("aaa", "jams")][1] == 2 and cur[("aaa", "alerts")][1] == 1
    # A rerun of the same write stores nothing more; a new write of the same files only finds duplicates.
    J.ingest_files(store, files, "w1")
    assert store.read_obs("jams").count() == 3
    again = {r.file_path: r.status for r in J.ingest_files(store, files, "w2").collect()}
    assert again["p1"] == "duplicate" and again["q1"] == "duplicate"
    assert store.read_obs("jams").count() == 3 and store.read_obs("alerts").count() == 2


def test_current_state_follows_the_poll_start_not_poll_day(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    g = line((0, 0), (1, 0))
    rows = jams(spark, [("2026-05-10 08:00:00", "Main", 4, u, g, "2026-05-11 09:00:00") for u in "abc"], city="aaa")
    older = jams(spark, [("2026-05-10 08:00:00", "Main", 4, "d", g, "2026-05-10 09:00:00")], city="aaa")
    for name, kind in store.read_obs("jams").dtypes:
        if name not in rows.columns:
            rows, older = (x.withColumn(name, F.lit(None).cast(kind)) for x in (rows, older))
    # Imported rows may lack poll_day or carry another day.
    odd = F.when(F.col("uuid") == "a", F.lit(None)).when(F.col("uuid") == "b", F.to_date(F.lit("2026-05-09"))).otherwise(F.col("poll_day"))
    store.import_table("jams", rows.withColumn("poll_day", odd).unionByName(older))
    kept = {r.uuid: r.poll_day for r in store.read_obs("jams").collect()}
    assert kept["a"] is None and str(kept["b"]) == "2026-05-09"
    assert [r.n_rows for r in J.refresh_current(store).collect() if r.kind == "jams"] == [3]


def test_city_setup_creates_cleans_and_refuses(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    cities = spark.createDataFrame([("aaa",), ("bbb",)], "city_prefix string")
    held = setup_cities(store, cities)
    assert held.count() == 18 and held.filter("n_rows > 0").count() == 0
    assert all(store._exists(store.path(*t)) for t in [("obs", k) for k in KINDS] + [("current", k) for k in KINDS])
    files = _files(spark, [(c, c, _doc(1777852800000, jams_=[JAM])) for c in ("aaa", "bbb")])
    J.ingest_files(store, files, "w1")
    with pytest.raises(ValueError, match="aaa"):
        setup_cities(store, cities.filter("city_prefix = 'aaa'"))
    setup_cities(store, cities.filter("city_prefix = 'aaa'"), clean=True)
    assert [r.city_prefix for r in store.read_obs("jams").collect()] == ["bbb"]


def _rows():
    g = line((0, 0), (1, 0))
    return [
        ("2026-05-10 08:00:00", "Main", 4, "a", g),
        ("2026-05-11 09:00:00", "Main", 2, "b", g),
        ("2026-05-12 10:00:00", "Oak", 1, "c", g),
    ]


def test_history_rebuild_is_idempotent_and_city_scoped(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "hist"))
    both = jams(spark, _rows(), city="aaa").unionByName(jams(spark, _rows(), city="bbb"))
    J.build_jam_history(store, both)
    before_b = sorted(store.read_history("jams_daily").filter("city_prefix = 'bbb'").collect())
    # Drop one of aaa's days from the input and rebuild from 2026-05-11 12:00 (floored to midnight).
    fewer = both.filter(~((F.col("city_prefix") == "aaa") & (F.col("street") == "Oak")))
    for _ in range(2):
        J.build_jam_history(store, fewer, "2026-05-11 12:00:00", city="aaa")
    daily = store.read_history("jams_daily")
    got = sorted((r.city_prefix, str(r.gdate_days), r.street) for r in daily.collect())
    assert got == [
        ("aaa", "2026-05-10 00:00:00", "Main"), ("aaa", "2026-05-11 00:00:00", "Main"),
        ("bbb", "2026-05-10 00:00:00", "Main"), ("bbb", "2026-05-11 00:00:00", "Main"), ("bbb", "2026-05-12 00:00:00", "Oak"),
    ]
    assert sorted(daily.filter("city_prefix = 'bbb'").collect()) == before_b
    assert store.read_history("jams_hourly").count() == 5


def test_incremental_equals_full(spark, tmp_path):
    rows = jams(spark, _rows() + [("2026-05-10 08:30:00", "Main", 5, "late", line((1, 0), (2, 0)))], city="aaa")
    old, new = rows.filter("uuid != 'late'"), rows.filter("uuid = 'late'")
    store = ObservationStore(spark, str(tmp_path / "inc"))
    J.build_jam_history(store, old)
    J.update_jam_history(store, rows, new)
    full = H.jams_daily(H.jams_hourly(rows))
    assert sorted(store.read_history("jams_daily").drop("bucket_day").collect()) == sorted(full.collect())
