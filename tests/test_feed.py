"""Feed parsing rules on small made-up poll documents (invented for these tests)."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.sources import feed as FD

FILES_DDL = "file_path string, city_prefix string, landed_at timestamp_ntz, size_bytes bigint, body string"


def files(spark, bodies):
    rows = [(f"f{i}.json", "tst", datetime(2026, 5, 4, 0, i), len(b), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FILES_DDL)


def doc(**kw):
    d = {"startTimeMillis": 1509235200123, "endTimeMillis": 1509235320123}
    d.update(kw)
    return json.dumps(d)


def test_epoch_millis_keep_fraction(spark):
    f = files(spark, [doc(jams=[{"line": [{"x": 1, "y": 2}], "pubMillis": 1509235200123}])])
    r = FD.jams_flatten(f).first()
    assert r.georss_date == datetime(2017, 10, 29, 0, 0, 0, 123000)
    assert r.date == datetime(2017, 10, 29, 0, 0, 0, 123000)
    t = FD.poll_time_range(f).first()
    assert t.end_time == datetime(2017, 10, 29, 0, 2, 0, 123000)


def test_text_rule_and_coercion(spark):
    base = {"location": {"x": -0.0, "y": 1.5}, "pubMillis": 1509235200123}
    alerts = [
        dict(base, street="O'Donnell \\ Nonell", city="", uuid=123, confidence=2.5, subtype=""),
        dict(base, street=7, city="  ", reportRating="4", type=None),
        dict(base),
    ]
    rows = FD.alerts_flatten(files(spark, [doc(alerts=alerts)])).orderBy("position").collect()
    assert rows[0].street == "O'Donnell \\ Nonell" and rows[0].city is None and rows[0].uuid == "123"
    assert rows[0].confidence == 3 and rows[0].subtype == ""
    assert rows[0].the_geom.x == 0.0 and str(rows[0].the_geom.x) == "0.0"
    assert rows[1].street is None and rows[1].city == "  " and rows[1].reportrating == 4 and rows[1].type is None
    assert rows[2].street is None


def test_irregularity_rules(spark):
    base = {"line": [{"x": 0, "y": 0}, {"x": 1, "y": 1}], "detectionDateMillis": 1, "updateDateMillis": 2}
    irr = [
        dict(base, id="77", severity=2.5, jamLevel=3),
        dict(base, id=5, alerts=[], jamlevel=1, jamLevel=4),
        dict(base, alerts=[{"uuid": "u1"}, {"uuid": 9}, {"x": 1}, {"uuid": "u1"}], alertsCount=7),
    ]
    rows = FD.irregularities_flatten(files(spark, [doc(irregularities=irr)])).orderBy("position").collect()
    assert (rows[0].id, rows[0].severity, rows[0].jamlevel, rows[0].alerts_uuid) == (77, 3, 3, [])
    assert (rows[1].id, rows[1].jamlevel, rows[1].alerts_uuid) == (5, 1, [])
    assert rows[2].alerts_uuid == ["u1", "9", None, "u1"] and rows[2].alertscount == 7


def test_rejects(spark):
    ok_alert = {"location": {"x": 1, "y": 2}, "pubMillis": 5}
    bodies = [
        "{}",
        '{"startTimeMillis": 12, "alerts": [',
        "",
        "[1, 2]",
        doc(alerts=[ok_alert, {"pubMillis": 5}], jams=[{"line": [], "pubMillis": 3}, {"line": [{"x": "a", "y": 1}], "pubMillis": 3}]),
    ]
    f = files(spark, bodies)
    rej = sorted((r.file_path, r.kind, r.position) for r in FD.feed_rejects(f).collect())
    assert rej == [
        ("f0.json", "poll", None), ("f1.json", "poll", None), ("f2.json", "poll", None), ("f3.json", "poll", None),
        ("f4.json", "alerts", 1), ("f4.json", "jams", 1),
    ]
    assert FD.alerts_flatten(f).count() == 1
    jam = FD.jams_flatten(f).first()
    assert jam.the_geom == [] and jam.position == 0
    scan = {r.file_path: r for r in FD.feed_scan(f).collect()}
    assert scan["f0.json"].readable and scan["f0.json"].start_ms is None and scan["f0.json"].n_alerts == 0
    assert not scan["f1.json"].readable and scan["f1.json"].n_alerts is None
    assert (scan["f4.json"].n_alerts, scan["f4.json"].n_jams, scan["f4.json"].n_irregularities) == (2, 2, 0)


def test_kind_select(spark):
    f = files(spark, [doc(alerts=[{}], jams=[{}, {}])])
    got = sorted((r.kind, r.n_records) for r in FD.feed_kind_select(f, ["traffic", "alerts", "traffic"]).collect())
    assert got == [("alerts", 1), ("jams", 2)]
    with pytest.raises(ValueError):
        FD.feed_kind_select(f, ["weather"])


def test_duplicate_polls(spark):
    rows = [
        ("a.json", "tst", datetime(2026, 5, 4, 1), 1, doc()),
        ("b.json", "tst", datetime(2026, 5, 4, 0), 1, doc(alerts=[])),
        ("c.json", "oth", datetime(2026, 5, 4, 2), 1, doc()),
    ]
    f = spark.createDataFrame(rows, FILES_DDL)
    got = {r.file_path: r.duplicate_of for r in FD.duplicate_poll_skip(f).collect()}
    assert got == {"b.json": None, "a.json": "b.json", "c.json": None}


def test_per_object_views_skip_non_objects(spark):
    irr = [{"alerts": [{"uuid": 1}], "alertsCount": "2", "street": "", "id": 3}, 5, "x"]
    f = files(spark, [doc(irregularities=irr)])
    assert [(r.position, r.alerts_uuid, r.alertscount) for r in FD.linked_alert_ids(f).collect()] == [(0, ["1"], 2)]
    assert FD.coerce_columns(f).count() == 1
    t = FD.normalize_text(f).first()
    assert t.street is None and t.reportdescription is None


def test_fields_of_other_types_leave_a_document_readable(spark):
    bodies = ['{"alerts": {}}', '{"startTimeMillis": 5, "alerts": 7, "jams": [{}]}', "{'startTimeMillis': 5}", '{"startTimeMillis": 5, "x": NaN}', "[{}]"]
    scan = [(r.readable, r.start_ms, r.n_alerts, r.n_jams) for r in FD.feed_scan(files(spark, bodies)).orderBy("file_path").collect()]
    assert scan == [(True, None, 0, 0), (True, 5, 0, 1), (False, None, None, None), (False, None, None, None), (False, None, None, None)]


def test_documents_are_read_and_parsed_once_whatever_their_size(spark, tmp_path, capsys):
    record = '{"line": [], "pubMillis": 3, "street": "%s"}' % ("s" * 100_000)
    large = spark.createDataFrame([("f", "tst", datetime(2026, 5, 4), 1399)], "file_path string, city_prefix string, landed_at timestamp_ntz, n int")
    many = F.concat(F.lit('{"startTimeMillis": 5, "jams": ['), F.repeat(F.lit(record + ","), F.col("n")), F.lit(record + "]}"))
    scan = FD.feed_scan(large.withColumn("body", many)).first()
    assert (scan.readable, scan.start_ms, scan.n_jams) == (True, 5, 1400)
    files(spark, [doc()]).write.parquet(str(tmp_path / "polls"))
    FD.feed_rejects(spark.read.parquet(str(tmp_path / "polls"))).explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")[0]
    assert plan.count("Scan parquet") == 1 and "Union" not in plan
