"""Compaction, dropped cities, backfills and legacy imports on hand-worked rows."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadpulse.operators.legacy import legacy_values
from roadpulse.operators.ranking import top_recurring_jams
from roadpulse.plans import jobs as J
from roadpulse.plans import store as S
from roadpulse.plans.store import ObservationStore
from tests.helpers import jams, line

G = line((0, 0), (1, 0))


def observations(spark, store, polls, city="aaa"):
    """Jam rows with all stored columns; polls are (poll time or None, id)."""
    rows = jams(spark, [("2026-05-01 08:00:00", "Main", 4, uuid, G, poll or "2026-05-01") for poll, uuid in polls], city)
    dated = F.when(F.col("uuid").isin([u for p, u in polls if p]), F.col("georss_date"))
    rows = rows.withColumn("georss_date", dated)
    for name, kind in store.read_obs("jams").dtypes:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    return rows


def held(store):
    return Counter((r.city_prefix, r.uuid) for r in store.read_obs("jams").collect())


def files(store, day, city="aaa"):
    found = store.file_report("jams").filter((F.col("city_prefix") == city) & F.col("day").eqNullSafe(F.lit(day))).collect()
    return [(r.closed, r.n_rows, r.n_files) for r in found]


@pytest.fixture
def store(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    polls = [[("2026-05-04 08:00:00", "a"), ("2026-05-05 08:00:00", "x")], [("2026-05-04 08:02:00", "b"), (None, "n")], [("2026-05-04 08:02:00", "b"), ("2026-05-05 08:02:00", "y")]]
    for nth, own in enumerate(polls):
        store.import_table("jams", observations(spark, store, own), f"w{nth}")
    store.import_table("jams", observations(spark, store, [("2026-05-04 09:00:00", "other")], "bbb"), "w9")
    return store


BEFORE = Counter({("aaa", "a"): 1, ("aaa", "b"): 2, ("aaa", "x"): 1, ("aaa", "y"): 1, ("aaa", "n"): 1, ("bbb", "other"): 1})


def test_compaction_rewrites_closed_days_only(spark, store):
    assert files(store, date(2026, 5, 4)) == [(True, 3, 3)] and held(store) == BEFORE
    rows = Counter(map(str, store.read_obs("jams").collect()))
    for _ in range(2):
        store.compact("jams")
        assert Counter(map(str, store.read_obs("jams").collect())) == rows
        assert files(store, date(2026, 5, 4)) == [(True, 3, 1)]
        assert files(store, date(2026, 5, 5)) == [(False, 2, 2)] and files(store, None) == [(False, 1, 1)]
        assert files(store, date(2026, 5, 4), "bbb") == [(False, 1, 1)]
    # A late row of a closed day counts at once, and after the next compaction; a repeated write adds nothing.
    store.import_table("jams", observations(spark, store, [("2026-05-04 10:00:00", "late")]), "w4")
    store.import_table("jams", observations(spark, store, [("2026-05-04 08:00:00", "a"), ("2026-05-05 08:00:00", "x")]), "w0")
    late = BEFORE + Counter([("aaa", "late")])
    assert held(store) == late
    store.compact("jams")
    assert held(store) == late and files(store, date(2026, 5, 4)) == [(True, 4, 2)]


def test_stopped_compaction_loses_and_doubles_nothing(store, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ObservationStore, "_commit_layout", stop)
        store.compact("jams")
    assert held(store) == BEFORE
    store.drop_cities(["bbb"])
    rest = BEFORE - Counter([("bbb", "other")])
    assert held(store) == rest
    store.compact("jams")
    assert held(store) == rest and files(store, date(2026, 5, 4)) == [(True, 3, 1)]


def test_dropped_city_can_be_stored_again_by_the_same_write(spark, store):
    store.compact("jams")
    store.drop_cities(["aaa"])
    assert held(store) == Counter([("bbb", "other")])
    store.import_table("jams", observations(spark, store, [("2026-05-03 08:00:00", "a"), ("2026-05-04 08:00:00", "x")]), "w0")
    again = Counter([("bbb", "other"), ("aaa", "a"), ("aaa", "x")])
    assert held(store) == again
    store.compact("jams")
    assert held(store) == again and files(store, date(2026, 5, 3)) == [(True, 1, 1)]


def body(start, **kinds):
    return json.dumps({"startTimeMillis": start, **kinds})


# Made-up feed records and polls for the tests; the polls start on 2026-05-04 and 2026-05-20.
JAM = {"line": [{"x": 1, "y": 1}, {"x": 2, "y": 1}], "pubMillis": 1777852800000, "street": "Main", "level": 3, "uuid": 1}
ALERT = {"location": {"x": 1, "y": 1}, "pubMillis": 1777852800000, "street": "Main", "type": "ACCIDENT"}
OLD, NEW = 1777852800000, 1779235200000


def test_ranking_from_stored_history(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    rows = [(f"2026-05-{day:02d} 08:00:00", street, level, "u", G) for day, street, level in
            [(4, "Main", 4), (5, "Main", 4), (6, "Main", 1), (5, "Oak", 5), (30, "Oak", 5), (3, "Elm", 1)]]
    J.build_jam_history(store, jams(spark, rows))
    top = J.rank_stored_history(store, 10, "2026-05-03", "2026-05-30", [1, 2, 3])
    assert [(r.level, r.total_days, r.street) for r in top.collect()] == [(3, 2, "Main"), (3, 1, "Oak"), (1, 1, "Main")]
    plain = top_recurring_jams(store.read_history("jams_daily"), 10, "2026-05-03", "2026-05-30", [1, 2, 3])
    assert sorted(top.collect()) == sorted(plain.select(top.columns).collect())
    assert [r.total_jams for r in J.ordered_jam_history(store, "jams_hourly").collect()] == [1] * 6


def test_legacy_values_follow_the_schema(spark):
    ddl = "city_prefix string, batch_key string, georss_date timestamp_ntz, poll_day date, street string, ids array<string>, level int"
    at = datetime(2026, 5, 4, 23, 59)
    rows = [("NULL", "NULL", at, None, "NULL", [None], 1), ("a", "b", None, date(2026, 5, 4), "null ", None, None),
            ("a", "b", at, at.date(), "", [None, None], 2), ("a", "b", at, at.date(), "NULL", ["x", None], 2)]
    once = legacy_values(spark.createDataFrame(rows, ddl))
    assert [tuple(r) for r in once.collect()] == [
        ("NULL", "NULL", at, at.date(), None, [], 1), ("a", "b", None, None, "null ", [], None),
        ("a", "b", at, at.date(), "", [None, None], 2), ("a", "b", at, at.date(), None, ["x", None], 2)]
    assert legacy_values(once).collect() == once.collect()


def test_imported_days_are_grouped_into_few_files(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path / "store"))
    polls = [(f"2026-05-{4 + n % 3:02d} 08:{n:02d}:00", f"u{n}") for n in range(24)]
    store.import_table("jams", observations(spark, store, polls).repartition(8))
    assert [files(store, date(2026, 5, day)) for day in (4, 5, 6)] == [[(False if day == 6 else True, 8, 1)] for day in (4, 5, 6)]


def test_compaction_shuffles_rows_once(spark, store):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store._dealt(store._parts("jams", store._layout("jams"))[0])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("grouped", [True, False])
def test_a_write_keeps_some_days_open_and_sorts_only_beyond_them(spark, tmp_path, monkeypatch, grouped):
    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **b: seen.append(spark.conf.get(name)) or write(*a, **b))
    store, before = ObservationStore(spark, str(tmp_path)), spark.conf.get(name)
    polls = [(f"2026-05-{1 + i % 7:02d} 08:00:00", f"u{i}") for i in range(30)] + [(None, "none")]
    rows = observations(spark, store, polls).coalesce(1)
    for most in (32, 2):
        monkeypatch.setattr(S, "OPEN_FILES", most)
        store.import_table("jams", rows, f"open-{most}", grouped=grouped)
    assert seen == ["32", "2"] and spark.conf.get(name) == before
    assert held(store) == Counter({("aaa", uuid): 2 for _, uuid in polls})
