"""Reports compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from roadpulse.plans import jams as J
from roadpulse.plans import reports as R

TABLES = ("jam_obs", "alert_obs")

CASES = [
    (R.jam_level_band, R.JAM_LEVEL_BAND_SQL, None),
    (R.history_input_filter, R.HISTORY_INPUT_FILTER_SQL, None),
    (R.time_buckets, R.TIME_BUCKETS_SQL, None),
    (R.distinct_counts, R.DISTINCT_COUNTS_SQL, None),
    (R.hours_affected, R.HOURS_AFFECTED_SQL, None),
    (J.jam_causes, J.JAM_CAUSES_SQL, None),
    (J.jam_lifetimes, J.JAM_LIFETIMES_SQL, None),
    (J.current_jams_vs_history, J.CURRENT_JAMS_VS_HISTORY_SQL, None),
    (R.jams_current, R.JAMS_CURRENT_SQL, ["city_prefix", "georss_date", "position", "batch_key", "uuid", "level"]),
    (R.alert_type_level, R.ALERT_TYPE_LEVEL_SQL, ["city_prefix", "georss_date", "position", "batch_key", "type", "subtype", "type_level"]),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb.connect()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, con, which, query, sql, cols):
    base = os.path.join(data_dir, which)
    for t in TABLES:
        con.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    df = query(spark, base)
    if cols:
        df = df.select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
