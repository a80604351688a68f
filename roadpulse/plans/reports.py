"""Read-only reports over the stored observation tables of a dataset folder.

Each function takes ``(spark, base_dir)``, reads the Parquet tables it needs
from ``base_dir`` and returns a lazy DataFrame; nothing is collected.  The
default parameters are the ones a daily report run uses; the operators in
:mod:`roadpulse.operators` take any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import current as C
from roadpulse.operators import history as H
from roadpulse.operators import maplayer as M
from roadpulse.operators import ranking as R
from roadpulse.operators import spatial as S
from roadpulse.sources.tables import read_table

HISTORY_SINCE = "2026-05-10 00:00:00"
RANGE_START, RANGE_END = "2026-05-03", "2026-06-01"
ALL_BANDS = [1, 2, 3]


def _jams(spark, base_dir):
    return read_table(spark, base_dir, "jam_obs")


def _alerts(spark, base_dir):
    return read_table(spark, base_dir, "alert_obs")


def _irregularities(spark, base_dir):
    return read_table(spark, base_dir, "irregularity_obs")


def daily_history(spark: SparkSession, base_dir: str, since=None, between: tuple[str, str] | None = None) -> DataFrame:
    """Daily jam history computed from the jam observations, of all days or at least of those between two dates.

    The bounds are plain comparisons on the event time, so the file scan skips what lies outside.
    """
    jams = _jams(spark, base_dir)
    if between:
        start, end = (F.lit(day[:10]).cast("timestamp_ntz") for day in between)
        jams = jams.filter((F.col("date") >= start) & (F.col("date") < F.timestamp_add("DAY", F.lit(1), end)))
    return H.jams_daily(H.jams_hourly(jams, since), since)


# --- history rollups ----------------------------------------------------------------------

def jams_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.jams_hourly(_jams(spark, base_dir), HISTORY_SINCE).select(*H.HOURLY_COLUMNS)


def jams_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_history(spark, base_dir, HISTORY_SINCE)


def accidents_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.accidents_daily(_alerts(spark, base_dir), HISTORY_SINCE)


def accidents_daily_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.accidents_daily(_alerts(spark, base_dir), HISTORY_SINCE, types=["ACCIDENT"])


def history_input_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = H.history_input_filter(_jams(spark, base_dir), HISTORY_SINCE)
    return rows.select("city_prefix", "georss_date", "position", "batch_key", "date", "street", "level", "uuid")


# Reference SQL (DuckDB dialect, tables as views under their names) for some reports.
JAM_LEVEL_BAND_SQL = """
SELECT city_prefix, georss_date, position, batch_key, uuid, level,
  CASE WHEN level IN (4, 5) THEN 3 WHEN level IN (2, 3) THEN 2 ELSE 1 END AS band
FROM jam_obs
"""

HISTORY_INPUT_FILTER_SQL = """
SELECT city_prefix, georss_date, position, batch_key, date, street, level, uuid
FROM jam_obs
WHERE date IS NOT NULL AND date > TIMESTAMP '2026-05-10 00:00:00'
  AND street IS NOT NULL AND street <> 'NULL'
"""

TIME_BUCKETS_SQL = """
SELECT city_prefix, georss_date, position, batch_key, date,
  CAST(date_trunc('hour', date) AS TIMESTAMP) AS gdate_hours,
  CAST(date_trunc('day', date) AS TIMESTAMP) AS gdate_days,
  CAST(hour(date) AS INTEGER) AS hour
FROM jam_obs
"""

DISTINCT_COUNTS_SQL = """
SELECT city_prefix, poll_day, count(*) AS n_rows,
  count(DISTINCT uuid) + max(CASE WHEN uuid IS NULL THEN 1 ELSE 0 END) AS n_uuid,
  count(DISTINCT the_geom) + max(CASE WHEN the_geom IS NULL THEN 1 ELSE 0 END) AS n_geom
FROM jam_obs
GROUP BY city_prefix, poll_day
"""

HOURS_AFFECTED_SQL = """
SELECT city_prefix, CAST(date_trunc('day', date) AS TIMESTAMP) AS gdate_days, street,
  list_sort(list_distinct(list(CAST(hour(date) AS INTEGER)))) AS hours,
  CAST(count(DISTINCT hour(date)) AS INTEGER) AS n_hours
FROM jam_obs
WHERE date IS NOT NULL AND street IS NOT NULL AND street <> 'NULL'
GROUP BY ALL
"""

JAMS_CURRENT_SQL = """
SELECT j.city_prefix, j.georss_date, j.position, j.batch_key, j.uuid, j.level
FROM jam_obs j
JOIN (SELECT city_prefix, max(georss_date) AS g FROM jam_obs GROUP BY city_prefix) m
  ON j.city_prefix = m.city_prefix AND j.georss_date = m.g
"""

ALERT_TYPE_LEVEL_SQL = """
SELECT city_prefix, georss_date, position, batch_key, type, subtype,
  type || CASE
    WHEN subtype IN ('ACCIDENT_MAJOR', 'HAZARD_ON_ROAD_CAR_STOPPED', 'HAZARD_ON_ROAD_ROAD_KILL',
      'HAZARD_WEATHER_FLOOD', 'HAZARD_WEATHER_HEAVY_RAIN', 'HAZARD_WEATHER_HEAVY_SNOW',
      'HAZARD_WEATHER_HURRICANE', 'HAZARD_WEATHER_MONSOON', 'HAZARD_WEATHER_TORNADO',
      'JAM_HEAVY_TRAFFIC', 'JAM_STAND_STILL_TRAFFIC', 'ROAD_CLOSED_HAZARD') THEN '-high'
    WHEN subtype IN ('HAZARD_ON_ROAD_CONSTRUCTION', 'HAZARD_ON_ROAD_ICE', 'HAZARD_ON_ROAD_LANE_CLOSED',
      'HAZARD_ON_ROAD_OIL', 'HAZARD_WEATHER_FOG', 'HAZARD_WEATHER_FREEZING_RAIN', 'HAZARD_WEATHER_HAIL',
      'JAM_MODERATE_TRAFFIC', 'ROAD_CLOSED_CONSTRUCTION') THEN '-medium'
    ELSE '-low' END AS type_level
FROM alert_obs
"""


def jam_level_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.jam_level_band(_jams(spark, base_dir))


def time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.time_buckets(_jams(spark, base_dir))


def line_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.line_union(_jams(spark, base_dir))


def point_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.point_union(_alerts(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.distinct_counts(_jams(spark, base_dir))


def hours_affected(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.hours_affected(_jams(spark, base_dir))


# --- ranking --------------------------------------------------------------------------------

def history_range_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.history_range_filter(daily_history(spark, base_dir, between=("2026-05-10", "2026-05-20")), "2026-05-10", "2026-05-20", [2, 3])


def jam_recurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    out = R.jam_recurrence(daily_history(spark, base_dir, between=(RANGE_START, RANGE_END)), RANGE_START, RANGE_END, ALL_BANDS)
    return out.select("city_prefix", "level", "street", "the_geom", "total_days", "agg_hours", "hours_json")


def top_recurring_jams(spark: SparkSession, base_dir: str) -> DataFrame:
    out = R.top_recurring_jams(daily_history(spark, base_dir, between=(RANGE_START, RANGE_END)), 10, RANGE_START, RANGE_END, ALL_BANDS)
    return out.select(*R.RANKING_COLUMNS)


def level_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.level_fanout(daily_history(spark, base_dir, between=(RANGE_START, RANGE_END)), 5, RANGE_START, RANGE_END, [3, 1, 3])


def hours_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hours_concat(daily_history(spark, base_dir))


def hours_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hours_by_day(daily_history(spark, base_dir))


def history_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily alert history, newest day first (the presentation order of that table)."""
    return H.accidents_daily(_alerts(spark, base_dir)).orderBy(F.col("gdate_days").desc())


# --- current state --------------------------------------------------------------------------

def alert_type_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.alert_type_level(_alerts(spark, base_dir))


def alerts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.alerts_current(_alerts(spark, base_dir))


def jams_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.jams_current(_jams(spark, base_dir))


def irregularities_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.irregularities_current(_irregularities(spark, base_dir))


# --- areas ----------------------------------------------------------------------------------

def area_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    out = S.area_filter(_alerts(spark, base_dir), read_table(spark, base_dir, "areas"))
    return out.select("area_id", "city_prefix", "georss_date", "position", "batch_key", "uuid", "street", "the_geom")


def area_jams(spark: SparkSession, base_dir: str) -> DataFrame:
    out = S.area_jams(_jams(spark, base_dir), read_table(spark, base_dir, "areas"))
    return out.select("area_id", "city_prefix", "georss_date", "position", "batch_key", "uuid", "street", "level")


def area_current_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    current = C.alerts_current(_alerts(spark, base_dir))
    out = S.area_filter(current, read_table(spark, base_dir, "areas"))
    return out.select("area_id", "city_prefix", "georss_date", "position", "uuid", "type", "subtype", "type_level", "street")


# --- map layers -----------------------------------------------------------------------------

def current_alerts_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.current_alerts_map(C.alerts_current(_alerts(spark, base_dir)))


def current_jams_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.current_jams_map(C.jams_current(_jams(spark, base_dir)))


def jam_history_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.jam_history_map(daily_history(spark, base_dir))


def accident_history_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.accident_history_map(H.accidents_daily(_alerts(spark, base_dir)))


def geojson_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.geojson_export(_irregularities(spark, base_dir))
