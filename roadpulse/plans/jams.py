"""Reports on single jams, with reference SQL (DuckDB dialect, tables as views under their names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import jams as J
from roadpulse.operators.current import jams_current
from roadpulse.plans.reports import daily_history
from roadpulse.sources.tables import read_table

JAM_CAUSES_SQL = """
WITH links AS (
  SELECT a.city_prefix, a.jam_uuid, a.uuid AS alert_uuid FROM alert_obs a
  WHERE a.uuid <> '' AND EXISTS (FROM jam_obs j WHERE j.city_prefix = a.city_prefix AND j.uuid = a.jam_uuid AND j.uuid <> '')
  UNION
  SELECT city_prefix, uuid, blockingalert_uuid FROM jam_obs WHERE uuid <> '' AND blockingalert_uuid <> ''
)
SELECT l.city_prefix, l.jam_uuid,
  list_sort(list(DISTINCT l.alert_uuid)) AS alert_uuids,
  coalesce(list_sort(list(DISTINCT a.type) FILTER (WHERE a.type IS NOT NULL)), []) AS alert_types,
  min(a.date) AS first_report
FROM links l JOIN alert_obs a ON a.city_prefix = l.city_prefix AND a.uuid = l.alert_uuid
GROUP BY ALL
"""

JAM_LIFETIMES_SQL = """
SELECT city_prefix, uuid, min(date) AS started, min(georss_date) AS first_seen, max(georss_date) AS last_seen,
  CAST(count(DISTINCT georss_date) AS INTEGER) AS n_polls, max(level) AS peak_level,
  max(delay) FILTER (WHERE delay >= 0) AS peak_delay, coalesce(bool_or(delay = -1), false) AS blocked,
  coalesce(list_sort(list(DISTINCT street) FILTER (WHERE street <> 'NULL')), []) AS streets
FROM jam_obs
WHERE uuid IS NOT NULL
GROUP BY city_prefix, uuid
"""

CURRENT_JAMS_VS_HISTORY_SQL = """
WITH newest AS (SELECT city_prefix, max(georss_date) AS georss_date FROM jam_obs GROUP BY city_prefix),
history AS (
  SELECT DISTINCT city_prefix, street, CAST(date AS DATE) AS day, hour(date) AS hour FROM jam_obs
  WHERE date IS NOT NULL AND street <> 'NULL'
)
SELECT j.city_prefix, j.georss_date, j.position, j.batch_key, j.uuid, j.street, j.level,
  CAST((SELECT count(DISTINCT day) FROM history h WHERE h.city_prefix = j.city_prefix AND h.street = j.street
    AND h.day < CAST(j.georss_date AS DATE)) AS INTEGER) AS days_jammed,
  CAST((SELECT count(DISTINCT day) FROM history h WHERE h.city_prefix = j.city_prefix AND h.street = j.street
    AND h.day < CAST(j.georss_date AS DATE) AND h.hour = hour(j.georss_date)) AS INTEGER) AS days_at_hour
FROM jam_obs j JOIN newest USING (city_prefix, georss_date)
"""


def jam_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts behind each jam, linked in either direction."""
    return J.jam_causes(read_table(spark, base_dir, "jam_obs"), read_table(spark, base_dir, "alert_obs"))


def jam_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each jam began, how long it was seen, how bad it got and on which streets."""
    return J.merge_lifetimes(J.lifetimes_by_day(read_table(spark, base_dir, "jam_obs")))


def current_jams_vs_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current jams with the number of earlier days on which their street was jammed, at all and at this hour."""
    return J.usual_congestion(jams_current(read_table(spark, base_dir, "jam_obs")), daily_history(spark, base_dir))
