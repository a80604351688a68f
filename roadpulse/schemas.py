"""Schemas of the stored tables (explicit; nothing is inferred from data)."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

POINT = "struct<x:double,y:double>"
LINE = f"array<{POINT}>"
SEGMENTS = f"array<struct<a:{POINT},b:{POINT}>>"

POLL_COLUMNS = "city_prefix string, georss_date timestamp_ntz, poll_day date, position int, batch_key string"

ALERTS_DDL = (
    f"{POLL_COLUMNS}, the_geom {POINT}, country string, city string, reportdescription string, confidence int, "
    "reportrating int, reliability int, date timestamp_ntz, street string, roadtype int, magvar int, nthumbsup int, "
    "type string, subtype string, uuid string, jam_uuid string"
)
JAMS_DDL = (
    f"{POLL_COLUMNS}, the_geom {LINE}, country string, city string, speed double, length double, level int, delay int, "
    "date timestamp_ntz, startnode string, endnode string, street string, roadtype int, type string, turntype string, "
    "uuid string, blockingalert_uuid string"
)
IRREGULARITIES_DDL = (
    f"{POLL_COLUMNS}, the_geom {LINE}, country string, city string, speed double, regularspeed double, length double, "
    "jamlevel int, severity int, highway boolean, trend int, seconds int, delayseconds int, detectiondate timestamp_ntz, "
    "updatedate timestamp_ntz, startnode string, endnode string, street string, ncomments int, nimages int, "
    "nthumbsup int, id bigint, type string, alertscount int, alerts_uuid array<string>"
)
OBSERVATION_DDL = {"alerts": ALERTS_DDL, "jams": JAMS_DDL, "irregularities": IRREGULARITIES_DDL}

JAMS_HOURLY_DDL = (
    f"city_prefix string, gdate_hours timestamp_ntz, street string, level int, total_jams int, n_uuid int, "
    f"n_geom int, the_geom {SEGMENTS}"
)
JAMS_DAILY_DDL = (
    f"city_prefix string, gdate_days timestamp_ntz, street string, level int, total_jams int, hours array<int>, "
    f"the_geom {SEGMENTS}"
)
ACCIDENTS_DAILY_DDL = (
    f"city_prefix string, gdate_days timestamp_ntz, street string, total_jams int, the_geom array<{POINT}>"
)
HISTORY_DDL = {"jams_hourly": JAMS_HOURLY_DDL, "jams_daily": JAMS_DAILY_DDL, "accidents_daily": ACCIDENTS_DAILY_DDL}
HISTORY_TIME = {"jams_hourly": "gdate_hours", "jams_daily": "gdate_days", "accidents_daily": "gdate_days"}

REJECTS_DDL = ("file_path string, city_prefix string, kind string, position int, reason string")
POLLS_DDL = (
    "file_path string, city_prefix string, landed_at timestamp_ntz, status string, start_ms bigint, "
    "georss_date timestamp_ntz, n_alerts int, n_jams int, n_irregularities int, n_rejected int"
)


@lru_cache(maxsize=None)
def _parse(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def struct(ddl: str) -> StructType:
    """A fresh StructType for a DDL string (parsed once per process; needs an active session)."""
    return StructType.fromJson(_parse(ddl).jsonValue())


def observations(kind: str) -> StructType:
    return struct(OBSERVATION_DDL[kind])


def history(table: str) -> StructType:
    return struct(HISTORY_DDL[table])


def rejects() -> StructType:
    return struct(REJECTS_DDL)


def polls() -> StructType:
    return struct(POLLS_DDL)
