"""Categorical labels: alert severity classes and jam severity bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert subtypes per severity class, as the feed names them.  Any other
# subtype (including empty, null and unknown ones) is "low".
MEDIUM_SUBTYPES = (
    "HAZARD_ON_ROAD_CONSTRUCTION",
    "HAZARD_ON_ROAD_ICE",
    "HAZARD_ON_ROAD_LANE_CLOSED",
    "HAZARD_ON_ROAD_OIL",
    "HAZARD_WEATHER_FOG",
    "HAZARD_WEATHER_FREEZING_RAIN",
    "HAZARD_WEATHER_HAIL",
    "JAM_MODERATE_TRAFFIC",
    "ROAD_CLOSED_CONSTRUCTION",
)
HIGH_SUBTYPES = (
    "ACCIDENT_MAJOR",
    "HAZARD_ON_ROAD_CAR_STOPPED",
    "HAZARD_ON_ROAD_ROAD_KILL",
    "HAZARD_WEATHER_FLOOD",
    "HAZARD_WEATHER_HEAVY_RAIN",
    "HAZARD_WEATHER_HEAVY_SNOW",
    "HAZARD_WEATHER_HURRICANE",
    "HAZARD_WEATHER_MONSOON",
    "HAZARD_WEATHER_TORNADO",
    "JAM_HEAVY_TRAFFIC",
    "JAM_STAND_STILL_TRAFFIC",
    "ROAD_CLOSED_HAZARD",
)


def severity_class(subtype: Column) -> Column:
    """'-high', '-medium' or '-low' suffix for an alert subtype (exact match)."""
    return (
        F.when(subtype.isin(*HIGH_SUBTYPES), F.lit("-high"))
        .when(subtype.isin(*MEDIUM_SUBTYPES), F.lit("-medium"))
        .otherwise(F.lit("-low"))
    )


def type_level(type_col: Column, subtype: Column) -> Column:
    """Alert type plus severity suffix; a null type gives null (``concat`` propagates nulls)."""
    return F.concat(type_col, severity_class(subtype))


def level_band(level: Column) -> Column:
    """Raw jam level 0..5 -> band: 4, 5 -> 3; 2, 3 -> 2; anything else (null included) -> 1."""
    return F.when(level.isin(4, 5), F.lit(3)).when(level.isin(2, 3), F.lit(2)).otherwise(F.lit(1))


def named_street(street: Column) -> Column:
    """Predicate: the row has a street usable by history (not null, not the legacy text 'NULL')."""
    return street.isNotNull() & (street != F.lit("NULL"))
