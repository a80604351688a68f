"""Conditions that differ by city, stated as literals so that they prune folders and reach the file scan.

All of them hold one entry per city, or per city and day, never per row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal; built from text, so the session's time zone can't move it."""
    return F.lit(str(value)).cast("timestamp_ntz")


def of_city(values: dict[str, Column], kind: str) -> Column:
    """The value listed for a row's city, null for other cities."""
    if not values:
        return F.lit(None).cast(kind)
    return F.create_map(*[c for city, value in values.items() for c in (F.lit(city), value.cast(kind))])[F.col("city_prefix")]


def on_days(days: dict[str, list[date]], column: str) -> Column:
    """Whether the day in ``column`` is listed for the row's city."""
    listed = of_city({city: F.array(*[F.lit(d) for d in own]) for city, own in days.items()}, "array<date>")
    return F.coalesce(F.array_contains(listed, F.col(column)), F.lit(False))


def city_days(rows: DataFrame) -> dict[str, list[date]]:
    """Distinct (city, day) pairs of a two-column frame, without null days."""
    found: dict[str, list[date]] = {}
    for city, day in rows.distinct().collect():
        if day is not None:
            found.setdefault(city, []).append(day)
    return found


def distinct_cities(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select("city_prefix").distinct().collect())
