"""Time handling on the UTC wall clock.

Every timestamp is ``timestamp_ntz`` holding UTC.  Conversions are written so
that the session time zone never moves a value: epoch milliseconds are added to
the zone-less epoch, and buckets are cut with date casts and ``timestampadd``
instead of ``date_trunc`` (which goes through the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds -> UTC ``timestamp_ntz`` keeping the millisecond fraction."""
    return F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))


def ts_to_millis(ts: Column) -> Column:
    """UTC ``timestamp_ntz`` -> epoch milliseconds, truncating sub-millisecond digits.

    Built from calendar fields of the zone-less value, so no session-zone cast
    is involved.
    """
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000)
        + F.minute(ts).cast("long") * F.lit(60_000)
        + F.floor(seconds * 1000).cast("long")
    )


def day_bucket(ts: Column) -> Column:
    """Midnight of the timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def hour_bucket(ts: Column) -> Column:
    """Start of the timestamp's hour, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.hour(ts), day_bucket(ts))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def day_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a zone-less timestamp (used as JSON map keys)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def floor_to_day(since) -> str | None:
    """Python-side: floor a cutoff (``datetime``/``str``/``None``) to UTC midnight text."""
    if since is None:
        return None
    text = str(since)
    return text[:10] + " 00:00:00"
