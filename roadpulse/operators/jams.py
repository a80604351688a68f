"""Single jams: their causes, their lifetimes, and how usual they are.

A jam or an alert is a city and an id; its observations are its rows.  All steps group by such ids or by streets and
days, so none of them gathers a city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _identified(rows: DataFrame, column: str = "uuid") -> DataFrame:
    return rows.filter(F.col(column).isNotNull() & (F.col(column) != ""))


def jam_causes(jams: DataFrame, alerts: DataFrame) -> DataFrame:
    """Jams with the alerts that name them or that they name: sorted alert ids and types, and the earliest report.

    Ids that are null or empty identify nothing, and links to jams or alerts without rows don't count.
    """
    jams, alerts = _identified(jams), _identified(alerts)
    reported = alerts.groupBy("city_prefix", F.col("uuid").alias("alert_uuid")).agg(
        F.collect_set("type").alias("types"), F.min("date").alias("first_report"))
    named = _identified(alerts, "jam_uuid").select("city_prefix", F.col("jam_uuid"), F.col("uuid").alias("alert_uuid"))
    named = named.distinct().join(jams.select("city_prefix", F.col("uuid").alias("jam_uuid")).distinct(), ["city_prefix", "jam_uuid"], "left_semi")
    blocked = jams.select("city_prefix", F.col("uuid").alias("jam_uuid"), F.col("blockingalert_uuid").alias("alert_uuid"))
    links = named.unionByName(_identified(blocked, "alert_uuid")).distinct().join(reported, ["city_prefix", "alert_uuid"])
    return links.groupBy("city_prefix", "jam_uuid").agg(
        F.sort_array(F.collect_list("alert_uuid")).alias("alert_uuids"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("types")))).alias("alert_types"),
        F.min("first_report").alias("first_report"),
    )


def lifetimes_by_day(jams: DataFrame) -> DataFrame:
    """What each poll day tells of a jam.  Days can be stored, recomputed alone and merged, since no poll is in two."""
    delay, street = F.col("delay"), F.col("street")
    return jams.filter("uuid is not null").groupBy("city_prefix", "uuid", F.to_date("georss_date").alias("day")).agg(
        F.min("date").alias("started"),
        F.min("georss_date").alias("first_seen"),
        F.max("georss_date").alias("last_seen"),
        F.size(F.collect_set("georss_date")).alias("n_polls"),
        F.max("level").alias("peak_level"),
        F.max(F.when(delay >= 0, delay)).alias("peak_delay"),
        F.coalesce(F.max(delay == -1), F.lit(False)).alias("blocked"),
        F.collect_set(F.when(street != "NULL", street)).alias("streets"),
    )


def merge_lifetimes(days: DataFrame) -> DataFrame:
    """One row a jam from rows of :func:`lifetimes_by_day`."""
    return days.groupBy("city_prefix", "uuid").agg(
        F.min("started").alias("started"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_polls").cast("int").alias("n_polls"),
        F.max("peak_level").alias("peak_level"),
        F.max("peak_delay").alias("peak_delay"),
        F.max("blocked").alias("blocked"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("streets")))).alias("streets"),
    )


def usual_congestion(current: DataFrame, daily: DataFrame) -> DataFrame:
    """Current jams with ``days_jammed`` and ``days_at_hour``: earlier days with jams on their street, and at their hour of day.

    ``daily`` is daily jam history; any band counts.  Only the streets of current jams are looked up in it.
    """
    asked = current.withColumns({"_day": F.to_date("georss_date"), "_hour": F.hour("georss_date")})
    keys = ["city_prefix", "street", "_day", "_hour"]
    past = asked.select(*keys).distinct().join(daily.select("city_prefix", "street", "gdate_days", "hours"), ["city_prefix", "street"])
    counts = past.filter(F.to_date("gdate_days") < F.col("_day")).groupBy(*keys).agg(
        F.countDistinct("gdate_days").alias("days"),
        F.countDistinct(F.when(F.array_contains("hours", F.col("_hour")), F.col("gdate_days"))).alias("same_hour"),
    )
    return asked.join(counts, keys, "left").select(
        "city_prefix", "georss_date", "position", "batch_key", "uuid", "street", "level",
        F.coalesce("days", F.lit(0)).cast("int").alias("days_jammed"),
        F.coalesce("same_hour", F.lit(0)).cast("int").alias("days_at_hour"),
    )
