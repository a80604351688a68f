"""Write jobs: ingest polls, refresh current state, build and maintain history.

Each job works on an :class:`~roadpulse.plans.store.ObservationStore`.  Jobs
are reruns-safe: every write replaces whole partitions that belong to one
write id or one (city, day) bucket.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.labels import named_street
from roadpulse.functions.percity import city_days, distinct_cities, ntz, on_days
from roadpulse.functions.timecols import floor_to_day, millis_to_ts
from roadpulse.operators import current as C
from roadpulse.operators import history as H
from roadpulse.operators import ranking as R
from roadpulse.plans.store import KINDS, ObservationStore
from roadpulse.sources import feed as FD

# --- ingest -------------------------------------------------------------------------------


def seen_polls(store: ObservationStore, days: dict[str, list[date]]) -> DataFrame:
    """Files whose polls of the given days are stored, from these days' folders alone."""
    return store.read_polls().filter(on_days(days, "stored_day") & (F.col("status") == "stored"))


def ingest_files(store: ObservationStore, files: DataFrame, write_id: str) -> DataFrame:
    """Ingest landed poll files as one write; return one status row per file.

    Files are judged in (landed_at, file_path) order: a body that is not a
    JSON object or lacks an integral ``startTimeMillis`` is rejected whole; a
    file repeating the (city, poll start) of an earlier accepted file -- in
    this write or an earlier one -- is a duplicate; every other file stores its
    valid records and rejects the rest.  What an earlier attempt of this same
    write has noted is ignored, so a retry or rerun judges its files exactly as
    the first attempt did.

    Bodies are parsed once; the records of stored files are exploded once,
    each with its list of problems, and every output (three observation
    tables, rejects, per-file counts) is a filter or aggregate of that frame.
    """
    polls = FD.parse_polls(files).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    keys = polls.select("file_path", "city_prefix", "landed_at", "readable", "accepted", "start_ms")
    firsts = FD.duplicate_polls(keys).filter(F.col("duplicate_of").isNull())
    # Only the days that these files' polls fall on are looked up, however old the store is.
    days = city_days(keys.filter("accepted").select("city_prefix", F.to_date(millis_to_ts(F.col("start_ms")))))
    seen = seen_polls(store, days).filter(F.col("write_id") != write_id)
    fresh = firsts.join(seen.select("city_prefix", "start_ms").distinct(), ["city_prefix", "start_ms"], "left_anti")
    stored_files = fresh.select("file_path")

    recs = (
        FD.feed_records(polls.join(stored_files, "file_path", "left_semi"))
        .withColumn("problems", FD.record_problems_any(F.col("rec")))
        .withColumn("valid", F.size("problems") == 0)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    for kind in KINDS:
        rows = FD.typed_rows(recs.filter((F.col("kind") == kind) & F.col("valid")), kind)
        store.append_obs(kind, rows.drop("file_path"), write_id)

    rec_rejects = recs.filter(~F.col("valid")).select(
        "file_path", "city_prefix", "kind", F.col("position").cast("int").alias("position"),
        F.array_join("problems", "; ").alias("reason"),
    )
    file_rejects = keys.filter(~F.col("accepted")).select(
        "file_path", "city_prefix", F.lit("poll").alias("kind"), F.lit(None).cast("int").alias("position"),
        FD.file_problem().alias("reason"),
    )
    store.write_rejects(file_rejects.unionByName(rec_rejects), write_id)

    def n_of(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("int")

    counts = recs.groupBy("file_path").agg(
        *[n_of((F.col("kind") == k) & F.col("valid")).alias(f"n_{k}") for k in KINDS],
        n_of(~F.col("valid")).alias("n_rejected"),
    )
    status = (
        keys.join(stored_files.withColumn("_stored", F.lit(True)), "file_path", "left")
        .join(counts, "file_path", "left")
        .withColumn(
            "status",
            F.when(~F.col("accepted"), F.lit("rejected")).when(F.col("_stored"), F.lit("stored")).otherwise(F.lit("duplicate")),
        )
    )
    status = status.select(
        "file_path", "city_prefix", "landed_at", "status", "start_ms",
        F.when(F.col("accepted"), millis_to_ts(F.col("start_ms"))).alias("georss_date"),
        *[F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("int").alias(f"n_{k}") for k in KINDS],
        F.coalesce(F.col("n_rejected"), F.lit(0)).cast("int").alias("n_rejected"),
    )
    store.write_polls(status, write_id)
    recs.unpersist()
    polls.unpersist()
    return store.read_polls().filter(F.col("write_id") == write_id).drop("write_id", "stored_day")


INGEST_COLUMNS = ["file_path", "city_prefix", "status", "georss_date", "n_alerts", "n_jams", "n_irregularities", "n_rejected"]


# --- current state ------------------------------------------------------------------------

def refresh_current(store: ObservationStore, cities: DataFrame | None = None) -> DataFrame:
    """Rewrite the current tables of the given cities (all when None); return a summary."""
    summaries = []
    names = None if cities is None else distinct_cities(cities)
    for kind in KINDS:
        cur = C.latest_rows(store.read_since_current(kind, names))
        if kind == "alerts":
            cur = C.alert_type_level(cur)
        store.write_current(kind, cur)
        written = store.read_current(kind)
        if names is not None:
            written = written.filter(F.col("city_prefix").isin(names))
        summaries.append(C.current_summary(written, kind))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select("city_prefix", "kind", "georss_date", "n_rows")


# --- history ------------------------------------------------------------------------------

def _day_scope(day_from: str | None, city: str | None) -> Column:
    cond = F.lit(True)
    if day_from is not None:
        cond = cond & (F.col("bucket_day") >= F.lit(day_from[:10]).cast("date"))
    if city is not None:
        cond = cond & (F.col("city_prefix") == F.lit(city))
    return cond


def _from_day(rows: DataFrame, day_from: str | None, city: str | None) -> DataFrame:
    rows = rows.filter(F.col("date").isNotNull() & named_street(F.col("street")))
    if day_from is not None:
        rows = rows.filter(F.col("date") >= F.lit(day_from).cast("timestamp_ntz"))
    if city is not None:
        rows = rows.filter(F.col("city_prefix") == F.lit(city))
    return rows


def build_jam_history(store: ObservationStore, jams: DataFrame, since=None, city: str | None = None, scope=None) -> DataFrame:
    """Replace hourly then daily jam history for whole days from ``since`` floored to midnight.

    Hourly rows come from the kept observations with no cutoff; daily rows
    from the hourly table just written.  Returns the new daily rows.
    """
    day_from = floor_to_day(since)
    scope = scope if scope is not None else _day_scope(day_from, city)
    hourly = H.jams_hourly(_from_day(jams, day_from, city)).withColumn("bucket_day", F.to_date("gdate_hours"))
    written = store.replace_buckets("jams_hourly", hourly, scope)
    daily = H.jams_daily(written.drop("bucket_day")).withColumn("bucket_day", F.to_date("gdate_days"))
    return store.replace_buckets("jams_daily", daily, scope).drop("bucket_day")


def build_accident_history(store: ObservationStore, alerts: DataFrame, since=None, types=None, city: str | None = None, scope=None) -> DataFrame:
    day_from = floor_to_day(since)
    scope = scope if scope is not None else _day_scope(day_from, city)
    daily = H.accidents_daily(_from_day(alerts, day_from, city), types=types).withColumn("bucket_day", F.to_date("gdate_days"))
    return store.replace_buckets("accidents_daily", daily, scope).drop("bucket_day")


def rank_stored_history(store: ObservationStore, n: int, start: str, end: str, levels) -> DataFrame:
    """The recurring-jam ranking from stored daily history; folders of days out of range are never opened.

    Rows come by band and then by days jammed, the highest first.
    """
    days = store.read_history("jams_daily").filter((F.col("bucket_day") >= F.lit(start[:10]).cast("date")) & (F.col("bucket_day") <= F.lit(end[:10]).cast("date")))
    top = R.top_recurring_jams(days.drop("bucket_day"), n, start, end, levels)
    return R.report_order(top.select("hours_json", "hours_agg", "city_prefix", "street", "level", "total_days", "geojson"))


def ordered_jam_history(store: ObservationStore, table: str) -> DataFrame:
    """Stored hourly or daily jam history, the buckets with the most jams first."""
    return store.read_history(table).drop("bucket_day").orderBy(F.col("total_jams").desc())


def touched_days(rows: DataFrame) -> dict[str, list[date]]:
    """The event days of each city that usable rows fall on."""
    usable = rows.filter(F.col("date").isNotNull() & named_street(F.col("street")))
    return city_days(usable.select("city_prefix", F.to_date("date")))


def rows_of_days(rows: DataFrame, days: dict[str, list[date]]) -> DataFrame:
    """Observations dated on the given days; the range of days reaches the file scan."""
    every = [d for own in days.values() for d in own]
    if not every:
        return rows.limit(0)
    dated = rows.filter((F.col("date") >= ntz(min(every))) & (F.col("date") < ntz(max(every) + timedelta(days=1))))
    return dated.withColumn("bucket_day", F.to_date("date")).filter(on_days(days, "bucket_day")).drop("bucket_day")


def update_history(store: ObservationStore, jams: DataFrame, alerts: DataFrame, new_jams: DataFrame, new_alerts: DataFrame):
    """Recompute only the event days that new rows touch, over all rows of those days.

    Late rows land in their event day whatever their poll time, so the
    result equals a full rebuild.
    """
    days = touched_days(new_alerts)
    alerts_daily = build_accident_history(store, rows_of_days(alerts, days), scope=on_days(days, "bucket_day"))
    return update_jam_history(store, jams, new_jams), alerts_daily


def update_jam_history(store: ObservationStore, jams: DataFrame, new_jams: DataFrame, days: dict[str, list[date]] | None = None) -> DataFrame:
    """Jam-only form of :func:`update_history`; ``days`` are the new rows' :func:`touched_days` if these are known."""
    days = touched_days(new_jams) if days is None else days
    return build_jam_history(store, rows_of_days(jams, days), scope=on_days(days, "bucket_day"))
