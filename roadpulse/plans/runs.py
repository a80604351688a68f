"""Store-backed jobs run end to end over a dataset folder.

Each function takes ``(spark, base_dir)``, creates a fresh store under the
session's shared checkpoint folder, loads what the job needs from the
dataset's tables, runs the job, and returns what the job left behind, read
back from the written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.percity import distinct_cities
from roadpulse.functions.timecols import floor_to_day
from roadpulse.operators import dedup as D
from roadpulse.operators import history as H
from roadpulse.operators.legacy import legacy_values
from roadpulse.plans import jobs as J
from roadpulse.plans.store import KINDS, ObservationStore
from roadpulse.session import new_work_dir
from roadpulse.sources import feed as FD
from roadpulse.sources.tables import read_table

TABLE_OF_KIND = {"alerts": "alert_obs", "jams": "jam_obs", "irregularities": "irregularity_obs"}


def fresh_store(spark: SparkSession, name: str) -> ObservationStore:
    return ObservationStore(spark, new_work_dir(spark, name))


def load_observations(store: ObservationStore, spark: SparkSession, base_dir: str, kinds=KINDS) -> None:
    for kind in kinds:
        store.import_table(kind, read_table(spark, base_dir, TABLE_OF_KIND[kind]))


# --- ingest -------------------------------------------------------------------------------

def poll_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every landed poll file once; status per file. A second run stores nothing more."""
    store = fresh_store(spark, "poll-ingest")
    files = read_table(spark, base_dir, "poll_files")
    J.ingest_files(store, files, "ingest-1")
    J.refresh_current(store, files.select("city_prefix"))
    return store.read_polls().filter(F.col("write_id") == "ingest-1").select(*J.INGEST_COLUMNS)


def _append(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    store = fresh_store(spark, f"{kind}-append")
    store.import_table(kind, read_table(spark, base_dir, TABLE_OF_KIND[kind]))
    files = read_table(spark, base_dir, "poll_files").filter(F.col("city_prefix") == "vld")
    batch = FD.flatten(FD.parse_polls(files), kind).drop("file_path")
    store.append_obs(kind, batch, "append-vld-1")
    return store.read_obs(kind)


def alerts_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append(spark, base_dir, "alerts")


def jams_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append(spark, base_dir, "jams")


def irregularities_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return _append(spark, base_dir, "irregularities")


# --- current state ------------------------------------------------------------------------

def current_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    store = fresh_store(spark, "current-refresh")
    load_observations(store, spark, base_dir)
    return J.refresh_current(store)


# --- repair -------------------------------------------------------------------------------

def observation_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the three observation tables without replayed copies; return the repaired jams."""
    store = fresh_store(spark, "observation-dedup")
    for kind in KINDS:
        repaired = D.observation_dedup(read_table(spark, base_dir, TABLE_OF_KIND[kind]))
        store.write_obs(kind, repaired, "repaired")
    return store.read_obs("jams")


# --- history ------------------------------------------------------------------------------

def jam_history_build(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    """Hourly and daily jam history from ``since`` (all time when None); daily rows from that day on."""
    store = fresh_store(spark, "jam-history")
    J.build_jam_history(store, read_table(spark, base_dir, "jam_obs"), since)
    out = store.read_history("jams_daily").drop("bucket_day")
    if since is not None:
        out = out.filter(F.col("gdate_days") >= F.lit(floor_to_day(since)).cast("timestamp_ntz"))
    return out


def accident_history_build(spark: SparkSession, base_dir: str, since=None, types=None) -> DataFrame:
    store = fresh_store(spark, "accident-history")
    J.build_accident_history(store, read_table(spark, base_dir, "alert_obs"), since, types)
    out = store.read_history("accidents_daily").drop("bucket_day")
    if since is not None:
        out = out.filter(F.col("gdate_days") >= F.lit(floor_to_day(since)).cast("timestamp_ntz"))
    return out


def history_replace_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly history built from polls before 2026-05-18, then days from 2026-05-15 replaced."""
    store = fresh_store(spark, "replace-range")
    jams = read_table(spark, base_dir, "jam_obs")
    early = jams.filter(F.col("georss_date") < F.lit("2026-05-18 00:00:00").cast("timestamp_ntz"))
    first = H.jams_hourly(early).withColumn("bucket_day", F.to_date("gdate_hours"))
    store.replace_buckets("jams_hourly", first, F.lit(True))
    day_from = floor_to_day("2026-05-15 12:30:00")
    again = H.jams_hourly(jams.filter(F.col("date") >= F.lit(day_from).cast("timestamp_ntz")))
    store.replace_buckets(
        "jams_hourly", again.withColumn("bucket_day", F.to_date("gdate_hours")),
        F.col("bucket_day") >= F.lit(day_from[:10]).cast("date"),
    )
    return store.read_history("jams_hourly").drop("bucket_day")


def city_rebuild(spark: SparkSession, base_dir: str, city: str = "vld") -> DataFrame:
    """Full history for every city, then one city's history dropped and rebuilt from its rows."""
    store = fresh_store(spark, "city-rebuild")
    jams, alerts = read_table(spark, base_dir, "jam_obs"), read_table(spark, base_dir, "alert_obs")
    J.build_jam_history(store, jams)
    J.build_accident_history(store, alerts)
    J.build_jam_history(store, jams, city=city)
    J.build_accident_history(store, alerts, city=city)
    return store.read_history("jams_daily").filter(F.col("city_prefix") == city).drop("bucket_day")


def lower_median_key(rows: DataFrame) -> str | None:
    """Lower median of the distinct batch keys in binary order; only that key reaches the driver."""
    keys = rows.select("batch_key").distinct().filter(F.col("batch_key").isNotNull())
    chosen = keys.orderBy("batch_key").offset((keys.count() - 1) // 2 if keys.count() else 0).first()
    return chosen and chosen[0]


def history_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """History from older batches, then newer batches folded in by touched event day."""
    store = fresh_store(spark, "history-incremental")
    jams, alerts = read_table(spark, base_dir, "jam_obs"), read_table(spark, base_dir, "alert_obs")
    kj, ka = lower_median_key(jams), lower_median_key(alerts)
    old_j, new_j = jams.filter(F.col("batch_key") <= kj), jams.filter(~(F.col("batch_key") <= kj))
    old_a, new_a = alerts.filter(F.col("batch_key") <= ka), alerts.filter(~(F.col("batch_key") <= ka))
    J.build_jam_history(store, old_j)
    J.build_accident_history(store, old_a)
    J.update_history(store, jams, alerts, new_j, new_a)
    return store.read_history("jams_daily").drop("bucket_day")


# --- cities -------------------------------------------------------------------------------

HISTORY_TABLES = {"jams_hourly": "jams_hourly", "jams_daily": "jams_daily", "alerts_daily": "accidents_daily"}
CURRENT_TABLES = {f"{kind}_current": kind for kind in KINDS}


def city_setup(spark: SparkSession, base_dir: str, clean: bool = False) -> DataFrame:
    """Create every city's observation, current and history tables; report what each city holds."""
    store = fresh_store(spark, "city-setup")
    return setup_cities(store, read_table(spark, base_dir, "cities"), clean)


def setup_cities(store: ObservationStore, cities: DataFrame, clean: bool = False, current: bool = True) -> DataFrame:
    """Create all tables of the cities, those of current state only if ``current``; return one row per city and table.

    A table that exists already is an error unless ``clean``, which drops the cities' earlier rows from every table.
    """
    names = distinct_cities(cities)
    if clean:
        store.drop_cities(names)
    else:
        present = distinct_cities(store.read_tables().filter(F.col("city_prefix").isin(names)))
        if present:
            raise ValueError(f"cities already set up: {present}")
    store.create_tables(names, [*KINDS, *(CURRENT_TABLES if current else ()), *HISTORY_TABLES])
    return table_sizes(store, names)


def table_sizes(store: ObservationStore, cities: list[str]) -> DataFrame:
    """(city_prefix, table_name, n_rows) of every table that the cities have, empty ones included."""
    tables = {kind: store.read_obs(kind) for kind in KINDS}
    tables |= {name: store.read_current(kind) for name, kind in CURRENT_TABLES.items()}
    tables |= {name: store.read_history(table) for name, table in HISTORY_TABLES.items()}
    made = store.read_tables().filter(F.col("city_prefix").isin(cities))
    rows = [t.groupBy("city_prefix").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name)) for name, t in tables.items()]
    return made.join(reduce(DataFrame.unionByName, rows), ["city_prefix", "table_name"], "left").select(
        "city_prefix", "table_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def backfill_cities(store: ObservationStore, cities: DataFrame, files: DataFrame, write_id: str, clean: bool = True, with_current: bool = True) -> DataFrame:
    """Set up cities from their landed poll files: tables, observations, current state and history, in this order.

    Files of other cities are ignored.  Every step replaces what an earlier attempt of it left, so a stopped run is
    simply started again with ``clean``.  Returns one row per city and table.
    """
    setup_cities(store, cities, clean, with_current)
    names = distinct_cities(cities)
    own = F.col("city_prefix").isin(names)
    J.ingest_files(store, files.filter(own), write_id)
    if with_current:
        J.refresh_current(store, cities)
    scope = F.col("city_prefix").isin(names)
    J.build_jam_history(store, store.read_obs("jams").filter(own), scope=scope)
    J.build_accident_history(store, store.read_obs("alerts").filter(own), scope=scope)
    return table_sizes(store, names)


def city_backfill(spark: SparkSession, base_dir: str, clean: bool = True, with_current: bool = True) -> DataFrame:
    """Set up every city from its archive of landed polls; the rows that each of its nine tables holds then."""
    store = fresh_store(spark, "city-backfill")
    cities, files = read_table(spark, base_dir, "cities"), read_table(spark, base_dir, "poll_files")
    return backfill_cities(store, cities, files, "backfill", clean, with_current)


# --- upkeep -------------------------------------------------------------------------------

IMPORT_WRITES = 4


def store_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the observation tables by several writes, as polls arrive, then rewrite closed days into few files.

    Returns the rows and files of each kind, city and day.
    """
    store = fresh_store(spark, "store-compaction")
    for kind in KINDS:
        rows = read_table(spark, base_dir, TABLE_OF_KIND[kind])
        for nth in range(IMPORT_WRITES):
            store.import_table(kind, rows.filter(F.pmod(F.xxhash64("batch_key"), F.lit(IMPORT_WRITES)) == nth), f"import-{nth}", grouped=False)
        store.compact(kind)
    reports = [store.file_report(kind).select(F.lit(kind).alias("kind"), "*") for kind in KINDS]
    return reduce(DataFrame.unionByName, reports)


def stored_history_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the stored jam history, then rank recurring jams from its daily table alone, in the order of a printed report."""
    store = fresh_store(spark, "stored-ranking")
    J.build_jam_history(store, read_table(spark, base_dir, "jam_obs"))
    return J.rank_stored_history(store, 10, "2026-05-03", "2026-06-01", [1, 2, 3])


def legacy_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the three observation tables with real nulls, link lists and poll days; return the irregularities."""
    store = fresh_store(spark, "legacy-import")
    for kind in KINDS:
        store.import_table(kind, legacy_values(read_table(spark, base_dir, TABLE_OF_KIND[kind])))
    return store.read_obs("irregularities")
