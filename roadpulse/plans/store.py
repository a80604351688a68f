"""The observation store: partitioned Parquet tables under one root folder.

Layout (all Hive-style partition folders)::

    <root>/obs/<table>/gen=/write_id=/city_prefix=/stored_day=/  alerts, jams, irregularities, and polls, the record of ingested files
    <root>/closed/<table>/gen=/city_prefix=/stored_day=/         closed days of these tables, rewritten into few files
    <root>/layout/<table>/gen=/                                  which of their rows count, one row per city
    <root>/tables/city_prefix=/                                  the tables that each city has
    <root>/rejects/write_id=/                                    unstorable files and records
    <root>/current/<kind>/city_prefix=/                          newest poll per city
    <root>/history/<table>/city_prefix=/bucket_day=/             jams_hourly, jams_daily, accidents_daily

A write owns the folder of its ``write_id``; running it again replaces that folder, so retries and reruns add
nothing.  ``stored_day`` is the day of ``georss_date``, derived on every write; the ``poll_day`` column is plain data and
may differ from it in imported tables.

Compacting closed days and dropping cities never touch what is stored.  They write what is needed beside it and then one
small ``layout`` file, which makes readers pass over the old rows.  Until that file is there, readers see the old
rows alone, so a stopped run neither loses nor doubles any; the next run starts over.  Each such file opens a new
generation (``gen``) for later writes.  Neither may run while a write to the same table does.  Generations below
``live_from`` are never listed again, and a retention job may delete them.

History and current buckets that lose all rows keep one row of nulls, which readers leave out.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.percity import of_city, on_days
from roadpulse.session import setting

KINDS = ("alerts", "jams", "irregularities")
OBS_PARTITIONS = [("gen", "integer"), ("write_id", "string"), ("city_prefix", "string"), ("stored_day", "date")]
LAYOUT_DDL = "city_prefix string, closed_before date, dropped_gen int, live_from int, closed_gens array<int>"
ROWS_PER_FILE = 1_000_000
#: Partitions that a grouped write begins with; Spark splits large ones by size.  Up to this number it shuffles rows without holding them.
GROUPED_PARTITIONS = 200
#: Cities' days that a task writes side by side.  Only rows that come after it has met more of them are sorted.
OPEN_FILES = 32
_SAFE = re.compile(r"^[A-Za-z0-9_.:-]+$")


def _check_name(value: str) -> str:
    if not _SAFE.match(value):
        raise ValueError(f"unsupported partition value {value!r}")
    return value


@dataclass
class Layout:
    """Which rows of a table count: what ``layout/<table>`` says since its generation ``gen``."""

    gen: int = 0
    #: Days before this one are read from ``closed`` for rows written up to the last compaction.
    closed_before: dict[str, date | None] = field(default_factory=dict)
    #: Rows of the city up to this generation are dropped.
    dropped: dict[str, int] = field(default_factory=dict)
    live_from: int = 0
    #: Generations of the finished compactions.
    closed_gens: list[int] = field(default_factory=list)


class ObservationStore:
    """Typed access to one store root.  Reads are lazy but for the small layout files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # --- paths ------------------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def obs_path(self, table: str) -> str:
        return self.path("obs", table)

    def current_path(self, kind: str) -> str:
        return self.path("current", kind)

    def history_path(self, table: str) -> str:
        return self.path("history", table)

    # --- generic helpers --------------------------------------------------------------------
    def _glob(self, pattern: str) -> list[str]:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
        return [str(f.getPath().toString()) for f in found or []]

    def _exists(self, path: str) -> bool:
        return bool(self._glob(path))

    def _read(self, path: str, schema, partitions: list[tuple[str, str]], folders: list[str] | None = None) -> DataFrame:
        """Rows below ``path``, or of only the given folders in it; without any, an empty frame."""
        names = set(schema.fieldNames())
        for name, typ in partitions:
            if name not in names:
                schema = schema.add(name, typ)
        if not (folders if folders is not None else self._exists(path)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*(folders or [path]))

    def _write(self, df: DataFrame, path: str, partition_cols: list[str]) -> None:
        """Replace the partitions that ``df`` has rows for, or the whole folder when it is a write's own."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)

    # --- observations and the record of polls -----------------------------------------------
    @staticmethod
    def _schema(table: str):
        return schemas.polls() if table == "polls" else schemas.observations("jams" if table == "jam_events" else table)

    def _layout(self, table: str) -> Layout:
        path = self.path("layout", table)
        if not self._exists(path):
            return Layout()
        rows = self._read(path, schemas.struct(LAYOUT_DDL), [("gen", "integer")]).collect()
        gen = max((r["gen"] for r in rows), default=0)
        rows = [r for r in rows if r["gen"] == gen]
        cities = [r for r in rows if r["city_prefix"] is not None]
        return Layout(
            gen, {r["city_prefix"]: r["closed_before"] for r in cities}, {r["city_prefix"]: r["dropped_gen"] for r in cities},
            rows[0]["live_from"] if rows else 0, rows[0]["closed_gens"] if rows else [],
        )

    def _commit_layout(self, table: str, new: Layout) -> None:
        """From this one small file on, readers follow ``new``."""
        common = (new.live_from, new.closed_gens)
        rows = [(c, new.closed_before.get(c), new.dropped.get(c, 0), *common) for c in {**new.closed_before, **new.dropped}]
        rows = self.spark.createDataFrame(rows or [(None, None, 0, *common)], LAYOUT_DDL)
        rows.coalesce(1).write.mode("overwrite").parquet(self.path("layout", table, f"gen={new.gen}"))

    def _parts(self, table: str, layout: Layout) -> tuple[DataFrame, DataFrame]:
        """(recent, closed): rows that count, with their partition columns and ``file``."""

        def read(path: str, wanted) -> DataFrame:
            folders = [f for f in self._glob(path + "/gen=*") if wanted(int(f.rpartition("=")[2]))]
            rows = self._read(path, self._schema(table), OBS_PARTITIONS, folders)
            return rows.withColumn("file", F.col("_metadata.file_path") if folders else F.lit(""))

        recent = read(self.obs_path(table), lambda gen: gen >= layout.live_from)
        closed = read(self.path("closed", table), lambda gen: gen in layout.closed_gens)
        if layout.closed_gens:
            before = of_city({c: F.lit(d) for c, d in layout.closed_before.items()}, "date")
            recent = recent.filter((F.col("gen") > max(layout.closed_gens)) | F.coalesce(F.col("stored_day") >= before, F.lit(True)))
        if any(layout.dropped.values()):
            kept = F.col("gen") > F.coalesce(of_city({c: F.lit(d) for c, d in layout.dropped.items()}, "int"), F.lit(0))
            recent, closed = recent.filter(kept), closed.filter(kept)
        return recent, closed

    def read_rows(self, table: str) -> DataFrame:
        """All rows that count, with ``stored_day``, ``write_id`` and ``file``."""
        recent, closed = self._parts(table, self._layout(table))
        return recent.unionByName(closed).drop("gen")

    def read_obs(self, kind: str) -> DataFrame:
        return self.read_rows(kind).select(*self._schema(kind).fieldNames())

    def read_events(self, days: dict[str, list[date]]) -> DataFrame:
        """Jam observations kept by event day (:meth:`write_rows` with ``day="date"``) of the given days alone."""
        return self.read_rows("jam_events").filter(on_days(days, "stored_day")).select(*self._schema("jams").fieldNames())

    def read_since_current(self, kind: str, cities: list[str] | None = None) -> DataFrame:
        """Observations that may be current: those of each city's current day and later ones; earlier days are never opened."""
        held = self.read_current(kind).groupBy("city_prefix").agg(F.max(F.to_date("georss_date"))).collect()  # one row a city
        rows = self.read_rows(kind).filter("stored_day is not null")
        rows = rows.filter(F.coalesce(F.col("stored_day") >= of_city({c: F.lit(d) for c, d in held}, "date"), F.lit(True)))
        if cities is not None:
            rows = rows.filter(F.col("city_prefix").isin(cities))
        return rows.select(*self._schema(kind).fieldNames())

    def append_obs(self, kind: str, rows: DataFrame, write_id: str) -> None:
        """Store flattened rows as one write: ``batch_key`` = ``write_id``, ``poll_day`` from the poll start.

        Nothing is deduplicated; repeating the same ``write_id`` replaces that write.
        """
        self.write_obs(kind, rows.withColumn("poll_day", F.to_date("georss_date")).withColumn("batch_key", F.lit(write_id)), write_id)

    def write_obs(self, kind: str, rows: DataFrame, write_id: str) -> None:
        """Store rows that already carry every observation column, as one write."""
        self.write_rows(kind, rows, write_id)

    def import_table(self, kind: str, rows: DataFrame, write_id: str = "import", grouped: bool = True) -> None:
        """Load an existing observation table as is (rows keep their ``batch_key`` and ``poll_day``)."""
        self.write_rows(kind, rows, write_id, grouped=grouped)

    def write_rows(self, table: str, rows: DataFrame, write_id: str, day: str = "georss_date", grouped: bool = False) -> None:
        """Store rows as one write, by the day of column ``day``.

        Each task writes up to ``OPEN_FILES`` cities' days side by side and sorts its rows only if it meets more.  ``grouped``
        first brings together the rows of a city's day, which avoids these sorts and leaves few files; it is meant for
        large writes over many days.

        A repeated write goes to the generation of its first attempt, and what it holds of closed days stays as it was
        compacted.  Rows of cities dropped since then are new ones.
        """
        layout = self._layout(table)
        out = rows.select(*self._schema(table).fieldNames(), F.to_date(day).alias("stored_day"))
        if grouped:
            n = min(GROUPED_PARTITIONS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            out = out.hint("rebalance", n, "city_prefix", "stored_day")
        earlier = self._glob(f"{self.obs_path(table)}/gen=*/write_id={_check_name(write_id)}")
        first = min((int(re.search(r"/gen=(\d+)/", f)[1]) for f in earlier), default=layout.gen + 1)
        dropped = [c for c, gen in layout.dropped.items() if gen >= first]
        if dropped:
            self._write_own(out.filter(F.col("city_prefix").isin(dropped)), table, layout.gen + 1, write_id)
            out = out.filter(~F.col("city_prefix").isin(dropped))
        self._write_own(out, table, first, write_id)

    def _write_own(self, rows: DataFrame, table: str, gen: int, write_id: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("city_prefix", "stored_day")
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            writer.parquet(f"{self.obs_path(table)}/gen={gen}/write_id={write_id}")

    def compact(self, table: str) -> None:
        """Rewrite each city's closed days into few files; other days, and rows without a day, stay where they are.

        A city's day is closed when the city has rows of a later day.  Rows that reach a closed day later are
        rewritten by the next run, beside the earlier ones.
        """
        layout = self._layout(table)
        gen = layout.gen + 1
        recent, closed = self._parts(table, layout)
        newest = dict(recent.select("city_prefix", "stored_day").union(closed.select("city_prefix", "stored_day"))
                      .groupBy("city_prefix").agg(F.max("stored_day")).collect())  # one row a city
        is_closed = F.coalesce(F.col("stored_day") < of_city({c: F.lit(d) for c, d in newest.items()}, "date"), F.lit(False))
        due = recent.filter(is_closed)
        bucket = ["city_prefix", "stored_day"]
        (self._dealt(due).repartition(*bucket, "nth").drop("n_files", "nth").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*bucket).parquet(self.path("closed", table, f"gen={gen}")))
        live_from = recent.filter(~is_closed).agg(F.min("gen")).first()[0] or gen + 1
        self._commit_layout(table, replace(
            layout, gen=gen, closed_before={**layout.closed_before, **newest}, live_from=live_from, closed_gens=[*layout.closed_gens, gen]))

    @staticmethod
    def _dealt(due: DataFrame) -> DataFrame:
        """Rows with ``nth``, one of the files that their day needs, so no large day ends up in one task.

        There is one size a city and day, so sizes are broadcast, and the rows are not shuffled to meet them.
        """
        bucket = ["city_prefix", "stored_day"]
        sizes = due.groupBy(*bucket).agg(
            F.least(F.countDistinct("file"), F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE)).alias("n_files"))
        dealt = due.drop("file", "gen").join(F.broadcast(sizes), bucket)
        return dealt.withColumn("nth", F.pmod(F.xxhash64("write_id", "georss_date"), F.col("n_files")))

    def file_report(self, table: str) -> DataFrame:
        """(city_prefix, day, closed, n_rows, n_files) of all stored days."""
        rows = self.read_rows(table)
        days = rows.groupBy("city_prefix", F.col("stored_day").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file").cast("int").alias("n_files"))
        newest = rows.groupBy("city_prefix").agg(F.max("stored_day").alias("newest"))
        closed = F.coalesce(F.col("day") < F.col("newest"), F.lit(False))
        return days.join(newest, "city_prefix").select("city_prefix", "day", closed.alias("closed"), "n_rows", "n_files")

    # --- ingest bookkeeping -----------------------------------------------------------------
    def read_polls(self) -> DataFrame:
        return self.read_rows("polls").select(*schemas.polls().fieldNames(), "write_id", "stored_day")

    def write_polls(self, rows: DataFrame, write_id: str) -> None:
        self.write_rows("polls", rows, write_id)

    def read_rejects(self) -> DataFrame:
        return self._read(self.path("rejects"), schemas.rejects(), [("write_id", "string")])

    def write_rejects(self, rows: DataFrame, write_id: str) -> None:
        self._write(rows.select(*schemas.rejects().fieldNames()).withColumn("write_id", F.lit(write_id)), self.path("rejects"), ["write_id"])

    # --- cities -----------------------------------------------------------------------------
    def read_tables(self) -> DataFrame:
        """(city_prefix, table_name) of the tables that were created."""
        return self._read(self.path("tables"), schemas.struct("city_prefix string, table_name string"), [])

    def create_tables(self, cities: list[str], tables: list[str]) -> None:
        """Note each city's tables and create the folders that they share."""
        for kind in KINDS:
            for path, schema in ((self.obs_path(kind), self._schema(kind)), (self.current_path(kind), self._current_schema(kind))):
                if not self._exists(path) and (path == self.obs_path(kind) or f"{kind}_current" in tables):
                    self._write(self.spark.createDataFrame([], schema), path, ["city_prefix"])
        rows = self.spark.createDataFrame([(c, t) for c in cities for t in tables], "city_prefix string, table_name string")
        self._write(rows, self.path("tables"), ["city_prefix"])

    def drop_cities(self, cities: list[str]) -> None:
        """Remove the cities' rows from all tables; other cities' folders aren't touched."""
        for table in (*KINDS, "polls", "jam_events"):
            if self._exists(self.obs_path(table)):
                layout = self._layout(table)
                gone = {**layout.dropped, **dict.fromkeys(cities, layout.gen + 1)}
                self._commit_layout(table, replace(layout, gen=layout.gen + 1, dropped=gone))
        gone = self.spark.createDataFrame([(c,) for c in cities], "city_prefix string")
        for kind in KINDS:
            if self._exists(self.current_path(kind)):
                self._write(self._nulls(gone, self._current_schema(kind)), self.current_path(kind), ["city_prefix"])
        for table in schemas.HISTORY_DDL:
            self._empty_buckets(table, F.col("city_prefix").isin(cities))

    @staticmethod
    def _nulls(keys: DataFrame, schema) -> DataFrame:
        return keys.select(*[F.col(f.name) if f.name in keys.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    # --- current state ----------------------------------------------------------------------
    @staticmethod
    def _current_schema(kind: str):
        schema = schemas.observations(kind)
        return schema.add("type_level", "string") if kind == "alerts" else schema

    def read_current(self, kind: str) -> DataFrame:
        return self._read(self.current_path(kind), self._current_schema(kind), []).filter("georss_date is not null")

    def write_current(self, kind: str, rows: DataFrame) -> None:
        """Replace the current rows of exactly the cities present in ``rows``."""
        self._write(rows, self.current_path(kind), ["city_prefix"])

    # --- history ----------------------------------------------------------------------------
    def _history_rows(self, table: str) -> DataFrame:
        return self._read(self.history_path(table), schemas.history(table), [("bucket_day", "date")])

    def read_history(self, table: str) -> DataFrame:
        """Stored history; filters on ``bucket_day`` and ``city_prefix`` open only the folders they name."""
        return self._history_rows(table).filter("street is not null").select(*schemas.history(table).fieldNames(), "bucket_day")

    def _buckets(self, table: str, scope: Column) -> DataFrame:
        """A row of nulls for each stored bucket of ``scope``; there are as many as city-days."""
        held = self._history_rows(table).select("city_prefix", "bucket_day").filter(scope).distinct().collect()
        keys = self.spark.createDataFrame([tuple(r) for r in held], "city_prefix string, bucket_day date")
        return self._nulls(keys, schemas.history(table).add("bucket_day", "date"))

    def _empty_buckets(self, table: str, scope: Column) -> None:
        if self._exists(self.history_path(table)):
            self._write(self._buckets(table, scope), self.history_path(table), ["city_prefix", "bucket_day"])

    def replace_buckets(self, table: str, rows: DataFrame, scope: Column) -> DataFrame:
        """Make the history ``table`` hold exactly ``rows`` inside ``scope``, leave the rest, and return what is stored there.

        ``scope`` is a predicate on ``city_prefix`` and ``bucket_day`` that names the buckets being recomputed.
        ``rows`` (with a ``bucket_day`` column) are computed and written once, grouped by bucket.
        """
        new = rows.select(*schemas.history(table).fieldNames(), "bucket_day").unionByName(self._buckets(table, scope))
        self._write(new.hint("rebalance", "city_prefix", "bucket_day"), self.history_path(table), ["city_prefix", "bucket_day"])
        return self.read_history(table).filter(scope)
