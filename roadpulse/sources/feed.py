"""Landed poll documents -> typed poll rows, feed records and rejects.

A poll document is a JSON object with ``startTimeMillis``/``endTimeMillis`` and
optional ``alerts``, ``jams`` and ``irregularities`` arrays.  A body is parsed
once, with an explicit schema: its arrays become lists of VARIANT records, so
only a single record has to fit into a VARIANT, not the document.  The records of
all kinds are exploded together with their 0-based position and read field by
field with explicit types (see :mod:`roadpulse.functions.feedvalues`).  All of
this is narrow (no shuffle): each file's rows stay in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import feedvalues as V
from roadpulse.functions.timecols import millis_to_ts

KINDS = ("alerts", "jams", "irregularities")
# Request names of the feed kinds; "traffic" is the provider's name for jams.
KIND_NAMES = {"traffic": "jams", "alerts": "alerts", "irregularities": "irregularities"}


def select_kinds(kinds) -> list[str]:
    """Validate requested kind names and map them to array keys, dropping repeats, keeping order."""
    out: list[str] = []
    for name in kinds:
        if name not in KIND_NAMES:
            raise ValueError(f"unknown feed kind {name!r}; expected one of {sorted(KIND_NAMES)}")
        key = KIND_NAMES[name]
        if key not in out:
            out.append(key)
    return out


DOCUMENT = "startTimeMillis variant, endTimeMillis variant, alerts array<variant>, jams array<variant>, irregularities array<variant>, broken string"
JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def parse_polls(poll_files: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed fields), ``readable``, ``start_ms``, ``end_ms`` and ``accepted``.

    A file is readable when its body parses as a JSON object; it is accepted
    when, in addition, ``startTimeMillis`` is an integral number.
    """
    # As the output of explode, the parsed document is computed once; filters on it aren't pushed below the parsing.
    parsed = poll_files.select("*", F.explode(F.array(F.from_json("body", DOCUMENT, JSON))).alias("doc"))
    # `broken` is also set where one field has another type than expected, so those bodies are looked at again.
    whole = F.from_json("body", "nothing boolean, broken string", JSON)
    readable = F.when(F.col("doc.broken").isNull(), F.col("doc").isNotNull()).otherwise(whole["broken"].isNull())
    return (
        parsed.withColumn("readable", readable)
        .withColumn("start_ms", F.when(F.col("readable"), V.as_long_exact(F.col("doc.startTimeMillis"))))
        .withColumn("end_ms", F.when(F.col("readable"), V.as_long_exact(F.col("doc.endTimeMillis"))))
        .withColumn("accepted", F.col("readable") & F.col("start_ms").isNotNull())
    )


def array_length(kind: str) -> Column:
    return F.coalesce(F.size(F.col("doc")[kind]), F.lit(0)).cast("int")


def feed_scan(poll_files: DataFrame) -> DataFrame:
    """One row per landed file: readability, poll bounds and record counts per kind."""
    p = parse_polls(poll_files)
    counts = [F.when(F.col("readable"), array_length(k)).alias(f"n_{k}") for k in KINDS]
    return p.select("file_path", "city_prefix", "landed_at", "readable", "start_ms", "end_ms", *counts)


def feed_kind_select(poll_files: DataFrame, kinds) -> DataFrame:
    """Record counts of the chosen kinds per accepted file; unchosen arrays are never read."""
    keys = select_kinds(kinds)
    p = parse_polls(poll_files).filter("accepted")
    per_kind = F.array(*[F.struct(F.lit(k).alias("kind"), array_length(k).alias("n_records")) for k in keys])
    return p.select("file_path", F.inline(per_kind))


def poll_time_range(poll_files: DataFrame) -> DataFrame:
    p = parse_polls(poll_files).filter("accepted")
    return p.select(
        "file_path",
        "city_prefix",
        millis_to_ts(F.col("start_ms")).alias("start_time"),
        millis_to_ts(F.col("end_ms")).alias("end_time"),
    )


def _records(kinds) -> Column:
    """The records of the chosen kinds in one list, each with its kind and position."""

    def tagged(kind: str) -> Column:
        own = F.coalesce(F.col("doc")[kind], F.array().cast("array<variant>"))
        return F.transform(own, lambda rec, i: F.struct(F.lit(kind).alias("kind"), i.alias("position"), rec.alias("rec")))

    return F.concat(*[tagged(kind) for kind in kinds])


def feed_records(polls: DataFrame, kinds=KINDS, keep=("file_path", "city_prefix", "landed_at", "start_ms")) -> DataFrame:
    """Explode the chosen arrays of accepted polls: one row per record with ``kind``, ``position``, ``rec``."""
    return polls.filter("accepted").select(*keep, F.inline(_records(kinds)))


# --- record validation -------------------------------------------------------------------

def _has_millis(rec: Column, key: str) -> Column:
    return V.as_long_exact(V.field(rec, key)).isNotNull()


def record_problems(kind: str, rec: Column) -> Column:
    """Array of problem texts for one record of ``kind`` (empty when the record can be stored)."""
    checks: list[tuple[Column, str]] = []
    if kind == "alerts":
        checks.append((V.as_point(V.field(rec, "location")).isNotNull(), "location missing or without numeric x and y"))
        checks.append((_has_millis(rec, "pubMillis"), "pubMillis missing or not an integer"))
    elif kind == "jams":
        checks.append((V.as_line(V.field(rec, "line")).isNotNull(), "line missing or a vertex without numeric x and y"))
        checks.append((_has_millis(rec, "pubMillis"), "pubMillis missing or not an integer"))
    else:
        checks.append((V.as_line(V.field(rec, "line")).isNotNull(), "line missing or a vertex without numeric x and y"))
        checks.append((_has_millis(rec, "detectionDateMillis"), "detectionDateMillis missing or not an integer"))
        checks.append((_has_millis(rec, "updateDateMillis"), "updateDateMillis missing or not an integer"))
    problems = F.array_compact(F.array(*[F.when(~ok, F.lit(text)) for ok, text in checks]))
    return F.when(~V.is_object(rec), F.array(F.lit("record is not a JSON object"))).otherwise(problems)


def record_problems_any(rec: Column) -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == "alerts", record_problems("alerts", rec))
        .when(kind == "jams", record_problems("jams", rec))
        .otherwise(record_problems("irregularities", rec))
    )


def file_problem() -> Column:
    return F.when(~F.col("readable"), F.lit("body is not a JSON object")).otherwise(F.lit("startTimeMillis missing or not an integer"))


def feed_rejects(poll_files: DataFrame) -> DataFrame:
    """Unstorable files (kind 'poll') and records, one row each, with a reason."""
    whole = F.array(F.struct(F.lit("poll").alias("kind"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("variant").alias("rec")))
    items = parse_polls(poll_files).select(
        "file_path", "city_prefix", file_problem().alias("of_file"), F.inline(F.when(F.col("accepted"), _records(KINDS)).otherwise(whole)))
    problems = F.when(F.col("kind") == "poll", F.array("of_file")).otherwise(record_problems_any(F.col("rec")))
    return items.withColumn("problems", problems).filter(F.size("problems") > 0).select(
        "file_path", "city_prefix", "kind", "position", F.array_join("problems", "; ").alias("reason"))


# --- flattening ---------------------------------------------------------------------------

def _f(key: str) -> Column:
    return V.field(F.col("rec"), key)


def alert_columns(_f=_f) -> list[Column]:
    return [
        V.as_point(_f("location")).alias("the_geom"),
        V.as_string(_f("country")).alias("country"),
        V.as_text(_f("city")).alias("city"),
        V.as_text(_f("reportDescription")).alias("reportdescription"),
        V.as_int(_f("confidence")).alias("confidence"),
        V.as_int(_f("reportRating")).alias("reportrating"),
        V.as_int(_f("reliability")).alias("reliability"),
        millis_to_ts(V.as_long_exact(_f("pubMillis"))).alias("date"),
        V.as_text(_f("street")).alias("street"),
        V.as_int(_f("roadType")).alias("roadtype"),
        V.as_int(_f("magvar")).alias("magvar"),
        V.as_int(_f("nThumbsUp")).alias("nthumbsup"),
        V.as_string(_f("type")).alias("type"),
        V.as_string(_f("subtype")).alias("subtype"),
        V.as_string(_f("uuid")).alias("uuid"),
        V.as_string(_f("jamUuid")).alias("jam_uuid"),
    ]


def jam_columns(_f=_f) -> list[Column]:
    return [
        V.as_line(_f("line")).alias("the_geom"),
        V.as_string(_f("country")).alias("country"),
        V.as_text(_f("city")).alias("city"),
        V.as_double(_f("speed")).alias("speed"),
        V.as_double(_f("length")).alias("length"),
        V.as_int(_f("level")).alias("level"),
        V.as_int(_f("delay")).alias("delay"),
        millis_to_ts(V.as_long_exact(_f("pubMillis"))).alias("date"),
        V.as_text(_f("startNode")).alias("startnode"),
        V.as_text(_f("endNode")).alias("endnode"),
        V.as_text(_f("street")).alias("street"),
        V.as_int(_f("roadType")).alias("roadtype"),
        V.as_string(_f("type")).alias("type"),
        V.as_string(_f("turnType")).alias("turntype"),
        V.as_string(_f("uuid")).alias("uuid"),
        V.as_string(_f("blockingAlertUuid")).alias("blockingalert_uuid"),
    ]


def irregularity_level(rec: Column) -> Column:
    """``jamlevel`` when it holds a value, else ``jamLevel`` (feeds use both spellings)."""
    return F.coalesce(V.as_int(V.field(rec, "jamlevel")), V.as_int(V.field(rec, "jamLevel")))


def linked_alert_uuids(rec: Column) -> Column:
    """uuids of the nested alerts, in order, duplicates kept; empty array when none."""
    return _uuids_of(V.field(rec, "alerts"))


def _uuids_of(alerts: Column) -> Column:
    nested = F.try_variant_get(alerts, "$", "array<variant>")
    ids = F.transform(nested, lambda a: V.as_string(V.field(a, "uuid")))
    return F.coalesce(ids, F.array().cast("array<string>"))


def irregularity_columns(_f=_f) -> list[Column]:
    return [
        V.as_line(_f("line")).alias("the_geom"),
        V.as_string(_f("country")).alias("country"),
        V.as_text(_f("city")).alias("city"),
        V.as_double(_f("speed")).alias("speed"),
        V.as_double(_f("regularSpeed")).alias("regularspeed"),
        V.as_double(_f("length")).alias("length"),
        F.coalesce(V.as_int(_f("jamlevel")), V.as_int(_f("jamLevel"))).alias("jamlevel"),
        V.as_int(_f("severity")).alias("severity"),
        V.as_bool(_f("highway")).alias("highway"),
        V.as_int(_f("trend")).alias("trend"),
        V.as_int(_f("seconds")).alias("seconds"),
        V.as_int(_f("delaySeconds")).alias("delayseconds"),
        millis_to_ts(V.as_long_exact(_f("detectionDateMillis"))).alias("detectiondate"),
        millis_to_ts(V.as_long_exact(_f("updateDateMillis"))).alias("updatedate"),
        V.as_text(_f("startNode")).alias("startnode"),
        V.as_text(_f("endNode")).alias("endnode"),
        V.as_text(_f("street")).alias("street"),
        V.as_int(_f("nComments")).alias("ncomments"),
        V.as_int(_f("nImages")).alias("nimages"),
        V.as_int(_f("nThumbsUp")).alias("nthumbsup"),
        V.as_long(_f("id")).alias("id"),
        V.as_string(_f("type")).alias("type"),
        V.as_int(_f("alertsCount")).alias("alertscount"),
        _uuids_of(_f("alerts")).alias("alerts_uuid"),
    ]


KIND_COLUMNS = {"alerts": alert_columns, "jams": jam_columns, "irregularities": irregularity_columns}


def valid_records(polls: DataFrame, kind: str, keep=("file_path", "city_prefix", "landed_at", "start_ms")) -> DataFrame:
    recs = feed_records(polls, [kind], keep)
    return recs.filter(F.size(record_problems(kind, F.col("rec"))) == 0)


def flatten(polls: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind from parsed polls (:func:`parse_polls`), stamped with the poll start."""
    return typed_rows(valid_records(polls, kind), kind)


def _record_keys(kind: str) -> list[str]:
    keys: list[str] = []

    def note(key: str) -> Column:
        if key not in keys:
            keys.append(key)
        return F.lit(None).cast("variant")

    KIND_COLUMNS[kind](note)
    return keys


def typed_rows(recs: DataFrame, kind: str) -> DataFrame:
    """Typed columns of valid records of one ``kind`` (rows of :func:`feed_records`).

    Each feed key is looked up once into its own column; the typed columns
    then read those (a lookup is not cheap, so Spark keeps the two steps apart
    instead of repeating it per use).
    """
    keys = _record_keys(kind)
    # Positional names: feed keys may differ only in case (jamlevel, jamLevel).
    slot = {k: f"_v{i}" for i, k in enumerate(keys)}
    staged = recs.select("file_path", "city_prefix", "start_ms", "position", *[_f(k).alias(slot[k]) for k in keys])
    return staged.select(
        "file_path",
        "city_prefix",
        millis_to_ts(F.col("start_ms")).alias("georss_date"),
        F.col("position").cast("int").alias("position"),
        *KIND_COLUMNS[kind](lambda k: F.col(slot[k])),
    )


def alerts_flatten(poll_files: DataFrame) -> DataFrame:
    return flatten(parse_polls(poll_files), "alerts")


def jams_flatten(poll_files: DataFrame) -> DataFrame:
    return flatten(parse_polls(poll_files), "jams")


def irregularities_flatten(poll_files: DataFrame) -> DataFrame:
    return flatten(parse_polls(poll_files), "irregularities")


# --- per-record views of single rules -----------------------------------------------------

def normalize_times(poll_files: DataFrame) -> DataFrame:
    """Every integral epoch-millisecond event time of every record, with its UTC timestamp."""
    recs = feed_records(parse_polls(poll_files), keep=("file_path",))
    keys = F.when(F.col("kind") == "irregularities", F.array(F.lit("detectionDateMillis"), F.lit("updateDateMillis"))).otherwise(
        F.array(F.lit("pubMillis"))
    )
    out = recs.select("file_path", "kind", F.col("position").cast("int").alias("position"), "rec", F.explode(keys).alias("field"))
    millis = V.as_long_exact(F.try_variant_get(F.col("rec"), F.concat(F.lit("$."), F.col("field")), "variant"))
    return (
        out.withColumn("millis", millis)
        .filter(F.col("millis").isNotNull())
        .select("file_path", "kind", "position", "field", "millis", millis_to_ts(F.col("millis")).alias("ts"))
    )


def object_records(poll_files: DataFrame, kinds=KINDS) -> DataFrame:
    """Records of accepted polls that are JSON objects, valid or not."""
    recs = feed_records(parse_polls(poll_files), kinds, keep=("file_path",))
    return recs.filter(V.is_object(F.col("rec")))


def coerce_columns(poll_files: DataFrame) -> DataFrame:
    recs = object_records(poll_files)
    rec, kind = F.col("rec"), F.col("kind")
    level = (
        F.when(kind == "jams", V.as_int(V.field(rec, "level")))
        .when(kind == "irregularities", irregularity_level(rec))
    )
    return recs.select(
        "file_path",
        "kind",
        F.col("position").cast("int").alias("position"),
        V.as_string(V.field(rec, "uuid")).alias("uuid"),
        level.alias("level"),
        F.when(kind == "irregularities", V.as_int(V.field(rec, "severity"))).alias("severity"),
        F.when(kind == "irregularities", V.as_long(V.field(rec, "id"))).alias("id"),
    )


def normalize_text(poll_files: DataFrame) -> DataFrame:
    recs = object_records(poll_files)
    rec, kind = F.col("rec"), F.col("kind")
    lined = kind.isin("jams", "irregularities")
    return recs.select(
        "file_path",
        "kind",
        F.col("position").cast("int").alias("position"),
        V.as_text(V.field(rec, "city")).alias("city"),
        V.as_text(V.field(rec, "street")).alias("street"),
        F.when(lined, V.as_text(V.field(rec, "startNode"))).alias("startnode"),
        F.when(lined, V.as_text(V.field(rec, "endNode"))).alias("endnode"),
        F.when(kind == "alerts", V.as_text(V.field(rec, "reportDescription"))).alias("reportdescription"),
    )


def point_geometry(poll_files: DataFrame) -> DataFrame:
    recs = valid_records(parse_polls(poll_files), "alerts", keep=("file_path",))
    return recs.select("file_path", F.col("position").cast("int").alias("position"), V.as_point(_f("location")).alias("the_geom"))


def line_geometry(poll_files: DataFrame) -> DataFrame:
    polls = parse_polls(poll_files)
    recs = feed_records(polls, ("jams", "irregularities"), keep=("file_path",)).filter(F.size(record_problems_any(F.col("rec"))) == 0)
    line = V.as_line(_f("line"))
    return recs.select(
        "file_path", "kind", F.col("position").cast("int").alias("position"), line.alias("the_geom")
    ).withColumn("n_vertices", F.size("the_geom"))


def linked_alert_ids(poll_files: DataFrame) -> DataFrame:
    recs = object_records(poll_files, ["irregularities"])
    return recs.select(
        "file_path",
        F.col("position").cast("int").alias("position"),
        linked_alert_uuids(F.col("rec")).alias("alerts_uuid"),
        V.as_int(_f("alertsCount")).alias("alertscount"),
    )


# --- duplicates ---------------------------------------------------------------------------

def duplicate_polls(polls: DataFrame) -> DataFrame:
    """For accepted polls: ``duplicate_of`` = first file (by landed_at, file_path) of the same
    (city_prefix, start_ms), null for that first file itself.

    The window is keyed by (city, poll start): copies of one poll are few, so
    no partition grows with the data.
    """
    w = Window.partitionBy("city_prefix", "start_ms").orderBy("landed_at", "file_path")
    first = F.first("file_path").over(w)
    keys = polls.filter("accepted").select("file_path", "city_prefix", "landed_at", "start_ms")
    ranked = keys.withColumn("_rn", F.row_number().over(w)).withColumn("_first", first)
    return ranked.withColumn("duplicate_of", F.when(F.col("_rn") > 1, F.col("_first"))).drop("_rn", "_first")


def duplicate_poll_skip(poll_files: DataFrame) -> DataFrame:
    p = duplicate_polls(parse_polls(poll_files))
    return p.select("file_path", "city_prefix", "start_ms", "duplicate_of")
