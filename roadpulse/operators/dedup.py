"""Repair of observation tables after replayed writes.

A stored record is identified by (city_prefix, georss_date, position): one
poll's record at one index.  A replay stores the same records again under the
same or a new ``batch_key``; the repair keeps, per record, the copy with the
smallest ``batch_key``.  Rows of different polls or positions are never
merged, and rows without a poll time are kept as they are.

The keep-one step is an aggregation on the record key with ``min_by`` over
the batch key, so each shuffle partition only holds the copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["city_prefix", "georss_date", "position"]


def observation_dedup(rows: DataFrame) -> DataFrame:
    cols = rows.columns
    keyed = rows.filter(F.col("georss_date").isNotNull())
    others = [c for c in cols if c not in RECORD_KEY]
    kept = keyed.groupBy(*RECORD_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col("batch_key")).alias("_r")
    ).select(*RECORD_KEY, *[F.col("_r")[c].alias(c) for c in others])
    unkeyed = rows.filter(F.col("georss_date").isNull())
    return kept.select(*cols).unionByName(unkeyed)
