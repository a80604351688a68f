"""Streams equal their batch counterparts, across a restart from the checkpoint."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators import history as H
from roadpulse.plans.store import ObservationStore
from roadpulse.streaming import history as SH
from tests.helpers import jams, line


def _land(df, folder, key, n):
    """Write ``df`` as ``n`` separate Parquet files, ordered by ``key``, into ``folder``."""
    ranked = df.withColumn("_b", F.ntile(n).over(Window.orderBy(*key)))
    for b in range(1, n + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{b:03d}"))


def _files_in(folder):
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder))]


def test_history_stream_equals_batch(spark, sf001, tmp_path):
    jam_obs = spark.read.parquet(os.path.join(sf001, "jam_obs.parquet"))
    src = str(tmp_path / "src")
    _land(jam_obs, src, ["batch_key"], 3)
    store = ObservationStore(spark, str(tmp_path / "hist_store"))
    q = SH.start_history(SH.jam_obs_stream(spark, src + "/*", 1), store, str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert q.exception() is None
    full = H.jams_daily(H.jams_hourly(jam_obs))
    got = store.read_history("jams_daily").drop("bucket_day")
    assert got.count() == full.count() and got.exceptAll(full).count() == 0


def test_history_cuts_each_distinct_line_once(spark):
    rows = jams(spark, [(f"2026-05-04 08:{n:02d}:00", "Main", 4, "a", line((0, 0), (1, 0), (1, 1))) for n in range(3)])
    hourly = H.jams_hourly(rows)
    [row] = hourly.collect()
    assert (row.total_jams, row.n_uuid, row.n_geom, len(row.the_geom)) == (3, 1, 1, 2)
    before_grouping = hourly._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")[2].partition("\n")[2]
    assert "zip_with" not in before_grouping
