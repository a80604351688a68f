"""Streaming upkeep of jam history as observation batches arrive.

Each micro-batch of jam observations is appended to the store by event day, under a
write id of the query and batch (retries overwrite it), then the hourly and
daily jam history of exactly the (city, event day) buckets the batch touches
is recomputed from the rows of these days, which are the only ones read.  Late rows, whatever their gap to
earlier rows, land in their own event day: no watermark drops anything, and no
streaming state is kept beyond the store itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.plans import jobs as J
from roadpulse.plans.store import ObservationStore
from roadpulse.streaming.ingest import batch_write_id


def history_batch(store: ObservationStore, batch: DataFrame, write_id: str) -> None:
    store.write_rows("jam_events", batch, write_id, day="date", grouped=True)
    days = J.touched_days(batch)
    J.update_jam_history(store, store.read_events(days), batch, days)


def jam_obs_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.observations("jams"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_history(stream: DataFrame, store: ObservationStore, checkpoint: str, available_now: bool = True, interval: str = "2 minutes"):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: history_batch(store, df, batch_write_id(store.spark, checkpoint, bid))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
