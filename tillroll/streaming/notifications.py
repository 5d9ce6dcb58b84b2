"""Storage notifications as a stream: which landed files to load.

Notifications can be redelivered (same event id) and an object can be
written again (new event id, same key). The streaming state holds one row
per (object key, event id) with its first and latest event time and its
number of deliveries, so a redelivery only adds a delivery and a re-put
adds a new event under the same key. Per-key figures are then read from
the change log: one row per key, its puts being its distinct event ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import UPLOAD_EVENT_SCHEMA
from tillroll.streaming.changelog import read_latest, write_changes
from tillroll.streaming.ingest import apply_trigger
from tillroll.streaming.sources import MAX_FILE_AGE

EVENT_STATE = T.StructType(
    [
        T.StructField("object_key", T.StringType(), True),
        T.StructField("event_id", T.StringType(), True),
        T.StructField("first_event_time", T.TimestampNTZType(), True),
        T.StructField("latest_event_time", T.TimestampNTZType(), True),
        T.StructField("deliveries", T.LongType(), True),
    ]
)


def stream_new_files_from_events(
    spark: SparkSession,
    notifications: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    snapshot_every: int = 50,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    """Track every uploaded object announced by notification files under ``notifications``.

    Notification files up to ``max_file_age`` older than the newest one seen
    are still read, so a late batch of redeliveries is not skipped.
    """
    reader = spark.readStream.schema(UPLOAD_EVENT_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = reader.parquet(notifications)
    per_event = events.groupBy("object_key", "event_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("latest_event_time"),
        F.count(F.lit(1)).alias("deliveries"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, output, EVENT_STATE, ["object_key", "event_id"], snapshot_every)

    writer = per_event.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, available_now, processing_time).start()


def read_new_files(spark: SparkSession, output: str) -> DataFrame:
    """One row per object key: first and latest event time, puts and deliveries."""
    per_event = read_latest(spark, output, EVENT_STATE, ["object_key", "event_id"])
    return per_event.groupBy("object_key").agg(
        F.min("first_event_time").alias("first_event_time"),
        F.max("latest_event_time").alias("latest_event_time"),
        F.count(F.lit(1)).alias("puts"),
        F.sum("deliveries").alias("deliveries"),
    )
