"""Running figures over landing exports, kept up to date as files arrive.

Two kinds of monitor:

- Running aggregates are streaming aggregations whose state lives in the
  checkpoint. Revenue per market has one row per market, so every
  micro-batch republishes the complete result as a small table (staged, then
  swapped in). Revenue per market and hour emits only the windows a
  micro-batch touched into a change log (see
  :mod:`tillroll.streaming.changelog`), whose size follows the data rather
  than the number of batches. The hourly windows have no watermark: lines
  that arrive weeks late, or carry a far-future date, still count. Their
  state grows with the number of (market, hour) pairs, which the calendar
  bounds, not the data.
- Per-file counts (lines read and kept, dirty lines) need no streaming state
  at all: a file source always delivers a file whole within one
  micro-batch, so each batch is aggregated on its own and appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import exact_money
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.quality import file_load_counts, file_quality_counts
from tillroll.schema import LANDED_ENCODING
from tillroll.sources.lake import replace_table
from tillroll.sources.storage import path_exists
from tillroll.streaming.changelog import read_changes, read_latest, write_batch, write_changes
from tillroll.streaming.ingest import apply_trigger
from tillroll.streaming.sources import landed_stream

COUNTRY_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("revenue", T.DoubleType(), True),
        T.StructField("lines", T.LongType(), True),
    ]
)

HOURLY_REVENUE_STATE = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("window_start", T.TimestampNTZType(), True),
        T.StructField("window_end", T.TimestampNTZType(), True),
        T.StructField("revenue", T.DecimalType(28, 4), True),
        T.StructField("lines", T.LongType(), True),
    ]
)

FILE_LOAD_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_kept", T.LongType(), True),
    ]
)

FILE_QUALITY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("missing_customer", T.LongType(), True),
        T.StructField("non_positive", T.LongType(), True),
        T.StructField("bad_date", T.LongType(), True),
        T.StructField("unknown_country", T.LongType(), True),
    ]
)


def _changes_writer(aggregated: DataFrame, output: str, checkpoint: str, schema: T.StructType, keys, snapshot_every):
    def store(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, output, schema, keys, snapshot_every)

    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )


def stream_country_revenue(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    encoding: str = LANDED_ENCODING,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running exact revenue and line count per market of the kept lines."""
    kept = clean_lines(landed_stream(spark, landing, encoding=encoding))
    running = kept.groupBy("country").agg(
        F.sum(exact_money()).cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output)

    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return apply_trigger(writer, available_now, processing_time).start()


def read_country_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The current running figures: one row per market."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], COUNTRY_REVENUE_SCHEMA)
    return spark.read.schema(COUNTRY_REVENUE_SCHEMA).parquet(output)


def stream_hourly_revenue_windows(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    encoding: str = LANDED_ENCODING,
    available_now: bool = True,
    processing_time: str | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Revenue and lines per market in whole-hour windows of invoice time."""
    kept = clean_lines(landed_stream(spark, landing, encoding=encoding))
    windows = kept.groupBy("country", F.window("invoicedate", "1 hour").alias("w")).agg(
        F.sum(exact_money()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    flat = windows.select(
        "country",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "revenue",
        "lines",
    )
    writer = _changes_writer(flat, output, checkpoint, HOURLY_REVENUE_STATE, ["country", "window_start"], snapshot_every)
    return apply_trigger(writer, available_now, processing_time).start()


def read_hourly_revenue_windows(spark: SparkSession, output: str) -> DataFrame:
    latest = read_latest(spark, output, HOURLY_REVENUE_STATE, ["country", "window_start"])
    return latest.select(
        "country", "window_start", "window_end", F.col("revenue").cast("double").alias("revenue"), "lines"
    )


def _per_file_monitor(spark, landing, key_root, output, checkpoint, encoding, counts, available_now, processing_time):
    lines = landed_stream(spark, landing, key_root=key_root, encoding=encoding)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(counts(batch), batch_id, output)

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, available_now, processing_time).start()


def stream_load_counts(
    spark: SparkSession,
    landing: str,
    key_root: str,
    output: str,
    checkpoint: str,
    encoding: str = LANDED_ENCODING,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Lines read and kept per landed file, appended once per file."""
    return _per_file_monitor(
        spark, landing, key_root, output, checkpoint, encoding, file_load_counts, available_now, processing_time
    )


def read_load_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_changes(spark, output, FILE_LOAD_COUNTS_SCHEMA).drop("batch_id")


def stream_quality_counts(
    spark: SparkSession,
    landing: str,
    key_root: str,
    output: str,
    checkpoint: str,
    encoding: str = LANDED_ENCODING,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Dirty-line counts per landed file, appended once per file."""
    return _per_file_monitor(
        spark, landing, key_root, output, checkpoint, encoding, file_quality_counts, available_now, processing_time
    )


def read_quality_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_changes(spark, output, FILE_QUALITY_COUNTS_SCHEMA).drop("batch_id")
