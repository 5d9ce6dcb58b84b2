"""An updatable result table kept as a change log of micro-batches.

A streaming aggregation in update mode emits, per micro-batch, only the keys
whose values changed. Each micro-batch's rows are written to their own
folder ``batch_id=<n>``, replacing that folder if the batch is replayed after
a failure, so a replay never doubles a row. The current table is the latest
row of every key, chosen with ``max_by`` over the batch id: an aggregate that
combines map-side, with no sort and no join.

Every ``snapshot_every`` batches the current table is also stored whole under
``_snapshots/snapshot_id=<n>`` (a folder Spark's partition discovery skips).
Readers start from the latest snapshot and read only the batch folders after
it, so reading stays proportional to the state plus recent changes however
long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.storage import list_names, path_exists

BATCH_COLUMN = "batch_id"


SNAPSHOTS = "_snapshots"
SNAPSHOT_COLUMN = "snapshot_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's rows under ``path``, idempotently."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id of the newest stored snapshot, if any."""
    root = f"{path.rstrip('/')}/{SNAPSHOTS}"
    if not path_exists(spark, root):
        return None
    ids = [
        int(name.split("=", 1)[1])
        for name in list_names(spark, root)
        if name.startswith(f"{SNAPSHOT_COLUMN}=") and path_exists(spark, f"{root}/{name}/_SUCCESS")
    ]
    return max(ids) if ids else None


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows with their batch id, from the latest snapshot on; empty before any batch."""
    full = _with_batch(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    batches = spark.read.schema(full).parquet(path)
    snapshot = latest_snapshot(spark, path)
    if snapshot is None:
        return batches
    base = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}={snapshot}")
    newer = batches.filter(F.col(BATCH_COLUMN) > snapshot)
    return base.withColumn(BATCH_COLUMN, F.lit(snapshot).cast("bigint")).unionByName(newer)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    changes = read_changes(spark, path, schema)
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def write_changes(
    batch: DataFrame, batch_id: int, path: str, schema: T.StructType, keys: Sequence[str], snapshot_every: int = 50
) -> None:
    """Store a micro-batch's changed keys; every ``snapshot_every`` batches also snapshot the whole table."""
    write_batch(batch, batch_id, path)
    if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
        spark = batch.sparkSession
        current = read_latest(spark, path, schema, keys)
        current.write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}={int(batch_id)}"
        )
