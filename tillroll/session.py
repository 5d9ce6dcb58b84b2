"""Spark settings for these jobs, from a laptop to a large cluster.

The jobs need no special configuration to be correct. For speed at scale:

- adaptive execution coalesces small shuffle partitions, splits skewed ones
  (a dominant market or customer) and turns joins with a small side into
  broadcasts at run time;
- ``files.maxPartitionBytes`` sets the scan split size; with 256 MiB splits a
  100 TB scan is about 400,000 tasks, each comfortably inside executor memory;
- the initial shuffle partition count is set high and left to adaptive
  coalescing, so one setting serves both small and very large inputs;
- streaming state goes to RocksDB on large clusters, so state larger than
  executor memory spills to local disk and checkpoints only what changed;
- time zone is UTC: results do not depend on it, but "today" does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def recommended_conf(cores: int, large: bool = False) -> dict[str, str]:
    """Settings for ``cores`` executor cores; ``large`` for inputs of many terabytes."""
    split = 256 * MIB if large else 64 * MIB
    initial_partitions = max(8, cores * (8 if large else 2))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split),
        "spark.sql.shuffle.partitions": str(initial_partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if large:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    return conf


def build_session(app_name: str = "tillroll", master: str | None = None, cores: int = 8, large: bool = False,
                  **extra: str) -> SparkSession:
    """A session with :func:`recommended_conf` applied, plus any ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(cores, large), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
