"""Intermediate tables in the shared checkpoint folder, and files that tasks need.

A written table cuts lineage: a lost executor costs at most the stage that reads
it. The folder goes when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.storage import new_scratch_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as stored in a new folder under ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    folder = new_scratch_dir(spark, "table")
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]
