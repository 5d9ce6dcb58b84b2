"""Reading the tables of a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed export lines already gathered into a table of text fields."""
    return read_table(spark, tables_dir, "raw_invoice_lines")


def sales_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed sales lines as stored by an earlier load."""
    return read_table(spark, tables_dir, "lake_invoice_lines")


def upload_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_events")


def dashboard_markets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_markets")
