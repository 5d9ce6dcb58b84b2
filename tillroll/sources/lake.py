"""The processed sales table: Parquet partitioned by country.

Writes are staged: the new table is first written in full to a fresh folder
beside the target (same filesystem), and only when that write has succeeded
is it published. A load that fails while cleaning or writing (a bad date, a
lost job) therefore leaves the previous table readable.

Publishing moves the old table's files aside, moves the staged ones in and then
lets go of the old ones. On HDFS and local disks a move is a metadata operation,
so publishing costs the same whatever the table size; the data is written exactly
once. Should a step fail, the old files are moved back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import PARTITION_COLUMN, PREVIEW_COUNTRY, SALES_COLUMNS, SALES_SCHEMA
from tillroll.sources.storage import folders_side_by_side, list_names, make_folder, move_children, move_folder, new_scratch_dir, path_exists, qualified, remove_own_folder, staging_beside

# A market with this many lines, which are also this share of a load, is written where its lines are.
LARGE_MARKET, LARGE_SHARE = 250_000, 0.05


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The sales table at ``path``, country last.

    The schema is declared, so an empty table reads back with its columns and
    country stays text whatever its values look like.
    """
    return spark.read.schema(SALES_SCHEMA).parquet(path)


def _write(df: DataFrame, path: str, mode: str, partition_by: str | None) -> None:
    # Static, whatever the session says: an overwrite replaces the whole table.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with folders_side_by_side(df.sparkSession):
        writer.parquet(path)


def rebalanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    adaptive = (df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") or "").lower() == "true"
    # Without adaptive execution a rebalance on the partition column is a
    # plain hash on it, which gives a dominant value one task; rebalance
    # evenly instead and accept more files per partition.
    return df.hint("rebalance", partition_by) if (partition_by and adaptive) else df.hint("rebalance")


@contextmanager
def few_files(df: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """``df`` laid out so that each market is written to few files.

    Small markets are gathered from all tasks. Large ones have enough lines in every task
    to fill files there, so their lines, most of all, are not shuffled. To tell them apart
    without preparing the lines twice, these are first written to a scratch folder, as
    compact as in the table.
    """
    spark = df.sparkSession
    folder = new_scratch_dir(spark, "lines")
    try:
        df.write.save(folder, format="parquet")
        lines = spark.read.schema(df.schema).parquet(folder)
        # One row per market, each of which becomes a folder.
        markets = lines.groupBy(partition_by).agg(F.count(F.lit(1))).collect()
        fewest = max(LARGE_MARKET, LARGE_SHARE * sum(count for _, count in markets))
        large = [market for market, count in markets if market is not None and count >= fewest]
        stays = F.coalesce(F.col(partition_by).isin(large), F.lit(False))
        small = rebalanced(lines.filter(~stays), partition_by)
        yield lines.filter(stays).unionByName(small) if large else rebalanced(lines, partition_by)
    finally:
        remove_own_folder(spark, folder)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = False) -> None:
    """Replace the Parquet table at ``path`` with ``df``, publishing only after a full write.

    The new table is written to a fresh staging folder beside ``path``. The old
    files then move to a second folder there and the new ones move in. If that
    fails, the old files return and the error names the staging folder, which
    holds what is left of the new table.
    """
    spark = df.sparkSession
    staging = staging_beside(path)
    try:
        with few_files(df, partition_by) if rebalance else nullcontext(df) as lines:
            _write(lines, staging, "errorifexists", partition_by)
    except Exception:
        remove_own_folder(spark, staging)
        raise
    old, replaced, cleared = staging_beside(path), path_exists(spark, path), False
    try:
        if replaced:
            move_children(spark, path, old)
        cleared = True
        move_children(spark, staging, path)
    except Exception as error:
        if cleared and path_exists(spark, path):
            move_children(spark, path, staging)
        if path_exists(spark, old):
            move_children(spark, old, path)
        raise RuntimeError(f"publishing to {path} failed; the old table is back, the new one is kept at {staging}") from error
    spark.catalog.refreshByPath(path)
    remove_own_folder(spark, staging)
    if replaced:
        # Spark's overwrite lets go of the old files, whoever wrote them; no row means no task.
        _write(spark.range(0), old, "overwrite", None)
        remove_own_folder(spark, old)


def _sales_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(f.dataType) for c, f in zip(SALES_COLUMNS, SALES_SCHEMA.fields)])


def append_sales_once(df: DataFrame, path: str, written: str) -> None:
    """Add the rows of ``df`` to the sales table at ``path``, once for each folder ``written``.

    The rows are first written in full to a fresh folder, which then becomes
    ``written``; from there the files move into the table's country folders. A load
    that was stopped on the way and runs again finds ``written`` and moves what is
    left in it, so no row is missing or there twice. Without any row the table is
    empty but readable.
    """
    spark = df.sparkSession
    make_folder(spark, path)
    if not path_exists(spark, written):
        staging = staging_beside(path)
        with few_files(_sales_rows(df), PARTITION_COLUMN) as lines:
            _write(lines, staging, "errorifexists", PARTITION_COLUMN)
        move_folder(spark, staging, written)
    for name in list_names(spark, written):
        if name.startswith(f"{PARTITION_COLUMN}="):
            move_children(spark, f"{written}/{name}", f"{path}/{name}")
    spark.catalog.refreshByPath(path)


def write_sales_table(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Replace the sales table at ``path`` with ``df``: one folder per country value.

    Everything previously under ``path`` is replaced, so a country missing
    from ``df`` has no rows afterwards. Null and empty countries land in the
    null partition. ``rebalance`` gives each country few files, with a dominant
    market spread over several tasks (see :func:`few_files`); without it rows
    are written as they are partitioned.
    """
    replace_table(_sales_rows(df), path, PARTITION_COLUMN, rebalance)


def is_view(spark: SparkSession, name: str) -> bool:
    return (spark.catalog.getTable(name).tableType or "").upper() == "VIEW"


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder that catalog table ``name`` shows; None for a view."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
    return qualified(spark, row["data_type"]) if row else None


def free_table_name(spark: SparkSession, name: str) -> None:
    """Take ``name`` from a view or external table, whose data stays; a managed table is refused."""
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if (spark.catalog.getTable(name).tableType or "").upper() == "MANAGED":
            raise ValueError(f"table {name} exists and is managed; refusing to replace it")
        spark.sql(f"DROP {'VIEW' if is_view(spark, name) else 'TABLE'} {name}")


def register_sales_table(spark: SparkSession, path: str, name: str = "sales") -> DataFrame:
    """Expose the sales folder at ``path`` as catalog table ``name``.

    The table is external (dropping it never deletes data) and partitioned by
    country; its partitions are recovered from the folder so that every
    country is visible. An existing managed table of that name is refused.
    A temporary view of that name would shadow the table in SQL, so it is
    dropped first.
    """
    free_table_name(spark, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_sales_table(spark: SparkSession, path: str, name: str = "sales") -> None:
    """Let SQL see new and vanished markets if table ``name`` shows the folder; the table stays in place."""
    # The full name passes by a temporary view of that name.
    full_name = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(full_name) and table_location(spark, full_name) == qualified(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {full_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(full_name)


def query_sales(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run Spark SQL against the registered table with named parameters.

    Values are bound (``:country`` in the text), never pasted into it.
    """
    return spark.sql(sql, args=params or None)


def country_preview(sales: DataFrame, country: str = PREVIEW_COUNTRY, n: int = 10) -> DataFrame:
    """Any ``n`` lines of one market, all columns.

    On a country-partitioned table the filter becomes a partition filter, so
    only that market's folder is listed and read.
    """
    return sales.filter(F.col(PARTITION_COLUMN) == F.lit(country)).limit(n)
