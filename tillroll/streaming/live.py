"""From upload to dashboard: arriving exports join the sales table and refresh the figures of their markets."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.markets import kpis_by_country
from tillroll.schema import INVOICE_DATE_FORMAT, LANDED_ENCODING, PARTITION_COLUMN
from tillroll.sources.lake import replace_table
from tillroll.sources.storage import path_exists
from tillroll.sources.versions import append_sales, current_version, load_markets, read_sales
from tillroll.streaming.ingest import apply_trigger
from tillroll.streaming.sources import landed_stream

DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("total_rev", T.DoubleType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("aov", T.DoubleType(), True),
        T.StructField("total_customers", T.LongType(), True),
    ]
)


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """The current figures: one row per market with sales."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    return spark.read.schema(DASHBOARD_SCHEMA).parquet(output)


def live_sales_dashboard(
    spark: SparkSession,
    landing: str,
    table: str,
    output: str,
    checkpoint: str,
    name: str = "sales",
    encoding: str = LANDED_ENCODING,
    date_format: str = INVOICE_DATE_FORMAT,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add every arriving export to the versioned table ``table``, shown in SQL as ``name``, and keep ``output`` current.

    An invoice or customer may come in several exports, so distinct counts cannot be
    added up. Each batch computes the figures of the markets it brought lines for anew,
    from these markets' folders alone, and takes all others over. The folders that the
    batch added name its markets, so its exports are read once. A batch that is
    repeated after a stop adds no lines again, and its figures come out the same.
    """
    query_id: Future[str] = Future()

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = clean_lines(batch, date_format)
        before = current_version(spark, table)
        added = append_sales(lines, table, name, (query_id.result(), batch_id)).loads.keys() - before.loads.keys()
        market = F.coalesce(PARTITION_COLUMN, F.lit(""))
        touched = [name for new in added for name in load_markets(spark, table, new)]
        if not added:
            # A repeated batch added no folders; only its lines tell its markets.
            touched = [row[0] for row in lines.select(market).distinct().collect()]
        fresh = kpis_by_country(read_sales(spark, table).filter(market.isin(touched)))
        figures = read_dashboard(spark, output).filter(~market.isin(touched)).unionByName(fresh)
        replace_table(figures.select(*DASHBOARD_SCHEMA.names).coalesce(1), output)

    lines = landed_stream(spark, landing, encoding=encoding, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    query = apply_trigger(writer, available_now, processing_time).start()
    query_id.set_result(query.id)
    return query
