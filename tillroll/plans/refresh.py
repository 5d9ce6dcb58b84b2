"""Full refresh of the sales table from the landed exports.

The scan, typing, filters and projections fuse into a single stage, whose lines
are stored once before they are written by country; only lines of small markets
are shuffled for that. Lines read and lines kept
are counted on the way through with ``observe``, so reporting them costs no
extra pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import exact_money, month_start
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.quality import load_row_counts
from tillroll.schema import INVOICE_DATE_FORMAT, LANDED_ENCODING
from tillroll.sources.lake import read_sales_table, refresh_sales_table, write_sales_table
from tillroll.sources.landed import read_sales_csv

LOAD_COUNTS_SCHEMA = "rows_read bigint, rows_kept bigint"

log = logging.getLogger(__name__)


def run_sales_etl(
    spark: SparkSession,
    landing: str | Iterable[str],
    target: str,
    encoding: str = LANDED_ENCODING,
    multiline: bool = False,
    date_format: str = INVOICE_DATE_FORMAT,
) -> DataFrame:
    """Clean every export under ``landing`` and replace the table at ``target``.

    Returns one row of counts: ``rows_read`` (every CSV record) and
    ``rows_kept`` (lines written). If any kept line has a date that does not
    parse, the job fails before anything is published and the previous table
    stays as it was. A SQL table ``sales`` over ``target`` shows the new load.
    """
    read = Observation("rows_read")
    kept = Observation("rows_kept")
    lines = read_sales_csv(spark, landing, encoding=encoding, multiline=multiline)
    observed = lines.observe(read, F.count(F.lit(1)).alias("rows_read"))
    cleaned = clean_lines(observed, date_format).observe(kept, F.count(F.lit(1)).alias("rows_kept"))
    write_sales_table(cleaned, target)
    refresh_sales_table(spark, target)
    try:
        counts = (int(read.get["rows_read"]), int(kept.get["rows_kept"]))
    except Exception:
        # Adaptive execution drops plan branches it proves empty, and their
        # metrics with them; count those loads with one more pass instead.
        counts = tuple(load_row_counts(lines).first())
    log.info("sales load into %s: %d lines read, %d kept", target, counts[0], counts[1])
    return spark.createDataFrame([counts], LOAD_COUNTS_SCHEMA)


def clean_sales_load(
    spark: SparkSession,
    landing: str | Iterable[str],
    target: str,
    encoding: str = LANDED_ENCODING,
    multiline: bool = False,
    date_format: str = INVOICE_DATE_FORMAT,
) -> DataFrame:
    """Full refresh, then the table as written."""
    run_sales_etl(spark, landing, target, encoding, multiline, date_format)
    return read_sales_table(spark, target)


def reconcile_table(sales: DataFrame, rows_kept: int) -> DataFrame:
    """Checks that a written table matches its load counts and that reports add up.

    Total, per-country and per-month revenue come from one scan using
    grouping sets; per-group sums stay exact decimals until compared.
    """
    grouped = sales.groupingSets(
        [["country"], ["month"], []], "country", month_start().alias("month")
    ).agg(
        F.grouping_id().alias("_set"),
        F.sum(exact_money()).alias("_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # grouping_id bits: country is the high bit, month the low bit.
    by_country = F.col("_set") == 1
    by_month = F.col("_set") == 2
    overall = F.col("_set") == 3
    summary = grouped.agg(
        F.sum(F.when(overall, F.col("_rows"))).alias("table_rows"),
        F.sum(F.when(overall, F.col("_revenue"))).alias("_total"),
        F.sum(F.when(by_country, F.col("_revenue"))).alias("_country_sum"),
        F.sum(F.when(by_month, F.col("_revenue"))).alias("_month_sum"),
    )
    table_rows = F.coalesce(F.col("table_rows"), F.lit(0)).cast("bigint")
    consistent = (
        (F.lit(rows_kept) == table_rows)
        & F.coalesce(F.col("_country_sum") == F.col("_total"), F.col("_total").isNull())
        & F.coalesce(F.col("_month_sum") == F.col("_total"), F.col("_total").isNull())
    )
    return summary.select(
        F.lit(rows_kept).cast("bigint").alias("rows_kept"),
        table_rows.alias("table_rows"),
        F.col("_total").cast("double").alias("total_revenue"),
        F.col("_country_sum").cast("double").alias("country_revenue_sum"),
        F.col("_month_sum").cast("double").alias("month_revenue_sum"),
        consistent.alias("consistent"),
    )


def load_reconciliation(
    spark: SparkSession,
    landing: str | Iterable[str],
    target: str,
    encoding: str = LANDED_ENCODING,
    multiline: bool = False,
) -> DataFrame:
    """Run the full refresh, then reconcile the written table with its counts."""
    counts = run_sales_etl(spark, landing, target, encoding, multiline).first()
    return reconcile_table(read_sales_table(spark, target), int(counts["rows_kept"]))
