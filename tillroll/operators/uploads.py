"""Upload notifications: deduplication and reconciliation against landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.measures import exact_money, month_start, month_start_of
from tillroll.functions.parsing import lenient_invoice_date
from tillroll.operators.cleaning import clean_lines
from tillroll.schema import SOURCE_FILE
from tillroll.sources.landed import TYPED_LANDED_LINES_SQL

EVENT_FIELDS = ("event_time", "event_name", "bucket", "object_key", "object_size", "sequencer")


def upload_event_dedup(events: DataFrame) -> DataFrame:
    """One row per event id, fields from its earliest-received delivery.

    The earliest delivery is the minimum of a struct led by ``received_at``,
    an aggregate that combines map-side, so a storm of redeliveries of one
    event is reduced before the shuffle.
    """
    first = F.min(F.struct("received_at", *EVENT_FIELDS)).alias("_first")
    grouped = events.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return grouped.select(
        "event_id",
        *[F.col(f"_first.{name}").alias(name) for name in EVENT_FIELDS],
        F.col("_first.received_at").alias("first_received_at"),
        "deliveries",
    )


def landing_file_reconciliation(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Announced uploads against landed lines, one row per object key.

    Each side is first reduced to one row per key (distinct event ids, line
    counts); the two reductions are then unioned and summed by key, which is
    a full outer match without a join.
    """
    announced = events.groupBy(F.col("object_key")).agg(
        F.countDistinct("event_id").alias("events"), F.lit(0).cast("bigint").alias("lines")
    )
    landed = lines.groupBy(F.col(SOURCE_FILE).alias("object_key")).agg(
        F.lit(0).cast("bigint").alias("events"), F.count(F.lit(1)).alias("lines")
    )
    both = announced.unionByName(landed).groupBy("object_key").agg(
        F.sum("events").alias("events"), F.sum("lines").alias("lines")
    )
    status = (
        F.when((F.col("events") > 0) & (F.col("lines") > 0), F.lit("ok"))
        .when(F.col("events") == 0, F.lit("no_event"))
        .otherwise(F.lit("no_lines"))
    )
    return both.select("object_key", "events", "lines", status.alias("status"))


def late_arrivals_by_file(typed: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Per landed file, the lines dated more than ``days`` days before the file was uploaded.

    The upload time of a file is the earliest event time announced for its
    key; a file without any announcement has null ``uploaded_at`` and
    ``late_lines``. Lines are first reduced to one row per (file, invoice
    day), so however large one file is, the join with the announcements
    carries at most one row per calendar day for it.
    """
    dated = typed.select(SOURCE_FILE, lenient_invoice_date("invoicedate").alias("_at"))
    per_day = dated.groupBy(SOURCE_FILE, F.col("_at").cast("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_at").alias("_oldest")
    )
    uploads = events.groupBy(F.col("object_key").alias(SOURCE_FILE)).agg(F.min("event_time").alias("uploaded_at"))
    joined = per_day.join(uploads, SOURCE_FILE, "left")
    late_day = F.col("_day") < F.date_sub(F.col("uploaded_at").cast("date"), days)
    return joined.groupBy(SOURCE_FILE, "uploaded_at").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.when(F.col("_day").isNotNull(), F.col("_lines")).otherwise(0)).alias("dated_lines"),
        F.when(
            F.col("uploaded_at").isNotNull(),
            F.sum(F.when(late_day, F.col("_lines")).otherwise(0)),
        ).alias("late_lines"),
        F.min("_oldest").alias("oldest_invoice_at"),
    )


def monthly_revenue_revisions(typed: DataFrame, events: DataFrame) -> DataFrame:
    """How each month's revenue grew with the month in which its exports were uploaded.

    An export counts from the earliest event announced for its key; exports without one
    come last, with a null upload month. Each row adds that upload month's revenue to the
    total so far, and compares it with what is known today. Lines are first reduced to
    one row per sales month and export.
    """
    per_export = clean_lines(typed).groupBy(month_start().alias("sales_month"), SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_money()).alias("added")
    )
    uploads = events.groupBy(F.col("object_key").alias(SOURCE_FILE)).agg(month_start_of(F.min("event_time")).alias("upload_month"))
    per_upload = per_export.join(uploads, SOURCE_FILE, "left").groupBy("sales_month", "upload_month").agg(
        F.sum("lines").alias("lines"), F.sum("added").alias("added")
    )
    month = W.partitionBy("sales_month")
    so_far = F.sum("added").over(month.orderBy(F.col("upload_month").asc_nulls_last())).cast("double")
    return per_upload.select(
        "sales_month",
        "upload_month",
        "lines",
        F.col("added").cast("double").alias("revenue_added"),
        so_far.alias("revenue_so_far"),
        F.try_divide(so_far, F.sum("added").over(month).cast("double")).alias("share_of_final"),
    )


# DuckDB SQL: lines dated over a week before their file's upload.
LATE_ARRIVALS_BY_FILE_SQL = f"""
WITH typed AS ({TYPED_LANDED_LINES_SQL}),
d AS (SELECT source_file, try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS at FROM typed),
u AS (SELECT object_key, min(event_time) AS uploaded_at FROM upload_events GROUP BY 1)
SELECT d.source_file, u.uploaded_at, count(*) AS lines, count(d.at) AS dated_lines,
       CASE WHEN u.uploaded_at IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE CAST(d.at AS DATE) < CAST(u.uploaded_at AS DATE) - INTERVAL 7 DAY) END
         AS late_lines,
       min(d.at) AS oldest_invoice_at
FROM d LEFT JOIN u ON u.object_key = d.source_file
GROUP BY d.source_file, u.uploaded_at
"""

# DuckDB SQL: one row per event id.
UPLOAD_EVENT_DEDUP_SQL = """
SELECT event_id,
       arg_min(event_time, received_at) AS event_time,
       arg_min(event_name, received_at) AS event_name,
       arg_min(bucket, received_at) AS bucket,
       arg_min(object_key, received_at) AS object_key,
       arg_min(object_size, received_at) AS object_size,
       arg_min(sequencer, received_at) AS sequencer,
       min(received_at) AS first_received_at,
       count(*) AS deliveries
FROM upload_events GROUP BY event_id
"""

# DuckDB SQL: announced uploads matched with landed lines.
LANDING_FILE_RECONCILIATION_SQL = """
WITH e AS (SELECT object_key, count(DISTINCT event_id) AS events FROM upload_events GROUP BY 1),
l AS (SELECT source_file AS object_key, count(*) AS lines FROM raw_invoice_lines GROUP BY 1)
SELECT coalesce(e.object_key, l.object_key) AS object_key,
       CAST(coalesce(e.events, 0) AS BIGINT) AS events,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CASE WHEN coalesce(e.events, 0) > 0 AND coalesce(l.lines, 0) > 0 THEN 'ok'
            WHEN coalesce(e.events, 0) = 0 THEN 'no_event' ELSE 'no_lines' END AS status
FROM e FULL OUTER JOIN l ON e.object_key = l.object_key
"""

# DuckDB SQL: revenue of each sales month by the month its exports were uploaded, and its running total.
MONTHLY_REVENUE_REVISIONS_SQL = f"""
WITH typed AS ({TYPED_LANDED_LINES_SQL}),
u AS (SELECT object_key, date_trunc('month', min(event_time)) AS upload_month FROM upload_events GROUP BY 1),
g AS (
  SELECT CAST(date_trunc('month', strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])) AS TIMESTAMP) AS sales_month,
         CAST(upload_month AS TIMESTAMP) AS upload_month, count(*) AS lines,
         sum(CAST(quantity * unitprice AS DECIMAL(18,4))) AS added
  FROM typed LEFT JOIN u ON u.object_key = typed.source_file
  WHERE customerid IS NOT NULL AND quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice)
  GROUP BY 1, 2)
SELECT sales_month, upload_month, lines, CAST(added AS DOUBLE) AS revenue_added,
       CAST(sum(added) OVER w AS DOUBLE) AS revenue_so_far,
       CAST(sum(added) OVER w AS DOUBLE) / nullif(CAST(sum(added) OVER (PARTITION BY sales_month) AS DOUBLE), 0) AS share_of_final
FROM g WINDOW w AS (PARTITION BY sales_month ORDER BY upload_month NULLS LAST)
"""
