"""Tracing returned lines to the purchases they undo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.parsing import lenient_invoice_date
from tillroll.operators.cleaning import kept_line
from tillroll.sources.landed import TYPED_LANDED_LINES_SQL
from tillroll.sources.storage import stored

EVENT = ["customerid", "stockcode", "at"]


def match_returns_to_purchases(typed: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product up to then.

    Returns are customer lines with a negative quantity, purchases the lines a load
    keeps. Purchases at the same time count as the one with the greatest invoice number.
    A return without such a purchase, without a date or without a stock code has none.

    Nothing is paired up: purchases and returns of a customer and product are first
    reduced to one row per minute, which also bounds the largest group, and one pass in
    order of time carries the latest purchase forward. Return lines then look up theirs.
    """
    parsed = typed.select(
        "invoiceno", "stockcode", F.col("customerid").cast("bigint").alias("customerid"), "quantity",
        lenient_invoice_date("invoicedate").alias("at"), kept_line().alias("bought"),
    )
    # Stored before filtering: a filter on typed fields would parse their text again for every condition.
    lines = stored(parsed, "returns").filter("customerid IS NOT NULL AND (bought OR quantity < 0)")
    moments = (
        lines.filter("stockcode IS NOT NULL AND at IS NOT NULL")
        .groupBy(*EVENT)
        .agg(
            F.max(F.when(F.col("bought"), F.struct("at", "invoiceno"))).alias("purchase"),
            F.bool_or(~F.col("bought")).alias("returned"),
        )
    )
    so_far = W.partitionBy("customerid", "stockcode").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    latest = moments.withColumn("purchase", F.last("purchase", ignorenulls=True).over(so_far)).filter("returned").drop("returned")
    return lines.filter(~F.col("bought")).join(latest, EVENT, "left").select(
        F.col("invoiceno").alias("return_invoiceno"),
        "stockcode",
        "customerid",
        (-F.col("quantity")).alias("units"),
        F.col("at").alias("returned_at"),
        F.col("purchase.invoiceno").alias("purchase_invoiceno"),
        F.col("purchase.at").alias("purchased_at"),
    )


# DuckDB SQL: each return line with the latest purchase of the same customer and product.
MATCH_RETURNS_TO_PURCHASES_SQL = f"""
WITH typed AS ({TYPED_LANDED_LINES_SQL}),
lines AS (
  SELECT invoiceno, stockcode, CAST(trunc(customerid) AS BIGINT) AS customerid, quantity,
         try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS happened,
         quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice) AS bought
  FROM typed WHERE customerid IS NOT NULL),
purchases AS (
  SELECT customerid, stockcode, happened, max(invoiceno) AS invoiceno FROM lines WHERE bought AND happened IS NOT NULL GROUP BY ALL)
SELECT r.invoiceno AS return_invoiceno, r.stockcode, r.customerid, -r.quantity AS units, r.happened AS returned_at,
       p.invoiceno AS purchase_invoiceno, p.happened AS purchased_at
FROM (SELECT * FROM lines WHERE quantity < 0) AS r
ASOF LEFT JOIN purchases AS p ON r.customerid = p.customerid AND r.stockcode = p.stockcode AND r.happened >= p.happened
"""
