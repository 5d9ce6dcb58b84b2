"""The six business reports of the sales table, run as one job.

The reports are: top markets by revenue, best sellers by units, a preview
of one market's lines, the monthly revenue trend, customer lifetime value
and average order value by market. Each is available lazily by name; for a
single job they are also returned as one long table of
(``report``, ``position``, ``key``, ``metric``, ``value``). Every report is
already small (top-k, one row per market or month), so numbering its rows
with a window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports import (
    customer_lifetime_value,
    monthly_revenue,
    order_value_by_country,
    top_countries_by_revenue,
    top_products_by_quantity,
)
from tillroll.schema import PREVIEW_COUNTRY
from tillroll.sources.lake import country_preview


def business_reports(sales: DataFrame, n: int = 10, preview_country: str = PREVIEW_COUNTRY) -> dict[str, DataFrame]:
    return {
        "top_countries_by_revenue": top_countries_by_revenue(sales, n),
        "top_products_by_quantity": top_products_by_quantity(sales, n),
        "country_preview": country_preview(sales, preview_country, n),
        "monthly_revenue": monthly_revenue(sales),
        "customer_lifetime_value": customer_lifetime_value(sales, n),
        "order_value_by_country": order_value_by_country(sales),
    }


def _long(report: DataFrame, name: str, key: Column, metrics: Sequence[str], order: Sequence[Column]) -> DataFrame:
    numbered = report.withColumn("_position", F.row_number().over(Window.orderBy(*order)))
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return numbered.select(
        F.lit(name).alias("report"),
        F.col("_position").cast("int").alias("position"),
        key.cast("string").alias("key"),
        F.explode(pairs).alias("_pair"),
    ).select("report", "position", "key", "_pair.metric", "_pair.value")


def business_report_refresh(sales: DataFrame, n: int = 10, preview_country: str = PREVIEW_COUNTRY) -> DataFrame:
    """All six reports in one long table."""
    r = business_reports(sales, n, preview_country)
    parts = [
        _long(r["top_countries_by_revenue"], "top_countries_by_revenue", F.col("country"),
              ["total_revenue"], [F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last()]),
        _long(r["top_products_by_quantity"], "top_products_by_quantity", F.col("description"),
              ["total_sold"], [F.col("total_sold").desc_nulls_last(), F.col("description").asc_nulls_last()]),
        _long(r["country_preview"], "country_preview", F.concat_ws("/", "invoiceno", "stockcode"),
              ["quantity", "unitprice", "totalamount", "customerid"],
              [F.col("invoiceno"), F.col("stockcode")]),
        _long(r["monthly_revenue"], "monthly_revenue", F.date_format("sales_month", "yyyy-MM"),
              ["monthly_revenue", "total_orders"], [F.col("sales_month")]),
        _long(r["customer_lifetime_value"], "customer_lifetime_value", F.col("customerid"),
              ["lifetime_spend", "total_orders", "avg_spend_per_order"],
              [F.col("lifetime_spend").desc_nulls_last(), F.col("customerid").asc_nulls_last()]),
        _long(r["order_value_by_country"], "order_value_by_country", F.col("country"),
              ["total_orders", "total_revenue", "avg_order_value"],
              [F.col("avg_order_value").desc_nulls_last(), F.col("country").asc_nulls_last()]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
