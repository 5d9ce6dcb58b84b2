"""One refresh of the market dashboard.

A refresh computes five datasets for the selected market: the KPI cards,
top products, orders per hour, the global revenue share of the top markets
and revenue per month. Four of them filter on the market and so read only
its partition; the share reads every market but only two columns. The
datasets are returned lazily and, for a single job, as one long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.markets import (
    country_hourly_orders,
    country_monthly_revenue,
    country_order_value,
    country_top_products,
    market_revenue_share,
)
from tillroll.schema import DEFAULT_COUNTRY

PAYLOAD_COLUMNS = ("widget", "position", "label", "metric", "value")


def country_dashboard(sales: DataFrame, country: str = DEFAULT_COUNTRY, n: int = 10) -> dict[str, DataFrame]:
    """The five dashboard datasets for ``country``."""
    return {
        "kpis": country_order_value(sales, country),
        "top_products": country_top_products(sales, country, n),
        "hourly_orders": country_hourly_orders(sales, country),
        "revenue_share": market_revenue_share(sales, n),
        "monthly_revenue": country_monthly_revenue(sales, country),
    }


def _rows(widget: str, position: Column, label: Column, metric: Column, value: Column) -> list[Column]:
    return [
        F.lit(widget).alias("widget"),
        position.cast("int").alias("position"),
        label.cast("string").alias("label"),
        metric.cast("string").alias("metric"),
        value.cast("double").alias("value"),
    ]


def _pairs(names: tuple[str, ...]) -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    ).alias("_pair")


def country_dashboard_refresh(sales: DataFrame, country: str = DEFAULT_COUNTRY, n: int = 10) -> DataFrame:
    """All five datasets of one refresh as a single long table.

    Columns: ``widget``; ``position``, the order within the widget (card
    number, rank, hour, yyyymm); ``label``, the category shown (market,
    description, hour, month); ``metric``; and ``value``. The share widget
    has two rows per market, its revenue and its share.
    """
    parts = country_dashboard(sales, country, n)
    cards = ("total_rev", "total_orders", "aov", "total_customers")
    kpis = parts["kpis"].select(_pairs(cards)).select(
        *_rows(
            "kpis",
            F.array_position(F.array(*[F.lit(c) for c in cards]), F.col("_pair.metric")),
            F.lit(country),
            F.col("_pair.metric"),
            F.col("_pair.value"),
        )
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("quantity").desc_nulls_last(), F.col("description").asc_nulls_last())
    )
    products = parts["top_products"].select(
        *_rows("top_products", rank, F.col("description"), F.lit("quantity"), F.col("quantity"))
    )
    hourly = parts["hourly_orders"].select(
        *_rows("hourly_orders", F.col("hour"), F.col("hour"), F.lit("orders"), F.col("orders"))
    )
    share_rank = F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )
    share = (
        parts["revenue_share"]
        .select("country", share_rank.alias("_rank"), _pairs(("revenue", "share")))
        .select(*_rows("revenue_share", F.col("_rank"), F.col("country"), F.col("_pair.metric"), F.col("_pair.value")))
    )
    monthly = parts["monthly_revenue"].select(
        *_rows(
            "monthly_revenue",
            F.year("month") * 100 + F.month("month"),
            F.date_format("month", "yyyy-MM"),
            F.lit("revenue"),
            F.col("revenue"),
        )
    )
    return kpis.unionByName(products).unionByName(hourly).unionByName(share).unionByName(monthly)
