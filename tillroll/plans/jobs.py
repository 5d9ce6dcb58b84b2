"""One entry function per report, reading its inputs from a folder of tables.

Each function takes a Spark session and ``tables_dir``, a folder holding
``lake_invoice_lines`` (the processed sales lines), ``raw_invoice_lines``
(landed export lines gathered as text), ``upload_events`` and
``dashboard_markets`` as Parquet datasets, and returns the report as a lazy
DataFrame. Keyword parameters mirror those of the underlying operator.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    approximate, baskets, cleaning, markets, outlook, products, quality, reports, returns, segments, uploads,
)
from tillroll.plans import business, dashboard
from tillroll.schema import DEFAULT_COUNTRY, LANDED_HEADER
from tillroll.sources.landed import typed_landed_table
from tillroll.sources.lake import query_sales as run_sales_sql
from tillroll.sources.storage import new_scratch_dir
from tillroll.sources.tables import (
    dashboard_markets_table,
    landed_lines_table,
    sales_lines_table,
    upload_events_table,
)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_lines_table(spark, tables_dir)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_landed_table(landed_lines_table(spark, tables_dir))


# Sales-table reports.

def top_countries_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.top_countries_by_revenue(_sales(spark, tables_dir), n)


def top_products_by_quantity(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.top_products_by_quantity(_sales(spark, tables_dir), n)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.customer_lifetime_value(_sales(spark, tables_dir), n)


def order_value_by_country(spark: SparkSession, tables_dir: str, min_orders: int = 10) -> DataFrame:
    return reports.order_value_by_country(_sales(spark, tables_dir), min_orders)


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_summary(_sales(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_totals(_sales(spark, tables_dir))


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_country_month(_sales(spark, tables_dir))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(_sales(spark, tables_dir))


def revenue_share_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_share_all_markets(_sales(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.top_customers_per_country(_sales(spark, tables_dir), n)


def repeat_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customers_by_country(_sales(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(_sales(spark, tables_dir))


def weekday_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_revenue_by_country(_sales(spark, tables_dir))


def new_customer_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_customer_revenue_by_month(_sales(spark, tables_dir))


def basket_size_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basket_size_by_country(_sales(spark, tables_dir))


# Dashboard datasets.

def country_kpis(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return markets.country_kpis(_sales(spark, tables_dir), country)


def country_order_value(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return markets.country_order_value(_sales(spark, tables_dir), country)


def country_top_products(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, n: int = 10
) -> DataFrame:
    return markets.country_top_products(_sales(spark, tables_dir), country, n)


def country_hourly_orders(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return markets.country_hourly_orders(_sales(spark, tables_dir), country)


def market_revenue_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return markets.market_revenue_share(_sales(spark, tables_dir), n)


def country_monthly_revenue(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return markets.country_monthly_revenue(_sales(spark, tables_dir), country)


def kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.kpis_by_country(_sales(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return markets.top_products_per_country(_sales(spark, tables_dir), n)


def hourly_orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.hourly_orders_by_country(_sales(spark, tables_dir))


def peak_shopping_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.peak_shopping_hour(_sales(spark, tables_dir))


def active_customers(
    spark: SparkSession, tables_dir: str, as_of: datetime | str | None = markets.ACTIVE_AS_OF, days: int = 90
) -> DataFrame:
    """Customers per market who bought in the ``days`` before ``as_of`` (None: now)."""
    return markets.active_customers(_sales(spark, tables_dir), as_of, days)


def dashboard_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.dashboard_all_markets(_sales(spark, tables_dir), dashboard_markets_table(spark, tables_dir))


def country_dashboard_refresh(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, n: int = 10
) -> DataFrame:
    return dashboard.country_dashboard_refresh(_sales(spark, tables_dir), country, n)


def business_report_refresh(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return business.business_report_refresh(_sales(spark, tables_dir), n)


# What sells together.

def product_association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = baskets.MIN_SUPPORT, min_confidence: float = baskets.MIN_CONFIDENCE
) -> DataFrame:
    return baskets.product_association_rules(_sales(spark, tables_dir), min_support, min_confidence)


def product_recommendations(
    spark: SparkSession, tables_dir: str, as_of: date | str = baskets.RECOMMEND_AS_OF, n: int = 10
) -> DataFrame:
    return baskets.product_recommendations(_sales(spark, tables_dir), as_of, n)


# Customers and markets ahead.

def customer_segments(
    spark: SparkSession, tables_dir: str, as_of: date | str = segments.SEGMENTS_AS_OF, k: int = 4
) -> DataFrame:
    return segments.customer_segments(_sales(spark, tables_dir), as_of, k)


def market_order_forecast(
    spark: SparkSession, tables_dir: str, as_of: date | str = outlook.FORECAST_AS_OF, months: int = 3
) -> DataFrame:
    return outlook.market_order_forecast(_sales(spark, tables_dir), as_of, months)


# Sketches and catalogue hygiene.

def approx_orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_orders_by_country(_sales(spark, tables_dir))


def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_customers_by_country(_sales(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_sales(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return approximate.approx_top_products(_sales(spark, tables_dir), n)


def product_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_description_variants(_sales(spark, tables_dir))


def stockcode_price_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.stockcode_price_variants(_sales(spark, tables_dir))


# Checks of the sales table.

def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_row_count(_sales(spark, tables_dir))


def list_country_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.list_country_partitions(_sales(spark, tables_dir))


def check_future_dates(spark: SparkSession, tables_dir: str, as_of: date | str | None = None) -> DataFrame:
    return quality.check_future_dates(_sales(spark, tables_dir), as_of)


def data_quality_report(spark: SparkSession, tables_dir: str, as_of: date | str | None = None) -> DataFrame:
    return quality.data_quality_report(_sales(spark, tables_dir), as_of)


# Landed lines: typed reading, cleaning steps and checks before cleaning.

def check_missing_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_missing_customers(_typed(spark, tables_dir))


def check_negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_negative_values(_typed(spark, tables_dir))


def check_unknown_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted on the landed text itself, where an empty country is still empty."""
    return quality.check_unknown_countries(landed_lines_table(spark, tables_dir), "Country")


def raw_quality_report(spark: SparkSession, tables_dir: str, as_of: date | str | None = None) -> DataFrame:
    return quality.raw_quality_report(_typed(spark, tables_dir), as_of)


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_row_counts(_typed(spark, tables_dir))


def file_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_load_counts(_typed(spark, tables_dir))


def file_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_quality_counts(_typed(spark, tables_dir))


def drop_anonymous_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_anonymous_lines(_typed(spark, tables_dir).drop("source_file"))


def keep_positive_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.keep_positive_sales(drop_anonymous_lines(spark, tables_dir))


def parse_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_invoice_date(keep_positive_sales(spark, tables_dir))


def add_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.add_line_total(parse_invoice_date(spark, tables_dir))


def cast_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_customer_id(add_line_total(spark, tables_dir))


def dropped_lines_by_reason(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines per outcome; the dropped lines are also written, by reason, to ``quarantine_path``.

    Without a path they go to a new folder under the session's checkpoint folder.
    """
    typed = _typed(spark, tables_dir)
    path = quarantine_path or new_scratch_dir(spark, "quarantine")
    cleaning.quarantine_lines(typed).write.mode("overwrite").partitionBy("reason").parquet(path)
    return cleaning.dropped_lines_by_reason(typed)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines a load drops, each with the first rule it fails."""
    return cleaning.quarantine_lines(_typed(spark, tables_dir))


def returns_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.returns_by_country(_typed(spark, tables_dir))


def match_returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.match_returns_to_purchases(_typed(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_lines(landed_lines_table(spark, tables_dir).select(*LANDED_HEADER))


# Upload notifications.

def upload_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_event_dedup(upload_events_table(spark, tables_dir))


def landing_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.landing_file_reconciliation(
        upload_events_table(spark, tables_dir), landed_lines_table(spark, tables_dir)
    )


def late_arrivals_by_file(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return uploads.late_arrivals_by_file(_typed(spark, tables_dir), upload_events_table(spark, tables_dir), days)


def monthly_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.monthly_revenue_revisions(_typed(spark, tables_dir), upload_events_table(spark, tables_dir))


# Ad hoc SQL.

# A statement with one bound parameter: a market's revenue, orders and customers.
DEFAULT_SALES_SQL = """
SELECT country,
       CAST(SUM(CAST(totalamount AS DECIMAL(18,4))) AS DOUBLE) AS total_rev,
       COUNT(DISTINCT invoiceno) AS total_orders,
       COUNT(DISTINCT customerid) AS total_customers
FROM sales
WHERE country = :country
GROUP BY country
"""


def query_sales(
    spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SALES_SQL, view: str = "sales", **params
) -> DataFrame:
    """Run ``sql`` against the sales lines exposed as temporary view ``view``."""
    _sales(spark, tables_dir).createOrReplaceTempView(view)
    if sql is DEFAULT_SALES_SQL and not params:
        params = {"country": DEFAULT_COUNTRY}
    return run_sales_sql(spark, sql, **params)

# DuckDB SQL: the default ad hoc statement with United Kingdom bound.
QUERY_SALES_SQL = """
SELECT country,
       CAST(SUM(CAST(totalamount AS DECIMAL(18,4))) AS DOUBLE) AS total_rev,
       COUNT(DISTINCT invoiceno) AS total_orders,
       COUNT(DISTINCT customerid) AS total_customers
FROM lake_invoice_lines
WHERE country = 'United Kingdom'
GROUP BY country
"""
