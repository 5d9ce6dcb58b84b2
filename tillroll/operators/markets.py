"""Dashboard datasets: one market's KPI cards and charts, and the same for all markets.

The single-market functions filter on country first; on a country-partitioned
table that filter prunes every other market's folder before any file is
opened. The all-market variants compute every market in one aggregation
instead of one query per market.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    customers,
    exact_money,
    hour_of_day,
    line_average,
    line_count,
    month_start,
    orders,
    per_order,
    revenue,
)
from tillroll.functions.ranking import top_n, top_n_per_group
from tillroll.schema import DEFAULT_COUNTRY

# Reference day of the active-customers report: the end of the sales history.
ACTIVE_AS_OF = "2025-12-01"


def _one_market(sales: DataFrame, country: str) -> DataFrame:
    return sales.filter(F.col("country") == F.lit(country))


def country_kpis(sales: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One market's summary row, present even when the market has no lines.

    ``avg_order`` is revenue per line (the name is historical).
    """
    stats = _one_market(sales, country).agg(
        revenue().alias("total_rev"),
        orders().alias("total_orders"),
        customers().alias("total_customers"),
        line_count().alias("_lines"),
    )
    return stats.select(
        "total_rev",
        "total_orders",
        "total_customers",
        line_average(F.col("total_rev"), F.col("_lines")).alias("avg_order"),
    )


def country_order_value(sales: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The four KPI cards of one market: revenue, orders, revenue per order, customers."""
    stats = _one_market(sales, country).agg(
        revenue().alias("total_rev"),
        orders().alias("total_orders"),
        customers().alias("total_customers"),
    )
    return stats.select(
        "total_rev",
        "total_orders",
        per_order(F.col("total_rev"), F.col("total_orders")).alias("aov"),
        "total_customers",
    )


def country_top_products(sales: DataFrame, country: str = DEFAULT_COUNTRY, n: int = 10) -> DataFrame:
    """One market's ``n`` best sellers by units."""
    by_product = _one_market(sales, country).groupBy("description").agg(
        F.sum("quantity").alias("quantity")
    )
    return top_n(by_product, "quantity", "description", n)


def country_hourly_orders(sales: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct orders per hour of day for one market, all dates together, ascending."""
    return (
        _one_market(sales, country)
        .groupBy(hour_of_day().alias("hour"))
        .agg(orders().alias("orders"))
        .orderBy("hour")
    )


def market_revenue_share(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top markets and each one's share of those ``n`` markets' revenue."""
    by_country = sales.groupBy("country").agg(F.sum(exact_money()).alias("_exact"))
    top = top_n(by_country.withColumn("revenue", F.col("_exact").cast("double")), "revenue", "country", n)
    total = F.sum("_exact").over(Window.partitionBy())
    return top.select(
        "country",
        "revenue",
        (F.col("revenue") / total.cast("double")).alias("share"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())


def country_monthly_revenue(sales: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One market's revenue per calendar month, ascending."""
    return (
        _one_market(sales, country)
        .groupBy(month_start().alias("month"))
        .agg(revenue().alias("revenue"))
        .orderBy("month")
    )


def kpis_by_country(sales: DataFrame) -> DataFrame:
    """The KPI cards of every market in one aggregation."""
    stats = sales.groupBy("country").agg(
        revenue().alias("total_rev"),
        orders().alias("total_orders"),
        customers().alias("total_customers"),
    )
    return stats.select(
        "country",
        "total_rev",
        "total_orders",
        per_order(F.col("total_rev"), F.col("total_orders")).alias("aov"),
        "total_customers",
    )


def top_products_per_country(sales: DataFrame, n: int = 10) -> DataFrame:
    """Each market's ``n`` best sellers by units, ranked 1..n."""
    by_product = sales.groupBy("country", "description").agg(F.sum("quantity").alias("quantity"))
    ranked = top_n_per_group(by_product, "country", "quantity", "description", n)
    return ranked.select("country", "rank", "description", "quantity")


def hourly_orders_by_country(sales: DataFrame) -> DataFrame:
    """Distinct orders per market and hour of day."""
    return sales.groupBy("country", hour_of_day().alias("hour")).agg(orders().alias("orders"))


def peak_shopping_hour(sales: DataFrame) -> DataFrame:
    """Each market's busiest hour by distinct orders, ties to the earliest hour.

    The peak is a max over (orders, -hour) pairs, an ordinary aggregate with
    map-side combining, so no market's hours are ever gathered in one place.
    """
    hourly = hourly_orders_by_country(sales)
    peak = hourly.groupBy("country").agg(
        F.max(F.struct(F.col("orders"), (-F.col("hour")).alias("neg_hour"))).alias("peak")
    )
    return peak.select(
        "country",
        (-F.col("peak.neg_hour")).alias("hour"),
        F.col("peak.orders").alias("orders"),
    )


def _timestamp_literal(value: datetime | date | str) -> Column:
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def active_customers(
    sales: DataFrame, as_of: datetime | date | str | None = None, days: int = 90
) -> DataFrame:
    """Distinct customers per market with a line in ``[as_of - days, as_of)``.

    ``as_of`` is a zone-less time; by default the current local time. A
    customer active in two markets counts in both.
    """
    if as_of is None:
        end = F.localtimestamp()
        start = end - F.make_dt_interval(F.lit(days))
    else:
        if isinstance(as_of, str):
            as_of = datetime.fromisoformat(as_of)
        elif not isinstance(as_of, datetime):
            as_of = datetime(as_of.year, as_of.month, as_of.day)
        end = _timestamp_literal(as_of)
        start = _timestamp_literal(as_of - timedelta(days=days))
    recent = sales.filter((F.col("invoicedate") >= start) & (F.col("invoicedate") < end))
    return recent.groupBy("country").agg(customers().alias("active_customers"))


def dashboard_all_markets(sales: DataFrame, markets: DataFrame) -> DataFrame:
    """KPI cards of every market the dashboard offers, in display order.

    Lines are first reduced to the offered markets by a semi-join against
    the (size-checked, broadcast) markets table, so other markets are never
    aggregated. A market with no lines still has a row: null revenue and
    zero counts.
    """
    offered = markets.select("country", "display_order")
    lines = sales.join(offered.select("country"), "country", "left_semi")
    kpis = kpis_by_country(lines)
    joined = offered.join(kpis, "country", "left")
    return joined.select(
        "display_order",
        "country",
        "total_rev",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "aov",
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
    ).orderBy("display_order")


_REV = "CAST(sum(CAST(totalamount AS DECIMAL(18,4))) AS DOUBLE)"

# DuckDB SQL: United Kingdom's summary row.
COUNTRY_KPIS_SQL = f"""
SELECT {_REV} AS total_rev, count(DISTINCT invoiceno) AS total_orders,
       count(DISTINCT customerid) AS total_customers, {_REV} / count(*) AS avg_order
FROM lake_invoice_lines WHERE country = 'United Kingdom'
"""

# DuckDB SQL: United Kingdom's four KPI cards.
COUNTRY_ORDER_VALUE_SQL = f"""
SELECT {_REV} AS total_rev, count(DISTINCT invoiceno) AS total_orders,
       {_REV} / nullif(count(DISTINCT invoiceno), 0) AS aov,
       count(DISTINCT customerid) AS total_customers
FROM lake_invoice_lines WHERE country = 'United Kingdom'
"""

# DuckDB SQL: United Kingdom's ten best sellers.
COUNTRY_TOP_PRODUCTS_SQL = """
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM lake_invoice_lines WHERE country = 'United Kingdom'
GROUP BY description ORDER BY quantity DESC, description ASC NULLS LAST LIMIT 10
"""

# DuckDB SQL: United Kingdom's orders per hour of day.
COUNTRY_HOURLY_ORDERS_SQL = """
SELECT CAST(hour(invoicedate) AS BIGINT) AS hour, count(DISTINCT invoiceno) AS orders
FROM lake_invoice_lines WHERE country = 'United Kingdom' GROUP BY 1 ORDER BY 1
"""

# DuckDB SQL: the ten top markets and their share of those ten.
MARKET_REVENUE_SHARE_SQL = """
WITH c AS (
  SELECT country, sum(CAST(totalamount AS DECIMAL(18,4))) AS r
  FROM lake_invoice_lines GROUP BY country),
t AS (SELECT * FROM c ORDER BY CAST(r AS DOUBLE) DESC, country ASC NULLS LAST LIMIT 10)
SELECT country, CAST(r AS DOUBLE) AS revenue,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) AS share
FROM t ORDER BY revenue DESC, country ASC NULLS LAST
"""

# DuckDB SQL: United Kingdom's revenue per month.
COUNTRY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month, {_REV} AS revenue
FROM lake_invoice_lines WHERE country = 'United Kingdom' GROUP BY 1 ORDER BY 1
"""

# DuckDB SQL: KPI cards of every market.
KPIS_BY_COUNTRY_SQL = f"""
SELECT country, {_REV} AS total_rev, count(DISTINCT invoiceno) AS total_orders,
       {_REV} / count(DISTINCT invoiceno) AS aov, count(DISTINCT customerid) AS total_customers
FROM lake_invoice_lines GROUP BY country
"""

# DuckDB SQL: the ten best sellers of each market.
TOP_PRODUCTS_PER_COUNTRY_SQL = """
WITH p AS (
  SELECT country, description, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM lake_invoice_lines GROUP BY country, description),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
                 ORDER BY quantity DESC, description ASC NULLS LAST) AS INTEGER) AS rank
  FROM p)
SELECT country, rank, description, quantity FROM r WHERE rank <= 10
"""

# DuckDB SQL: orders per market and hour of day.
HOURLY_ORDERS_BY_COUNTRY_SQL = """
SELECT country, CAST(hour(invoicedate) AS BIGINT) AS hour, count(DISTINCT invoiceno) AS orders
FROM lake_invoice_lines GROUP BY 1, 2
"""

# DuckDB SQL: each market's busiest hour.
PEAK_SHOPPING_HOUR_SQL = """
WITH h AS (
  SELECT country, CAST(hour(invoicedate) AS BIGINT) AS hour, count(DISTINCT invoiceno) AS orders
  FROM lake_invoice_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY orders DESC, hour ASC) AS rn FROM h)
SELECT country, hour, orders FROM r WHERE rn = 1
"""

# DuckDB SQL: customers per market active in the 90 days before now.
ACTIVE_CUSTOMERS_SQL = f"""
SELECT country, count(DISTINCT customerid) AS active_customers
FROM lake_invoice_lines
WHERE invoicedate >= TIMESTAMP '{ACTIVE_AS_OF} 00:00:00' - INTERVAL 90 DAY
  AND invoicedate < TIMESTAMP '{ACTIVE_AS_OF} 00:00:00'
GROUP BY country
"""

# DuckDB SQL: KPI cards of the dashboard's markets in display order.
DASHBOARD_ALL_MARKETS_SQL = f"""
WITH k AS (
  SELECT country, {_REV} AS total_rev, count(DISTINCT invoiceno) AS total_orders,
         count(DISTINCT customerid) AS total_customers
  FROM lake_invoice_lines GROUP BY country)
SELECT m.display_order, m.country, k.total_rev,
       CAST(coalesce(k.total_orders, 0) AS BIGINT) AS total_orders,
       k.total_rev / nullif(k.total_orders, 0) AS aov,
       CAST(coalesce(k.total_customers, 0) AS BIGINT) AS total_customers
FROM dashboard_markets AS m LEFT JOIN k ON k.country = m.country
ORDER BY m.display_order
"""
