"""Business reports over the sales table: markets, products, months and customers.

Every report is one grouped aggregation with partial (map-side) aggregation,
so a dominant market or customer is pre-summed in each task before the
shuffle. Distinct order counts are planned by Spark as an aggregation on
(group, invoice) first, which spreads even the largest group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    exact_money,
    line_average,
    line_count,
    month_start,
    orders,
    per_order,
    revenue,
)
from tillroll.functions.ranking import top_n, top_n_per_group


def top_countries_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` markets with the highest revenue; ties by country, null last."""
    by_country = sales.groupBy("country").agg(revenue().alias("total_revenue"))
    return top_n(by_country, "total_revenue", "country", n)


def top_products_by_quantity(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by units, a product being its exact description."""
    by_product = sales.groupBy("description").agg(F.sum("quantity").alias("total_sold"))
    return top_n(by_product, "total_sold", "description", n)


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month, ascending; empty months have no row.

    An invoice whose lines fall in two months counts in both.
    """
    return (
        sales.groupBy(month_start().alias("sales_month"))
        .agg(revenue().alias("monthly_revenue"), orders().alias("total_orders"))
        .orderBy("sales_month")
    )


def customer_lifetime_value(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend, with orders and average line value.

    ``avg_spend_per_order`` divides spend by the number of lines, not orders.
    """
    by_customer = sales.groupBy("customerid").agg(
        revenue().alias("lifetime_spend"),
        orders().alias("total_orders"),
        line_count().alias("_lines"),
    )
    ranked = by_customer.select(
        "customerid",
        "lifetime_spend",
        "total_orders",
        line_average(F.col("lifetime_spend"), F.col("_lines")).alias("avg_spend_per_order"),
    )
    return top_n(ranked, "lifetime_spend", "customerid", n)


def order_value_by_country(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Revenue per order for markets with more than ``min_orders`` orders.

    Sorted by average order value descending, then country; no limit.
    """
    by_country = sales.groupBy("country").agg(
        orders().alias("total_orders"), revenue().alias("total_revenue")
    )
    return (
        by_country.filter(F.col("total_orders") > min_orders)
        .withColumn("avg_order_value", per_order(F.col("total_revenue"), F.col("total_orders")))
        .orderBy(F.col("avg_order_value").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Spend, orders, lines and first and last purchase of every customer."""
    by_customer = sales.groupBy("customerid").agg(
        revenue().alias("lifetime_spend"),
        orders().alias("total_orders"),
        line_count().alias("total_lines"),
        F.min("invoicedate").alias("first_purchase"),
        F.max("invoicedate").alias("last_purchase"),
    )
    return by_customer.select(
        "customerid",
        "lifetime_spend",
        "total_orders",
        "total_lines",
        line_average(F.col("lifetime_spend"), F.col("total_lines")).alias("avg_spend_per_order"),
        "first_purchase",
        "last_purchase",
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per invoice: value, lines, units, customer, market and time.

    Customer and market are the least value on the invoice, the time its
    earliest line.
    """
    return sales.groupBy("invoiceno").agg(
        F.min("customerid").alias("customerid"),
        F.min("country").alias("country"),
        F.min("invoicedate").alias("invoiced_at"),
        line_count().alias("lines"),
        F.sum("quantity").alias("units"),
        revenue().alias("order_value"),
    )


def revenue_by_country_month(sales: DataFrame) -> DataFrame:
    """Revenue and orders per market and calendar month, the base of monthly charts."""
    return sales.groupBy("country", month_start().alias("month")).agg(
        revenue().alias("revenue"), orders().alias("orders")
    )


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per market.

    ``prev_revenue`` is the revenue of the calendar month just before, null
    when that month had no lines (the previous row may be further back). The
    window runs over one row per market and month, so it is small whatever
    the size of the table.
    """
    monthly = sales.groupBy("country", month_start().alias("month")).agg(
        revenue().alias("revenue")
    )
    by_market = Window.partitionBy("country").orderBy("month")
    previous_month = F.lag("month").over(by_market)
    previous_revenue = F.lag("revenue").over(by_market)
    expected = F.add_months(F.col("month").cast("date"), -1)
    with_prev = monthly.select(
        "country",
        "month",
        "revenue",
        F.when(previous_month.cast("date") == expected, previous_revenue).alias("prev_revenue"),
    )
    return with_prev.withColumn(
        "growth",
        F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")),
    )


def revenue_share_all_markets(sales: DataFrame) -> DataFrame:
    """Every market's revenue and its share of all revenue (shares sum to 1).

    The grand total is a window over the per-market rows, one row per market.
    """
    by_country = sales.groupBy("country").agg(F.sum(exact_money()).alias("_exact"))
    total = F.sum("_exact").over(Window.partitionBy())
    return by_country.select(
        "country",
        F.col("_exact").cast("double").alias("revenue"),
        (F.col("_exact").cast("double") / total.cast("double")).alias("share"),
    )


def top_customers_per_country(sales: DataFrame, n: int = 10) -> DataFrame:
    """Each market's ``n`` highest-spending customers, ranked 1..n."""
    by_customer = sales.groupBy("country", "customerid").agg(
        revenue().alias("lifetime_spend"),
        orders().alias("total_orders"),
        line_count().alias("_lines"),
    )
    ranked = top_n_per_group(by_customer, "country", "lifetime_spend", "customerid", n)
    return ranked.select(
        "country",
        "rank",
        "customerid",
        "lifetime_spend",
        "total_orders",
        line_average(F.col("lifetime_spend"), F.col("_lines")).alias("avg_spend_per_order"),
    )


def repeat_customers_by_country(sales: DataFrame) -> DataFrame:
    """Customers per market, those with two or more orders there, and their share.

    Lines without a customer count for nobody.
    """
    per_customer = sales.filter("customerid IS NOT NULL").groupBy("country", "customerid").agg(orders().alias("_orders"))
    counts = per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
    )
    return counts.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers active in each month after the month of their first purchase.

    A customer's cohort is the calendar month of their first line; for every
    later month in which they bought, they count at ``months_since`` months
    after it (0 is the first month itself). The cohort month is a window
    minimum over each customer's distinct active months, at most one row per
    calendar month, so no customer is ever large. Lines without a customer are left out.
    """
    active = sales.filter("customerid IS NOT NULL").select("customerid", month_start().alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customerid"))
    with_cohort = active.withColumn("cohort_month", cohort)
    offsets = with_cohort.withColumn(
        "months_since",
        F.months_between(F.col("month").cast("date"), F.col("cohort_month").cast("date")).cast("int"),
    )
    retained = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return retained.select(
        "cohort_month", "months_since", "customers", (F.col("customers") / size).alias("retention")
    )


def weekday_revenue_by_country(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per market and ISO day of week (1 Monday .. 7 Sunday).

    The weekly shape behind staffing and promotion timing. An invoice counts
    once on each weekday its lines are dated, so when every invoice has one
    date the orders add up across the week.
    """
    # dayofweek counts 1 = Sunday .. 7 = Saturday; shift it to Monday = 1.
    iso_weekday = ((F.dayofweek("invoicedate") + 5) % 7 + 1).cast("bigint")
    return sales.groupBy("country", iso_weekday.alias("weekday")).agg(
        revenue().alias("revenue"), orders().alias("orders")
    )


def new_customer_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Per calendar month, customers buying for the first time versus returning, and their revenue.

    A customer is new in the month of their first line and returning in every
    later month they buy. Lines are first summed per customer and month (map-side,
    so even a customer with a third of all lines is pre-summed in each task), and
    the first month is a window minimum over those few rows per customer. Lines
    without a customer id belong to nobody and are left out.
    """
    per_month = (
        sales.filter(F.col("customerid").isNotNull())
        .groupBy("customerid", month_start().alias("month"))
        .agg(F.sum(exact_money()).alias("_exact"))
    )
    first_month = F.min("month").over(Window.partitionBy("customerid"))
    flagged = per_month.withColumn("_new", F.col("month") == first_month)
    return flagged.groupBy("month").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_exact"))).cast("double"), F.lit(0.0)).alias(
            "new_customer_revenue"
        ),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_exact"))).cast("double"), F.lit(0.0)).alias(
            "returning_customer_revenue"
        ),
    )


def basket_size_by_country(sales: DataFrame) -> DataFrame:
    """Average basket per market: lines, distinct products and units per order.

    An order in a market is its lines there. Orders are summed first per
    (market, invoice), so a dominant market is spread over many tasks by
    invoice, and the per-market means run over one row per order. Lines
    without an invoice number belong to no order and are left out.
    """
    per_order = (
        sales.filter(F.col("invoiceno").isNotNull())
        .groupBy("country", "invoiceno")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.countDistinct("stockcode").alias("_products"),
            F.sum("quantity").alias("_units"),
        )
    )
    return per_order.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_lines").alias("avg_lines_per_order"),
        F.avg("_products").alias("avg_products_per_order"),
        F.avg("_units").alias("avg_units_per_order"),
    )


_REV = "CAST(sum(CAST(totalamount AS DECIMAL(18,4))) AS DOUBLE)"

# DuckDB SQL: the ten highest-revenue markets.
TOP_COUNTRIES_BY_REVENUE_SQL = f"""
SELECT country, {_REV} AS total_revenue
FROM lake_invoice_lines GROUP BY country
ORDER BY total_revenue DESC, country ASC NULLS LAST LIMIT 10
"""

# DuckDB SQL: the ten best-selling descriptions by units.
TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT description, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM lake_invoice_lines GROUP BY description
ORDER BY total_sold DESC, description ASC NULLS LAST LIMIT 10
"""

# DuckDB SQL: revenue and orders per calendar month.
MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS sales_month,
       {_REV} AS monthly_revenue, count(DISTINCT invoiceno) AS total_orders
FROM lake_invoice_lines GROUP BY 1 ORDER BY 1
"""

# DuckDB SQL: the ten customers with the highest spend.
CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customerid, {_REV} AS lifetime_spend, count(DISTINCT invoiceno) AS total_orders,
       {_REV} / count(*) AS avg_spend_per_order
FROM lake_invoice_lines GROUP BY customerid
ORDER BY lifetime_spend DESC, customerid ASC LIMIT 10
"""

# DuckDB SQL: average order value of markets with more than ten orders.
ORDER_VALUE_BY_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT invoiceno) AS total_orders, {_REV} AS total_revenue,
       {_REV} / count(DISTINCT invoiceno) AS avg_order_value
FROM lake_invoice_lines GROUP BY country
HAVING count(DISTINCT invoiceno) > 10
ORDER BY avg_order_value DESC, country ASC NULLS LAST
"""

# DuckDB SQL: lifetime figures of every customer.
CUSTOMER_SUMMARY_SQL = f"""
SELECT customerid, {_REV} AS lifetime_spend, count(DISTINCT invoiceno) AS total_orders,
       count(*) AS total_lines, {_REV} / count(*) AS avg_spend_per_order,
       min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase
FROM lake_invoice_lines GROUP BY customerid
"""

# DuckDB SQL: one row per invoice.
ORDER_TOTALS_SQL = f"""
SELECT invoiceno, min(customerid) AS customerid, min(country) AS country,
       min(invoicedate) AS invoiced_at, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, {_REV} AS order_value
FROM lake_invoice_lines GROUP BY invoiceno
"""

# DuckDB SQL: revenue and orders per market and month.
REVENUE_BY_COUNTRY_MONTH_SQL = f"""
SELECT country, CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month,
       {_REV} AS revenue, count(DISTINCT invoiceno) AS orders
FROM lake_invoice_lines GROUP BY 1, 2
"""

# DuckDB SQL: month-over-month growth per market.
MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (
  SELECT country, CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month, {_REV} AS revenue
  FROM lake_invoice_lines GROUP BY 1, 2)
SELECT cur.country, cur.month, cur.revenue, prev.revenue AS prev_revenue,
       (cur.revenue - prev.revenue) / prev.revenue AS growth
FROM m AS cur
LEFT JOIN m AS prev
  ON cur.country IS NOT DISTINCT FROM prev.country
 AND prev.month = cur.month - INTERVAL 1 MONTH
"""

# DuckDB SQL: every market's share of all revenue.
REVENUE_SHARE_ALL_MARKETS_SQL = """
WITH c AS (
  SELECT country, sum(CAST(totalamount AS DECIMAL(18,4))) AS r FROM lake_invoice_lines GROUP BY country)
SELECT country, CAST(r AS DOUBLE) AS revenue,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER () AS DOUBLE) AS share
FROM c
"""

# DuckDB SQL: the ten highest-spending customers of each market.
TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH c AS (
  SELECT country, customerid, {_REV} AS lifetime_spend,
         count(DISTINCT invoiceno) AS total_orders, {_REV} / count(*) AS avg_spend_per_order
  FROM lake_invoice_lines GROUP BY country, customerid),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
                 ORDER BY lifetime_spend DESC, customerid ASC) AS INTEGER) AS rank
  FROM c)
SELECT country, rank, customerid, lifetime_spend, total_orders, avg_spend_per_order
FROM r WHERE rank <= 10
"""

# DuckDB SQL: repeat buyers per market.
REPEAT_CUSTOMERS_BY_COUNTRY_SQL = """
WITH c AS (SELECT country, customerid, count(DISTINCT invoiceno) AS n FROM lake_invoice_lines
           WHERE customerid IS NOT NULL GROUP BY 1, 2)
SELECT country, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM c GROUP BY country
"""

# DuckDB SQL: monthly cohort retention.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customerid, CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month
           FROM lake_invoice_lines WHERE customerid IS NOT NULL),
c AS (SELECT customerid, month, min(month) OVER (PARTITION BY customerid) AS cohort_month FROM a),
r AS (SELECT cohort_month,
             CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(*) AS customers
      FROM c GROUP BY 1, 2)
SELECT cohort_month, months_since, customers,
       customers / max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM r
"""

# DuckDB SQL: revenue and orders per market and ISO weekday.
WEEKDAY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(isodow(invoicedate) AS BIGINT) AS weekday, {_REV} AS revenue,
       count(DISTINCT invoiceno) AS orders
FROM lake_invoice_lines GROUP BY 1, 2
"""

# DuckDB SQL: first-time and returning customers and their revenue per month.
NEW_CUSTOMER_REVENUE_BY_MONTH_SQL = """
WITH a AS (SELECT customerid, CAST(date_trunc('month', invoicedate) AS TIMESTAMP) AS month,
                  sum(CAST(totalamount AS DECIMAL(18,4))) AS r
           FROM lake_invoice_lines WHERE customerid IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, month = min(month) OVER (PARTITION BY customerid) AS is_new FROM a)
SELECT month,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       coalesce(CAST(sum(r) FILTER (WHERE is_new) AS DOUBLE), 0.0) AS new_customer_revenue,
       coalesce(CAST(sum(r) FILTER (WHERE NOT is_new) AS DOUBLE), 0.0) AS returning_customer_revenue
FROM c GROUP BY month
"""

# DuckDB SQL: average lines, distinct products and units per order in each market.
BASKET_SIZE_BY_COUNTRY_SQL = """
WITH o AS (SELECT country, invoiceno, count(*) AS l, count(DISTINCT stockcode) AS p, sum(quantity) AS u
           FROM lake_invoice_lines WHERE invoiceno IS NOT NULL GROUP BY 1, 2)
SELECT country, count(*) AS orders, avg(l) AS avg_lines_per_order,
       avg(p) AS avg_products_per_order, CAST(avg(u) AS DOUBLE) AS avg_units_per_order
FROM o GROUP BY country
"""
