"""What markets are likely to order in the coming months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import month_start, orders, revenue

FORECAST_AS_OF = date(2025, 9, 1)
YEAR = 12
# Growth from one year to the next beyond these is taken for a start or an end of trading.
GROWTH = (0.5, 2.0)


def market_order_forecast(sales: DataFrame, as_of: date | str = FORECAST_AS_OF, months: int = 3) -> DataFrame:
    """Expected orders and revenue of every market for each of the ``months`` from ``as_of``, the first day of a month.

    The season is that of all markets together, since most are too small to show one: a
    month is expected to bring the orders of the same month in the last twelve, times the
    growth between months that lie in both of the last two years. Each market gets its
    share of the last twelve months' orders, and revenue at its average order value in
    that time. Where history is shorter than a year, missing months count as average ones.

    Only lines before ``as_of`` are used. A market without orders in the last twelve
    months is expected to stay at zero. Lines are reduced to one row per market and month
    at once; everything after works on these.
    """
    start = F.lit(str(as_of)).cast("date")
    past = sales.filter(F.col("invoicedate") < start.cast("timestamp_ntz"))
    # 1 is the month before as_of, 12 the month a year before the first one to forecast.
    monthly = past.groupBy("country", month_start().alias("month")).agg(orders().alias("orders"), revenue().alias("revenue")).withColumn(
        "back", F.months_between(start, F.col("month").cast("date")).cast("int")
    )
    last_year = F.col("back") <= YEAR
    markets = monthly.groupBy("country").agg(
        F.coalesce(F.sum(F.when(last_year, F.col("orders"))), F.lit(0)).alias("orders"),
        F.coalesce(F.sum(F.when(last_year, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
    )
    season = monthly.groupBy("back").agg(F.sum("orders").alias("orders")).agg(
        F.map_from_entries(F.collect_list(F.struct("back", "orders"))).alias("season"), F.max("back").alias("length")
    )
    by_month = F.transform(F.sequence(F.lit(1), F.lit(2 * YEAR)), lambda back: F.coalesce(F.col("season")[back], F.lit(0)))
    known = season.withColumn("orders_back", by_month).withColumns({
        "recent": F.aggregate(F.slice("orders_back", 1, YEAR), F.lit(0).cast("bigint"), lambda total, n: total + n),
        "both_years": F.greatest(F.least(F.col("length") - YEAR, F.lit(YEAR)), F.lit(0)),
    })

    def total(begin) -> F.Column:
        return F.aggregate(F.slice("orders_back", begin, F.col("both_years")), F.lit(0).cast("bigint"), lambda s, n: s + n)

    growth = F.coalesce(F.try_divide(total(F.lit(1)), total(F.lit(YEAR + 1))), F.lit(1.0))
    outlook = known.select(
        "orders_back", "recent", F.greatest(F.least(growth, F.lit(GROWTH[1])), F.lit(GROWTH[0])).alias("growth"),
        F.least("length", F.lit(YEAR)).alias("length"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"),
    )
    same_month = YEAR - F.col("ahead") % YEAR
    average = F.col("recent") / F.col("length")
    all_orders = F.when(same_month <= F.col("length"), F.col("orders_back")[same_month - 1]).otherwise(average)
    years = F.floor(F.col("ahead") / YEAR) + 1
    expected = outlook.select("ahead", F.try_divide(all_orders * F.pow("growth", years), F.col("recent")).alias("part"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    return markets.select("*", ahead).join(F.broadcast(expected), "ahead").select(
        "country",
        F.add_months(start, F.col("ahead")).cast("timestamp_ntz").alias("month"),
        F.coalesce(F.col("orders") * F.col("part"), F.lit(0.0)).alias("expected_orders"),
        F.coalesce(F.greatest(F.col("revenue"), F.lit(0.0)) * F.col("part"), F.lit(0.0)).alias("expected_revenue"),
    )
