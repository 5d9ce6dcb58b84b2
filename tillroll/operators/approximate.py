"""Sketch-based market figures for dashboard refreshes over very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``. Both keep a small
fixed-size state per group that merges map-side, so their cost does not grow
with the number of distinct values and no group is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import revenue
from tillroll.functions.ranking import top_n

# Relative standard deviation of the distinct-count sketches: 1% keeps
# estimates well inside 5% of the exact count.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_orders_by_country(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return sales.groupBy("country").agg(
        F.approx_count_distinct("invoiceno", rsd).cast("bigint").alias("approx_orders")
    )


def approx_customers_by_country(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return sales.groupBy("country").agg(
        F.approx_count_distinct("customerid", rsd).cast("bigint").alias("approx_customers")
    )


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile order value per market, with exact order counts.

    An order's value in a market is the sum of its lines there.
    """
    per_order = sales.groupBy("country", "invoiceno").agg(revenue().alias("order_value"))
    stats = per_order.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return stats.select(
        "country",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling descriptions by units, for very large tables.

    Unit totals are summed map-side per task, so only one partial sum per
    description and task is shuffled; the totals are therefore exact (well
    within any estimation tolerance) at the cost of a sketch, because the
    number of descriptions is small next to the number of lines. The ranking
    uses a bounded top-k, never a full sort.
    """
    by_product = sales.groupBy("description").agg(F.sum("quantity").alias("total_sold"))
    return top_n(by_product, "total_sold", "description", n)
