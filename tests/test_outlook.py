"""Forecasts against what markets really ordered, and segments against their definition."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.outlook import market_order_forecast
from tillroll.operators.segments import customer_segments
from tillroll.sources.tables import sales_lines_table

LINES = "invoiceno string, customerid long, invoicedate timestamp_ntz, totalamount double, country string"


def test_forecast_is_near_real_orders(spark, data_root):
    sales = sales_lines_table(spark, f"{data_root}/sf0.1")
    found = {(r.country, r.month): r.expected_orders for r in market_order_forecast(sales).collect()}
    month = F.date_trunc("month", "invoicedate").cast("timestamp_ntz").alias("month")
    real = sales.filter("invoicedate >= '2025-09-01' AND invoicedate < '2025-12-01'").groupBy("country", month).agg(F.countDistinct("invoiceno").alias("n"))
    real = {(r.country, r.month): r.n for r in real.collect()}
    known = {country for country, _ in found}
    assert len(found) == 3 * len(known) and all(v >= 0 and math.isfinite(v) for v in found.values())
    assert sum(abs(v - real.get(key, 0)) for key, v in found.items()) <= 0.2 * sum(n for (c, _), n in real.items() if c in known)


def monthly_orders(spark, counts, country="France"):
    """Made-up lines: so many orders in each (year, month), each worth 10."""
    rows = [(f"{country}{y}-{m}-{i}", 1, datetime(y, m, 3), 10.0, country) for (y, m), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, LINES)


def test_forecast_by_hand(spark):
    year = {(2024, m): 10 for m in range(9, 13)} | {(2025, m): 12 for m in range(1, 9)}
    season = monthly_orders(spark, {**{(2024, m): 8 for m in range(1, 9)}, **year, (2024, 10): 30})
    late = monthly_orders(spark, {(2025, 9): 500, (2051, 1): 3}, None)
    gone = monthly_orders(spark, {(2024, 2): 8}, "")
    found = {(r.country, r.month.month): (r.expected_orders, r.expected_revenue) for r in market_order_forecast(season.unionByName(late).unionByName(gone), months=2).collect()}
    # 96 orders in the eight months of 2025 follow 72 a year before.
    assert found.keys() == {("France", 9), ("France", 10), ("", 9), ("", 10)} and found["", 9] == (0, 0)
    assert found["France", 9] == pytest.approx((10 * 96 / 72, 100 * 96 / 72)) and found["France", 10][0] == pytest.approx(30 * 96 / 72)
    short = monthly_orders(spark, {(2025, 7): 4, (2025, 8): 6})
    assert [r.expected_orders for r in market_order_forecast(short, months=14).collect()] == pytest.approx([5.0] * 10 + [4.0, 6.0] + [5.0] * 2)
    assert market_order_forecast(late).count() == 0


def test_segments_keep_their_promises(spark, small_tables):
    sales = sales_lines_table(spark, small_tables)
    found = customer_segments(sales).toPandas()
    past = sales.filter("invoicedate < '2025-12-01'")
    assert len(found) == past.select("customerid").distinct().count() and set(found.segment) == {1, 2, 3, 4}
    logs = np.log1p(found[["recency_days", "orders", "spend"]].to_numpy(float))
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    means = np.stack([points[found.segment == s].mean(axis=0) for s in range(1, 5)])
    distance = ((points[:, None] - means) ** 2).sum(axis=2)
    own = distance[np.arange(len(points)), found.segment - 1]
    assert (distance.min(axis=1) < own - 1e-12).mean() <= 0.01 and own.sum() <= 0.5 * (points**2).sum()
    spend = found.groupby("segment").spend.mean()
    assert list(spend) == sorted(spend, reverse=True)


def test_segments_of_few_customers(spark):
    # Made-up purchases; customers 3 and 4 are equal.
    rows = [("a", 1, datetime(2025, 11, 30, 23), 5.0, None), ("b", 2, datetime(2025, 11, 1), 50.0, None), ("c", 2, datetime(2025, 1, 1), 9.0, None)]
    rows += [("d", c, datetime(2024, 11, 1), 1.0, None) for c in (3, 4)] + [("e", 5, datetime(2025, 12, 1), 1.0, None)]
    sales = spark.createDataFrame(rows, LINES)
    found = {r.customerid: tuple(r)[1:] for r in customer_segments(sales).collect()}
    assert found == {1: (1, 1, 5.0, 2), 2: (30, 2, 59.0, 1), 3: (395, 1, 1.0, 3), 4: (395, 1, 1.0, 3)}
    assert [r.segment for r in customer_segments(sales.filter("invoiceno = 'd'")).collect()] == [1, 1]
    assert customer_segments(sales.limit(0)).count() == 0
