"""Sketch results stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approximate, reports
from tillroll.sources.tables import sales_lines_table


@pytest.fixture()
def sales(spark, table_dirs):
    return sales_lines_table(spark, table_dirs)


def _exact(sales, column):
    return {r[0]: r[1] for r in sales.groupBy("country").agg(F.countDistinct(column)).collect()}


def test_distinct_counts_within_five_percent(sales):
    for build, column, name in (
        (approximate.approx_orders_by_country, "invoiceno", "approx_orders"),
        (approximate.approx_customers_by_country, "customerid", "approx_customers"),
    ):
        exact = _exact(sales, column)
        approx = {r.country: r[name] for r in build(sales).collect()}
        assert set(approx) == set(exact)
        for country, value in exact.items():
            assert abs(approx[country] - value) <= 0.05 * value


def test_quantiles_within_one_percent_of_rank(sales):
    values = {}
    per_order = sales.groupBy("country", "invoiceno").agg(F.sum(F.col("totalamount").cast("decimal(18,4)")).cast("double").alias("v"))
    for r in per_order.collect():
        values.setdefault(r.country, []).append(r.v)
    for row in approximate.approx_order_value_quantiles(sales).collect():
        ordered = sorted(values[row.country])
        assert row.orders == len(ordered)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(ordered))
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(ordered))


def test_top_products_within_tolerance(sales):
    exact = {r.description: r.total_sold for r in reports.top_products_by_quantity(sales, 10**6).collect()}
    total = sales.agg(F.sum("quantity")).first()[0]
    got = approximate.approx_top_products(sales).collect()
    assert len(got) == min(10, len(exact))
    best = sorted(exact.values(), reverse=True)[:10]
    for r in got:
        assert abs(r.total_sold - exact[r.description]) <= 0.001 * total
        assert exact[r.description] >= best[-1] - 0.001 * total
