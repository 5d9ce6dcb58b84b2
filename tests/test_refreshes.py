"""The one-job refreshes hold exactly the rows of the reports they bundle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import markets, reports
from tillroll.plans.business import business_report_refresh
from tillroll.plans.dashboard import country_dashboard_refresh
from tillroll.sources.lake import country_preview, read_sales_table, write_sales_table
from tillroll.sources.tables import sales_lines_table


@pytest.fixture()
def sales(spark, table_dirs):
    return sales_lines_table(spark, table_dirs)


def _widget(payload, name):
    rows = payload.filter(F.col("widget") == name).orderBy("position", "metric").collect()
    return [(r.position, r.label, r.metric, r.value) for r in rows]


def test_dashboard_refresh_bundles_the_five_datasets(sales):
    country = "United Kingdom"
    payload = country_dashboard_refresh(sales, country)
    assert payload.columns == ["widget", "position", "label", "metric", "value"]
    assert set(r.widget for r in payload.select("widget").distinct().collect()) == {
        "kpis", "top_products", "hourly_orders", "revenue_share", "monthly_revenue"
    }
    cards = markets.country_order_value(sales, country).first()
    assert [(m, v) for _, _, m, v in _widget(payload, "kpis")] == [
        ("total_rev", cards.total_rev), ("total_orders", float(cards.total_orders)),
        ("aov", cards.aov), ("total_customers", float(cards.total_customers)),
    ]
    products = markets.country_top_products(sales, country).collect()
    assert [(p, label, v) for p, label, _, v in _widget(payload, "top_products")] == [
        (i, r.description, float(r.quantity)) for i, r in enumerate(products, 1)
    ]
    hours = markets.country_hourly_orders(sales, country).collect()
    assert [(p, v) for p, _, _, v in _widget(payload, "hourly_orders")] == [(r.hour, float(r.orders)) for r in hours]
    months = markets.country_monthly_revenue(sales, country).collect()
    assert [v for _, _, _, v in _widget(payload, "monthly_revenue")] == [r.revenue for r in months]
    shares = markets.market_revenue_share(sales).collect()
    got = {(label, m): v for _, label, m, v in _widget(payload, "revenue_share")}
    for r in shares:
        assert got[(r.country, "revenue")] == r.revenue and got[(r.country, "share")] == pytest.approx(r.share)


def test_business_refresh_bundles_the_six_reports(sales):
    payload = business_report_refresh(sales)
    counts = Counter(r.report for r in payload.collect())
    expected_rows = {
        "top_countries_by_revenue": reports.top_countries_by_revenue(sales).count(),
        "top_products_by_quantity": reports.top_products_by_quantity(sales).count(),
        "country_preview": 4 * min(10, sales.filter(F.col("country") == "France").count()),
        "monthly_revenue": 2 * reports.monthly_revenue(sales).count(),
        "customer_lifetime_value": 3 * reports.customer_lifetime_value(sales).count(),
        "order_value_by_country": 3 * reports.order_value_by_country(sales).count(),
    }
    assert dict(counts) == expected_rows
    top = payload.filter(F.col("report") == "top_countries_by_revenue").orderBy("position").collect()
    assert [r.value for r in top] == [r.total_revenue for r in reports.top_countries_by_revenue(sales).collect()]


def test_preview_returns_lines_of_that_market_only(spark, sales, workdir):
    write_sales_table(sales, str(workdir / "sales"))
    table = read_sales_table(spark, str(workdir / "sales"))
    france = Counter(map(repr, table.filter(F.col("country") == "France").collect()))
    preview = country_preview(table, "France", 10).collect()
    assert len(preview) == min(10, sum(france.values()))
    assert not Counter(map(repr, preview)) - france
    assert country_preview(table, "Atlantis", 10).count() == 0
