"""Reports agree with each other and do not depend on how the data is partitioned."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.measures import money_sum
from tillroll.operators import markets, quality, reports
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.refresh import reconcile_table
from tillroll.sources.landed import typed_landed_table
from tillroll.sources.tables import landed_lines_table, sales_lines_table


@pytest.fixture()
def sales(spark, table_dirs):
    return sales_lines_table(spark, table_dirs)


def test_revenue_adds_up_by_country_and_month(sales):
    total = sales.agg(money_sum().alias("t")).first().t
    by_country = reports.revenue_by_country_month(sales).agg(F.sum("revenue")).first()[0]
    assert by_country == pytest.approx(total, rel=1e-12)
    check = reconcile_table(sales, sales.count()).first()
    assert check.consistent and check.total_revenue == pytest.approx(total, rel=1e-12)


def test_shares_sum_to_one(sales):
    assert reports.revenue_share_all_markets(sales).agg(F.sum("share")).first()[0] == pytest.approx(1.0)
    assert markets.market_revenue_share(sales, 5).agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_kept_rows_equal_table_rows(spark, table_dirs):
    typed = typed_landed_table(landed_lines_table(spark, table_dirs))
    kept = quality.load_row_counts(typed).first().rows_kept
    assert clean_lines(typed.drop("source_file")).count() == kept


def test_repartitioning_changes_no_report(sales):
    shuffled = sales.repartition(7, "invoiceno")
    for build in (reports.customer_summary, markets.kpis_by_country, markets.peak_shopping_hour):
        assert sorted(map(repr, build(sales).collect())) == sorted(map(repr, build(shuffled).collect()))


def test_all_market_rows_equal_single_market_rows(sales):
    country = "France"
    one = markets.country_order_value(sales, country).first()
    row = markets.kpis_by_country(sales).filter(F.col("country") == country).first()
    assert (row.total_rev, row.total_orders, row.aov, row.total_customers) == tuple(one)
    per = markets.top_products_per_country(sales).filter(F.col("country") == country).orderBy("rank")
    single = markets.country_top_products(sales, country)
    assert [(r.description, r.quantity) for r in per.collect()] == [tuple(r) for r in single.collect()]


def test_peak_hour_is_the_hourly_maximum(sales):
    hourly = markets.hourly_orders_by_country(sales).filter(F.col("country") == "United Kingdom").collect()
    best = max(hourly, key=lambda r: (r.orders, -r.hour))
    peak = markets.peak_shopping_hour(sales).filter(F.col("country") == "United Kingdom").first()
    assert (peak.hour, peak.orders) == (best.hour, best.orders)


def test_order_totals_match_order_value_for_single_market_invoices(sales):
    orders = reports.order_totals(sales)
    market = F.coalesce(F.col("country"), F.lit("\u0000null"))
    markets_per_invoice = sales.groupBy("invoiceno").agg(F.countDistinct(market).alias("m"))
    single = orders.join(markets_per_invoice.filter("m = 1"), "invoiceno")
    mean = {r.country: r.v for r in single.groupBy("country").agg(F.avg("order_value").alias("v")).collect()}
    assert mean
    clean = sales.join(markets_per_invoice.filter("m = 1"), "invoiceno")
    aov = {r.country: r.avg_order_value for r in reports.order_value_by_country(clean, 0).collect()}
    for country, value in aov.items():
        assert mean[country] == pytest.approx(value, rel=1e-9)


def test_weekdays_add_up_to_each_market(sales):
    week = reports.weekday_revenue_by_country(sales)
    assert {r.weekday for r in week.select("weekday").distinct().collect()} <= set(range(1, 8))
    summed = week.groupBy("country").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    kpis = {r.country: r.total_rev for r in markets.kpis_by_country(sales).collect()}
    pairs = sales.select("country", "invoiceno", F.dayofweek("invoicedate").alias("d")).distinct()
    invoice_days = {r.country: r[1] for r in pairs.groupBy("country").count().collect()}
    for row in summed.collect():
        assert row.revenue == pytest.approx(kpis[row.country], rel=1e-12)
        assert row.orders == invoice_days[row.country]


def test_each_customer_is_new_exactly_once(sales):
    split = reports.new_customer_revenue_by_month(sales)
    totals = split.agg(
        F.sum("new_customers").alias("new"),
        F.sum(F.col("new_customer_revenue") + F.col("returning_customer_revenue")).alias("revenue"),
    ).first()
    known = sales.filter(F.col("customerid").isNotNull())
    assert totals.new == known.select("customerid").distinct().count()
    assert totals.revenue == pytest.approx(known.agg(money_sum().alias("t")).first().t, rel=1e-12)


def test_baskets_add_up_to_market_lines_and_orders(sales):
    baskets = {r.country: r for r in reports.basket_size_by_country(sales).collect()}
    lines = {r.country: r[1] for r in sales.filter(F.col("invoiceno").isNotNull()).groupBy("country").count().collect()}
    for row in markets.kpis_by_country(sales).collect():
        if row.total_orders:
            basket = baskets[row.country]
            assert basket.orders == row.total_orders
            assert basket.avg_lines_per_order * basket.orders == pytest.approx(lines[row.country])
            assert 1 <= basket.avg_products_per_order <= basket.avg_lines_per_order
