"""Cleaning and reports on the hand-sized export, with expected values worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.golden import GOLDEN_TEXT, write_export
from tillroll.operators import cleaning, markets, quality, reports
from tillroll.plans.refresh import clean_sales_load, run_sales_etl
from tillroll.schema import LINE_COLUMNS, SALES_COLUMNS
from tillroll.sources.lake import read_sales_table
from tillroll.sources.landed import read_landed_text, read_sales_csv


@pytest.fixture()
def golden(spark, workdir):
    landing = workdir / "landing"
    write_export(landing)
    typed = read_sales_csv(spark, str(landing))
    sales = cleaning.clean_lines(typed)
    return typed, sales, workdir


def test_typed_read(golden):
    typed, _, _ = golden
    rows = typed.collect()
    assert len(rows) == 14
    assert typed.columns == list(LINE_COLUMNS)
    tin = [r for r in rows if r.stockcode == "B2"][0]
    assert tin.description == '7" TIN, BLUE'
    assert [r for r in rows if r.stockcode == "C3"][0].description == "CAFÉ SET"
    assert [r for r in rows if r.invoiceno == "1002"][0].customerid == 102.0
    assert [r for r in rows if r.invoiceno == "1010"][0].unitprice is None
    assert [r for r in rows if r.invoiceno == "1012"][0].customerid is None
    assert [r for r in rows if r.invoiceno == "1005"][0].country is None
    assert [r for r in rows if r.invoiceno == "1004"][0].description is None


def test_cleaning_steps(golden):
    typed, sales, _ = golden
    assert cleaning.drop_anonymous_lines(typed).count() == 12
    assert cleaning.keep_positive_sales(cleaning.drop_anonymous_lines(typed)).count() == 7
    assert sales.columns == list(SALES_COLUMNS)
    by_invoice = {r.invoiceno: r for r in sales.collect()}
    assert by_invoice["1004"].totalamount == 0.001
    assert by_invoice["1002"].customerid == 102
    assert by_invoice["1003"].invoicedate == datetime(2011, 1, 31, 23, 59)
    counts = quality.load_row_counts(typed).first()
    assert (counts.rows_read, counts.rows_kept) == (14, 7)
    reasons = {r.reason: r.lines for r in cleaning.dropped_lines_by_reason(typed).collect()}
    assert reasons == {"missing_customer": 2, "non_positive": 5, "kept": 7}


def test_business_reports(golden):
    _, sales, _ = golden
    top = [(r.country, r.total_revenue) for r in reports.top_countries_by_revenue(sales).collect()]
    assert top == [("United Kingdom", 30.0), ("France", 12.001), (None, 2.5)]
    best = [(r.description, r.total_sold) for r in reports.top_products_by_quantity(sales).collect()]
    assert best == [("RED MUG", 9), ("CAFÉ SET", 3), ('7" TIN, BLUE', 1), (None, 1)]
    months = [(r.sales_month, r.monthly_revenue, r.total_orders) for r in reports.monthly_revenue(sales).collect()]
    assert months == [
        (datetime(2010, 12, 1), 20.0, 1),
        (datetime(2011, 1, 1), 12.0, 1),
        (datetime(2011, 2, 1), 12.501, 3),
    ]
    clv = reports.customer_lifetime_value(sales).first()
    assert (clv.customerid, clv.lifetime_spend, clv.total_orders) == (101, 20.0, 1)
    assert clv.avg_spend_per_order == pytest.approx(20 / 3)
    assert reports.order_value_by_country(sales).count() == 0
    aov = {r.country: r.avg_order_value for r in reports.order_value_by_country(sales, min_orders=1).collect()}
    assert aov == {"United Kingdom": 15.0, "France": 6.0005}


def test_market_datasets(golden):
    _, sales, _ = golden
    kpi = markets.country_kpis(sales, "United Kingdom").first()
    assert (kpi.total_rev, kpi.total_orders, kpi.total_customers, kpi.avg_order) == (30.0, 2, 2, 7.5)
    assert markets.country_order_value(sales, "United Kingdom").first().aov == 15.0
    products = [(r.description, r.quantity) for r in markets.country_top_products(sales, "United Kingdom").collect()]
    assert products == [("RED MUG", 8), ('7" TIN, BLUE', 1)]
    hours = [(r.hour, r.orders) for r in markets.country_hourly_orders(sales, "United Kingdom").collect()]
    assert hours == [(8, 1), (9, 2)]
    share = {r.country: r.share for r in markets.market_revenue_share(sales, n=2).collect()}
    assert share["United Kingdom"] == pytest.approx(30 / 42.001)
    assert sum(share.values()) == pytest.approx(1.0)
    monthly = [(r.month, r.revenue) for r in markets.country_monthly_revenue(sales, "United Kingdom").collect()]
    assert monthly == [(datetime(2010, 12, 1), 20.0), (datetime(2011, 2, 1), 10.0)]


def test_market_without_sales_gives_one_zero_row(golden):
    _, sales, _ = golden
    kpi = markets.country_kpis(sales, "Atlantis").collect()
    assert len(kpi) == 1 and kpi[0].total_rev is None and kpi[0].total_orders == 0
    assert kpi[0].total_customers == 0 and kpi[0].avg_order is None
    cards = markets.country_order_value(sales, "Atlantis").first()
    assert cards.aov is None and cards.total_orders == 0


def test_checks_clean_and_raw(golden):
    typed, sales, _ = golden
    clean = quality.data_quality_report(sales, as_of=date(2011, 2, 1)).first()
    assert (clean.clean_row_count, clean.bad_rows, clean.invalid_records, clean.unknown_country_count) == (7, 0, 0, 1)
    assert clean.future_orders == 2
    raw = quality.raw_quality_report(typed).first()
    assert (raw.clean_row_count, raw.bad_rows, raw.invalid_records, raw.unknown_country_count) == (14, 2, 2, 1)
    partitions = [r.country for r in quality.list_country_partitions(sales).collect()]
    assert partitions == ["France", "United Kingdom", None]


def test_full_refresh_writes_partitioned_table(spark, golden):
    _, _, workdir = golden
    target = str(workdir / "sales")
    counts = run_sales_etl(spark, str(workdir / "landing"), target).first()
    assert (counts.rows_read, counts.rows_kept) == (14, 7)
    folders = sorted(p.name for p in (workdir / "sales").iterdir() if p.is_dir())
    assert folders == ["country=France", "country=United Kingdom", "country=__HIVE_DEFAULT_PARTITION__"]
    table = read_sales_table(spark, target)
    assert table.count() == 7 and table.columns[-1] == "country"


def test_bad_date_on_kept_line_fails_and_keeps_old_table(spark, workdir):
    target = str(workdir / "sales")
    write_export(workdir / "good")
    clean_sales_load(spark, str(workdir / "good"), target)
    # A kept line with a date that does not parse, made up for the test.
    bad = GOLDEN_TEXT + "1013,A1,RED MUG,1,31/31/2011 25:00,2.50,107,France\n"
    write_export(workdir / "bad", text=bad)
    with pytest.raises(Exception):
        run_sales_etl(spark, str(workdir / "bad"), target)
    assert read_sales_table(spark, target).count() == 7


def test_second_load_replaces_markets(spark, workdir):
    target = str(workdir / "sales")
    write_export(workdir / "first")
    clean_sales_load(spark, str(workdir / "first"), target)
    without_france = "\n".join(line for line in GOLDEN_TEXT.splitlines() if "France" not in line) + "\n"
    write_export(workdir / "second", text=without_france)
    table = clean_sales_load(spark, str(workdir / "second"), target)
    assert table.filter(F.col("country") == "France").count() == 0
    assert table.count() == 5


def test_everything_filtered_gives_empty_table(spark, workdir):
    header = GOLDEN_TEXT.splitlines()[0]
    # Only dropped lines, made up for the test.
    write_export(workdir / "landing", text=header + "\nC1,A1,RED MUG,-1,1/1/2011 9:00,1.0,101,France\n")
    table = clean_sales_load(spark, str(workdir / "landing"), str(workdir / "sales"))
    assert table.count() == 0 and table.columns == list(SALES_COLUMNS)
    assert quality.check_row_count(table).first().clean_row_count == 0


@pytest.mark.parametrize("bom", [True, False])
@pytest.mark.parametrize("multiline", [False, True])
def test_header_names_with_and_without_mark(spark, workdir, bom, multiline):
    write_export(workdir / "landing", bom=bom)
    text = read_landed_text(spark, str(workdir / "landing"), multiline=multiline)
    assert text.columns == list(LINE_COLUMNS)
    assert text.count() == 14


def test_non_numeric_quantity_fails_the_read(spark, workdir):
    header = GOLDEN_TEXT.splitlines()[0]
    # A corrupted quantity, made up for the test.
    write_export(workdir / "landing", text=header + "\n1,A1,RED MUG,two,1/1/2011 9:00,1.0,101,France\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, str(workdir / "landing")).collect()


def test_source_file_is_the_object_key(spark, workdir):
    write_export(workdir / "bucket" / "landing" / "2024" / "01", name="a.csv")
    write_export(workdir / "bucket" / "landing" / "2024" / "02", name="b.csv")
    typed = read_sales_csv(spark, str(workdir / "bucket"), key_root=str(workdir / "bucket"))
    keys = sorted(r.source_file for r in typed.select("source_file").distinct().collect())
    assert keys == ["landing/2024/01/a.csv", "landing/2024/02/b.csv"]
    counts = {r.source_file: (r.rows_read, r.rows_kept) for r in quality.file_load_counts(typed).collect()}
    assert counts["landing/2024/01/a.csv"] == (14, 7)
