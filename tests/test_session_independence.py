"""Results do not depend on the session's ANSI mode or time zone."""

import pytest

from tests.golden import GOLDEN_TEXT, write_export
from tillroll.operators import markets, quality, reports
from tillroll.operators.cleaning import clean_lines
from tillroll.sources.landed import read_sales_csv, typed_landed_table
from tillroll.sources.tables import landed_lines_table, sales_lines_table


@pytest.fixture()
def session_setting(spark, request):
    key, value = request.param
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    yield
    spark.conf.set(key, before)


def _results(spark, tables):
    sales = sales_lines_table(spark, tables)
    typed = typed_landed_table(landed_lines_table(spark, tables))
    return [
        sorted(map(repr, reports.monthly_revenue(sales).collect())),
        sorted(map(repr, markets.hourly_orders_by_country(sales).collect())),
        sorted(map(repr, quality.raw_quality_report(typed, as_of="2025-01-01").collect())),
        sorted(map(repr, clean_lines(typed.drop("source_file")).groupBy("country").count().collect())),
    ]


@pytest.mark.parametrize(
    "session_setting",
    [("spark.sql.ansi.enabled", "false"), ("spark.sql.session.timeZone", "America/Sao_Paulo")],
    indirect=True,
)
def test_same_results_under_other_settings(spark, small_tables, session_setting):
    got = _results(spark, small_tables)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _results(spark, small_tables)


@pytest.mark.parametrize("session_setting", [("spark.sql.ansi.enabled", "false")], indirect=True)
def test_bad_text_fails_without_ansi(spark, workdir, session_setting):
    header = GOLDEN_TEXT.splitlines()[0]
    # A corrupted price and a corrupted date on kept lines, made up for the test.
    write_export(workdir / "price", text=header + "\n1,A1,RED MUG,1,1/1/2011 9:00,1.0x,101,France\n")
    with pytest.raises(Exception, match="unitprice is not a number"):
        read_sales_csv(spark, str(workdir / "price")).collect()
    write_export(workdir / "date", text=header + "\n1,A1,RED MUG,1,2011-01-01,1.0,101,France\n")
    with pytest.raises(Exception, match="invoicedate does not match"):
        clean_lines(read_sales_csv(spark, str(workdir / "date"))).collect()
