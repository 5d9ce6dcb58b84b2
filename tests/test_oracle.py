"""Every report with DuckDB SQL gives the same rows as that SQL over the same tables."""

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from tillroll.operators import approximate, cleaning, markets, products, quality, reports, returns, uploads
from tillroll.plans import jobs


def _pairs():
    found = []
    for module in (reports, markets, quality, cleaning, approximate, products, returns, uploads, jobs):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = getattr(jobs, name[: -len("_SQL")].lower(), None)
                if job is not None:
                    found.append(pytest.param(job, value, id=name[: -len("_SQL")].lower()))
    return found


PAIRS = _pairs()


def test_every_sql_has_a_report():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("job, sql", PAIRS)
def test_report_matches_sql(spark, table_dirs, job, sql):
    assert_same_rows(spark_rows(job(spark, table_dirs)), duckdb_rows(sql, table_dirs))


ORDERED = {
    "monthly_revenue": jobs.monthly_revenue,
    "order_value_by_country": jobs.order_value_by_country,
    "list_country_partitions": jobs.list_country_partitions,
    "country_hourly_orders": jobs.country_hourly_orders,
    "country_monthly_revenue": jobs.country_monthly_revenue,
    "top_countries_by_revenue": jobs.top_countries_by_revenue,
    "top_products_by_quantity": jobs.top_products_by_quantity,
    "customer_lifetime_value": jobs.customer_lifetime_value,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_reports_keep_their_order(spark, small_tables, name):
    sql = {
        "monthly_revenue": reports.MONTHLY_REVENUE_SQL,
        "order_value_by_country": reports.ORDER_VALUE_BY_COUNTRY_SQL,
        "list_country_partitions": quality.LIST_COUNTRY_PARTITIONS_SQL,
        "country_hourly_orders": markets.COUNTRY_HOURLY_ORDERS_SQL,
        "country_monthly_revenue": markets.COUNTRY_MONTHLY_REVENUE_SQL,
        "top_countries_by_revenue": reports.TOP_COUNTRIES_BY_REVENUE_SQL,
        "top_products_by_quantity": reports.TOP_PRODUCTS_BY_QUANTITY_SQL,
        "customer_lifetime_value": reports.CUSTOMER_LIFETIME_VALUE_SQL,
    }[name]
    assert_same_rows(spark_rows(ORDERED[name](spark, small_tables)), duckdb_rows(sql, small_tables), ordered=True)
