"""First-time versus returning buyers, weekdays, baskets and price points, on lines built here."""

from datetime import datetime

from tillroll.operators import products, reports
from tillroll.schema import SALES_SCHEMA


def _line(invoice, when, customer, total, country="France"):
    return (invoice, "S1", "ITEM", 1, when, total, customer, total, country)


LINES = [
    _line("1", datetime(2024, 1, 1, 9, 0), 7, 10.0),  # a Monday
    _line("1", datetime(2024, 1, 1, 9, 0), 7, 10.0),  # the same line twice: both count
    _line("2", datetime(2024, 1, 7, 23, 59), 8, 5.0),  # a Sunday
    _line("3", datetime(2024, 2, 3, 12, 0), 7, 4.0),  # customer 7 returns in February
    _line("4", datetime(2024, 2, 5, 12, 0), None, 100.0),  # no customer id: nobody's revenue
    _line("5", datetime(2024, 3, 31, 0, 0), 9, 0.5, None),  # a first purchase with no market
]


def test_new_and_returning_by_month(spark):
    sales = spark.createDataFrame(LINES, SALES_SCHEMA)
    rows = {r.month: tuple(r)[1:] for r in reports.new_customer_revenue_by_month(sales).collect()}
    assert rows == {
        datetime(2024, 1, 1): (2, 0, 25.0, 0.0),
        datetime(2024, 2, 1): (0, 1, 0.0, 4.0),
        datetime(2024, 3, 1): (1, 0, 0.5, 0.0),
    }


def test_weekday_numbers_start_on_monday(spark):
    sales = spark.createDataFrame(LINES, SALES_SCHEMA)
    rows = {(r.country, r.weekday): (r.revenue, r.orders) for r in reports.weekday_revenue_by_country(sales).collect()}
    assert rows == {
        ("France", 1): (120.0, 2),
        ("France", 6): (4.0, 1),
        ("France", 7): (5.0, 1),
        (None, 7): (0.5, 1),
    }


def test_basket_size_counts_each_order_in_its_market(spark):
    sales = spark.createDataFrame(LINES + [_line(None, datetime(2024, 4, 1), 7, 1.0)], SALES_SCHEMA)
    rows = {r.country: tuple(r)[1:] for r in reports.basket_size_by_country(sales).collect()}
    # France: order 1 has two copies of one product, orders 2, 3 and 4 one line each.
    assert rows == {"France": (4, 1.25, 1.0, 1.25), None: (1, 1.0, 1.0, 1.0)}


def test_price_variants_keep_codes_with_two_prices(spark):
    rows = [
        ("1", "A", "X", 1, datetime(2024, 1, 1), 2.0, 7, 2.0, "France"),
        ("2", "A", "X", 1, datetime(2024, 1, 2), 1.5, 7, 1.5, "France"),
        ("3", "A", "X", 1, datetime(2024, 1, 3), None, 7, None, "France"),  # no price: not a price point
        ("4", "B", "Y", 2, datetime(2024, 1, 4), 3.0, 8, 6.0, "France"),
        ("5", "B", "Y", 1, datetime(2024, 1, 5), 3.0, 8, 3.0, "France"),  # one price twice
        ("6", None, "Z", 1, datetime(2024, 1, 6), 1.0, 9, 1.0, None),
        ("7", None, "Z", 1, datetime(2024, 1, 7), 4.0, 9, 4.0, None),
    ]
    found = {r.stockcode: tuple(r)[1:] for r in products.stockcode_price_variants(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert found == {"A": (2, 1.5, 2.0, 3), None: (2, 1.0, 4.0, 2)}


def test_repeat_customers_have_two_orders_in_one_market(spark):
    sales = spark.createDataFrame(LINES + [_line("6", datetime(2024, 4, 1), None, 1.0)], SALES_SCHEMA)
    rows = {r.country: tuple(r)[1:] for r in reports.repeat_customers_by_country(sales).collect()}
    # Customer 7 has orders 1 and 3 in France; the lines without a customer are nobody's.
    assert rows == {"France": (2, 1, 0.5), None: (1, 0, 0.0)}


def test_cohorts_follow_the_first_month(spark):
    rows = {tuple(r) for r in reports.customer_cohort_retention(spark.createDataFrame(LINES, SALES_SCHEMA)).collect()}
    assert rows == {
        (datetime(2024, 1, 1), 0, 2, 1.0),
        (datetime(2024, 1, 1), 1, 1, 0.5),
        (datetime(2024, 3, 1), 0, 1, 1.0),
    }
