"""The business measures, each defined once.

Money is stored as double but summed as ``decimal(18,4)``: a double sum
depends on the order rows are added, so two engines (or two partitionings of
the same data) would disagree in the last digits. Summing exact 4-decimal
values makes every total reproducible; four places keep a 0.001 unit price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"


def exact_money(column: str | Column = "totalamount") -> Column:
    """A money value as an exact 4-decimal number, ready to be summed."""
    return F.col(column).cast(MONEY_TYPE) if isinstance(column, str) else column.cast(MONEY_TYPE)


def money_sum(column: str | Column = "totalamount") -> Column:
    """Exact sum of a money column, returned as a double (null over no rows)."""
    return F.sum(exact_money(column)).cast("double")


def revenue() -> Column:
    """Gross revenue: the exact sum of line totals."""
    return money_sum("totalamount")


def orders() -> Column:
    """Orders: distinct invoice numbers."""
    return F.countDistinct("invoiceno")


def customers() -> Column:
    """Customers: distinct non-null customer ids."""
    return F.countDistinct("customerid")


def line_count() -> Column:
    """Lines, duplicates included."""
    return F.count(F.lit(1))


def line_average(total: Column, lines: Column) -> Column:
    """Revenue divided by line count.

    The reports call this "average order" or "average spend per order", but
    it averages line totals; true order value is :func:`per_order`.
    """
    return F.try_divide(total, lines)


def per_order(total: Column, order_count: Column) -> Column:
    """Revenue per distinct order, null when there are no orders."""
    return F.try_divide(total, order_count)


def month_start(column: str = "invoicedate") -> Column:
    """First instant of the calendar month, without time zone.

    Computed through a date so that it never depends on the session zone.
    """
    return month_start_of(F.col(column))


def month_start_of(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month").cast("timestamp_ntz")


def hour_of_day(column: str = "invoicedate") -> Column:
    """Hour of day 0-23 of a zone-less timestamp, as bigint."""
    return F.hour(F.col(column)).cast("bigint")
