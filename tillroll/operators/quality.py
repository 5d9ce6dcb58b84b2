"""Load and business-rule checks. They report counts and enforce nothing.

All counts are of lines, duplicates included, and every check is a single
global aggregate: each task produces one partial row and only those rows
travel, so a report over any size of table shuffles a handful of numbers.
The combined reports compute all checks in that same single pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import lenient_invoice_date
from tillroll.operators.cleaning import kept_line
from tillroll.schema import SOURCE_FILE
from tillroll.sources.landed import TYPED_LANDED_LINES_SQL


def _midnight(as_of: date | str | None) -> Column:
    if as_of is None:
        return F.current_date().cast("timestamp_ntz")
    text = as_of.isoformat() if isinstance(as_of, date) else str(as_of)
    return F.lit(text).cast("date").cast("timestamp_ntz")


def missing_customer() -> Column:
    return F.col("customerid").isNull()


def negative_value() -> Column:
    """Negative quantity or price; zero, null and NaN pass."""
    return F.coalesce((F.col("quantity") < 0) | (F.col("unitprice") < 0), F.lit(False))


def unknown_country(column: str = "country") -> Column:
    """Market missing: null or exactly the empty string, no trimming."""
    return F.col(column).isNull() | (F.col(column) == "")


def after_midnight(column: str, as_of: date | str | None) -> Column:
    return F.coalesce(F.col(column) > _midnight(as_of), F.lit(False))


def check_row_count(sales: DataFrame) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("clean_row_count"))


def check_missing_customers(lines: DataFrame) -> DataFrame:
    """Lines without a customer id; zero on a cleaned table."""
    return lines.agg(F.count_if(missing_customer()).alias("bad_rows"))


def list_country_partitions(sales: DataFrame) -> DataFrame:
    """Distinct market values, ascending, null last; spellings are kept apart."""
    return sales.select("country").distinct().orderBy(F.col("country").asc_nulls_last())


def check_negative_values(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_if(negative_value()).alias("invalid_records"))


def check_future_dates(sales: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Lines dated after midnight at the start of ``as_of`` (default today).

    Lines from earlier that same day count: they are after its midnight.
    """
    return sales.agg(F.count_if(after_midnight("invoicedate", as_of)).alias("future_orders"))


def check_unknown_countries(lines: DataFrame, column: str = "country") -> DataFrame:
    return lines.agg(F.count_if(unknown_country(column)).alias("unknown_country_count"))


def _report(lines: DataFrame, date_column: Column, as_of: date | str | None) -> DataFrame:
    dated = lines.withColumn("_checked_date", date_column)
    return dated.agg(
        F.count(F.lit(1)).alias("clean_row_count"),
        F.count_if(missing_customer()).alias("bad_rows"),
        F.count_if(negative_value()).alias("invalid_records"),
        F.count_if(after_midnight("_checked_date", as_of)).alias("future_orders"),
        F.count_if(unknown_country()).alias("unknown_country_count"),
    )


def data_quality_report(sales: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """All five checks over the sales table in one row and one pass."""
    return _report(sales, F.col("invoicedate"), as_of)


def raw_quality_report(typed: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """The same checks on typed, uncleaned landed lines.

    Date text that does not parse counts as not future instead of failing.
    """
    return _report(typed, lenient_invoice_date("invoicedate"), as_of)


def load_row_counts(typed: DataFrame) -> DataFrame:
    """Lines read and lines the cleaning rules keep."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept_line()).alias("rows_kept"),
    )


def file_load_counts(typed: DataFrame) -> DataFrame:
    """Lines read and kept for each landed file."""
    return typed.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept_line()).alias("rows_kept"),
    )


def file_quality_counts(typed: DataFrame) -> DataFrame:
    """Dirty lines per landed file; a line may count under several headings."""
    non_positive = F.coalesce(
        (F.col("quantity") <= 0) | (F.col("unitprice") <= 0) | F.isnan(F.col("unitprice")),
        F.lit(True),
    )
    return typed.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(missing_customer()).alias("missing_customer"),
        F.count_if(non_positive).alias("non_positive"),
        F.count_if(lenient_invoice_date("invoicedate").isNull()).alias("bad_date"),
        F.count_if(unknown_country()).alias("unknown_country"),
    )


_TYPED = TYPED_LANDED_LINES_SQL

# DuckDB SQL: lines in the sales table.
CHECK_ROW_COUNT_SQL = "SELECT count(*) AS clean_row_count FROM lake_invoice_lines"

# DuckDB SQL: typed landed lines without a customer id.
CHECK_MISSING_CUSTOMERS_SQL = f"""
WITH typed AS ({_TYPED})
SELECT count(*) FILTER (WHERE customerid IS NULL) AS bad_rows FROM typed
"""

# DuckDB SQL: distinct markets of the sales table.
LIST_COUNTRY_PARTITIONS_SQL = """
SELECT DISTINCT country FROM lake_invoice_lines ORDER BY country ASC NULLS LAST
"""

# DuckDB SQL: typed landed lines with a negative quantity or price.
CHECK_NEGATIVE_VALUES_SQL = f"""
WITH typed AS ({_TYPED})
SELECT count(*) FILTER (WHERE quantity < 0 OR (unitprice < 0 AND NOT isnan(unitprice))) AS invalid_records
FROM typed
"""

# DuckDB SQL: sales lines after midnight today.
CHECK_FUTURE_DATES_SQL = """
SELECT count(*) FILTER (WHERE invoicedate > CAST(current_date AS TIMESTAMP)) AS future_orders
FROM lake_invoice_lines
"""

# DuckDB SQL: landed lines whose country is null or empty.
CHECK_UNKNOWN_COUNTRIES_SQL = """
SELECT count(*) FILTER (WHERE Country IS NULL OR Country = '') AS unknown_country_count
FROM raw_invoice_lines
"""

# DuckDB SQL: the five checks over the sales table.
DATA_QUALITY_REPORT_SQL = """
SELECT count(*) AS clean_row_count,
       count(*) FILTER (WHERE customerid IS NULL) AS bad_rows,
       count(*) FILTER (WHERE quantity < 0 OR unitprice < 0) AS invalid_records,
       count(*) FILTER (WHERE invoicedate > CAST(current_date AS TIMESTAMP)) AS future_orders,
       count(*) FILTER (WHERE country IS NULL OR country = '') AS unknown_country_count
FROM lake_invoice_lines
"""

# DuckDB SQL: the five checks over typed, uncleaned landed lines.
RAW_QUALITY_REPORT_SQL = f"""
WITH typed AS ({_TYPED}),
d AS (SELECT *, try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS parsed FROM typed)
SELECT count(*) AS clean_row_count,
       count(*) FILTER (WHERE customerid IS NULL) AS bad_rows,
       count(*) FILTER (WHERE quantity < 0 OR (unitprice < 0 AND NOT isnan(unitprice))) AS invalid_records,
       count(*) FILTER (WHERE parsed > CAST(current_date AS TIMESTAMP)) AS future_orders,
       count(*) FILTER (WHERE country IS NULL OR country = '') AS unknown_country_count
FROM d
"""

_KEEP = "customerid IS NOT NULL AND quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice)"

# DuckDB SQL: lines read and kept by a load.
LOAD_ROW_COUNTS_SQL = f"""
WITH typed AS ({_TYPED})
SELECT count(*) AS rows_read, count(*) FILTER (WHERE {_KEEP}) AS rows_kept FROM typed
"""

# DuckDB SQL: lines read and kept per landed file.
FILE_LOAD_COUNTS_SQL = f"""
WITH typed AS ({_TYPED})
SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE {_KEEP}) AS rows_kept
FROM typed GROUP BY source_file
"""

# DuckDB SQL: dirty lines per landed file.
FILE_QUALITY_COUNTS_SQL = f"""
WITH typed AS ({_TYPED})
SELECT source_file, count(*) AS rows_read,
       count(*) FILTER (WHERE customerid IS NULL) AS missing_customer,
       count(*) FILTER (WHERE NOT coalesce(quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice), false))
         AS non_positive,
       count(*) FILTER (WHERE try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) IS NULL)
         AS bad_date,
       count(*) FILTER (WHERE country IS NULL OR country = '') AS unknown_country
FROM typed GROUP BY source_file
"""
