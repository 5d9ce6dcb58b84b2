"""The cleaning rules of a load, in the order the load applies them.

1. drop lines without a customer id;
2. keep lines whose quantity and unit price are both strictly positive
   (returns, zero lines and adjustments go; revenue is gross, never netted);
3. parse the invoice date, failing the job on text that does not parse
   (only surviving lines are parsed, so junk dates on dropped lines are harmless);
   a line without a date, empty or a null token such as ``NA``, stays with a null date;
4. add the unrounded line total;
5. cut the fraction off the customer id.

Nothing is deduplicated or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import strict_timestamp
from tillroll.schema import INVOICE_DATE_FORMAT, LANDED_HEADER, SALES_COLUMNS, SOURCE_FILE, UPLOADED_AT
from tillroll.sources.landed import TYPED_LANDED_LINES_SQL

MISSING_CUSTOMER = "missing_customer"
NON_POSITIVE = "non_positive"
KEPT = "kept"

# Lines that one task compares with each other.
LINES_PER_TASK = 250_000


def positive_sale() -> Column:
    """Quantity and unit price both strictly positive; null and NaN fail."""
    return F.coalesce(
        (F.col("quantity") > 0) & (F.col("unitprice") > 0) & ~F.isnan(F.col("unitprice")),
        F.lit(False),
    )


def kept_line() -> Column:
    """The load keeps a line: it has a customer and is a positive sale."""
    return F.col("customerid").isNotNull() & positive_sale()


def drop_reason() -> Column:
    """The first cleaning rule a line fails, or null when it is kept."""
    return (
        F.when(F.col("customerid").isNull(), F.lit(MISSING_CUSTOMER))
        .when(~positive_sale(), F.lit(NON_POSITIVE))
    )


def drop_anonymous_lines(df: DataFrame) -> DataFrame:
    """Lines with a customer id; nulls in other fields stay."""
    return df.filter(F.col("customerid").isNotNull())


def keep_positive_sales(df: DataFrame) -> DataFrame:
    """Lines whose quantity and unit price are both strictly positive."""
    return df.filter(positive_sale())


def parse_invoice_date(df: DataFrame, fmt: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """Invoice date text as a zone-less timestamp; text that does not parse fails, a missing date stays null."""
    return df.withColumn("invoicedate", strict_timestamp("invoicedate", fmt))


def add_line_total(df: DataFrame) -> DataFrame:
    """Adds ``totalamount = quantity * unitprice`` as an unrounded double."""
    return df.withColumn("totalamount", F.col("quantity") * F.col("unitprice"))


def cast_customer_id(df: DataFrame) -> DataFrame:
    """Customer id as bigint, fraction cut off; columns in the sales table's order.

    The export a line came in and its upload time, when present, follow them.
    """
    out = df.withColumn("customerid", F.col("customerid").cast("bigint"))
    origin = [c for c in (SOURCE_FILE, UPLOADED_AT) if c in out.columns]
    return out.select(*SALES_COLUMNS, *origin) if set(SALES_COLUMNS) <= set(out.columns) else out


def clean_lines(typed: DataFrame, fmt: str = INVOICE_DATE_FORMAT) -> DataFrame:
    """All five rules: typed landed lines in, sales-table rows out."""
    return (
        typed.transform(drop_anonymous_lines)
        .transform(keep_positive_sales)
        .transform(parse_invoice_date, fmt)
        .transform(add_line_total)
        .transform(cast_customer_id)
    )


def quarantine_lines(typed: DataFrame) -> DataFrame:
    """The lines a load drops, each with the first rule it fails as ``reason``."""
    return typed.withColumn("reason", drop_reason()).filter(F.col("reason").isNotNull())


def dropped_lines_by_reason(typed: DataFrame) -> DataFrame:
    """Lines per outcome: missing_customer, non_positive and kept, zeros included.

    One pass with one partial aggregate per task; the three counts are then
    turned into three rows.
    """
    reason = F.coalesce(drop_reason(), F.lit(KEPT))
    counts = typed.agg(
        F.count_if(reason == MISSING_CUSTOMER).alias(MISSING_CUSTOMER),
        F.count_if(reason == NON_POSITIVE).alias(NON_POSITIVE),
        F.count_if(reason == KEPT).alias(KEPT),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reason"), F.col(name).alias("lines"))
                    for name in (MISSING_CUSTOMER, NON_POSITIVE, KEPT)
                ]
            )
        ).alias("outcome")
    ).select("outcome.reason", "outcome.lines")


def returns_by_country(typed: DataFrame) -> DataFrame:
    """Returned units and value per market: customer lines with negative quantity.

    The value is minus the exact sum of quantity * unit price, ignoring lines
    whose price is null or NaN.
    """
    price_known = F.col("unitprice").isNotNull() & ~F.isnan(F.col("unitprice"))
    line_value = F.when(price_known, F.col("quantity") * F.col("unitprice"))
    returns = typed.filter(F.col("customerid").isNotNull() & (F.col("quantity") < 0))
    return returns.groupBy("country").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.countDistinct("invoiceno").alias("return_invoices"),
        (-F.sum("quantity")).alias("returned_units"),
        (-F.sum(line_value.cast("decimal(18,4)"))).cast("double").alias("returned_value"),
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Exact copies among landed lines: the eight text fields compared as written.

    ``raw`` has the header-spelled text columns; the file a line came in is
    ignored. Most lines have no copy, so counting before the shuffle would hold
    nearly every line of a task in memory and save nothing. Lines are dealt first,
    over as many tasks as their number needs.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // LINES_PER_TASK)
    return (
        raw.select(*LANDED_HEADER).repartition(tasks, *LANDED_HEADER)
        .groupBy(*LANDED_HEADER)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


_TYPED = TYPED_LANDED_LINES_SQL

# DuckDB SQL: lines left after dropping those without a customer.
DROP_ANONYMOUS_LINES_SQL = f"""
WITH typed AS ({_TYPED})
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM typed WHERE customerid IS NOT NULL
"""

# DuckDB SQL: customer lines with positive quantity and price.
KEEP_POSITIVE_SALES_SQL = f"""
WITH typed AS ({_TYPED})
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM typed
WHERE customerid IS NOT NULL AND quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice)
"""

_KEPT_PARSED = f"""
WITH typed AS ({_TYPED})
SELECT invoiceno, stockcode, description, quantity,
       strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS invoicedate,
       unitprice, customerid, country
FROM typed
WHERE customerid IS NOT NULL AND quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice)
"""

# DuckDB SQL: kept lines with the invoice date parsed.
PARSE_INVOICE_DATE_SQL = _KEPT_PARSED

# DuckDB SQL: kept, parsed lines with their unrounded line total.
ADD_LINE_TOTAL_SQL = f"""
SELECT *, quantity * unitprice AS totalamount FROM ({_KEPT_PARSED})
"""

# DuckDB SQL: the cleaned sales rows a load writes.
CLEANED_SALES_LINES_SQL = f"""
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice,
       CAST(trunc(customerid) AS BIGINT) AS customerid,
       quantity * unitprice AS totalamount, country
FROM ({_KEPT_PARSED})
"""
CAST_CUSTOMER_ID_SQL = CLEANED_SALES_LINES_SQL

# DuckDB SQL: lines per first failed cleaning rule.
DROPPED_LINES_BY_REASON_SQL = f"""
WITH typed AS ({_TYPED}),
r AS (
  SELECT CASE WHEN customerid IS NULL THEN 'missing_customer'
              WHEN quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice) THEN 'kept'
              ELSE 'non_positive' END AS reason
  FROM typed)
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS lines
FROM (VALUES ('missing_customer'), ('non_positive'), ('kept')) AS k(reason)
LEFT JOIN r ON r.reason = k.reason
GROUP BY k.reason
"""

# DuckDB SQL: dropped landed lines with the first rule each fails.
QUARANTINE_LINES_SQL = f"""
WITH typed AS ({_TYPED})
SELECT *, CASE WHEN customerid IS NULL THEN 'missing_customer' ELSE 'non_positive' END AS reason
FROM typed
WHERE NOT (customerid IS NOT NULL AND coalesce(quantity > 0 AND unitprice > 0 AND NOT isnan(unitprice), false))
"""

# DuckDB SQL: returned units and value per market.
RETURNS_BY_COUNTRY_SQL = f"""
WITH typed AS ({_TYPED})
SELECT country,
       count(*) AS return_lines,
       count(DISTINCT invoiceno) AS return_invoices,
       CAST(-sum(quantity) AS BIGINT) AS returned_units,
       CAST(-sum(CAST(CASE WHEN unitprice IS NOT NULL AND NOT isnan(unitprice)
                           THEN quantity * unitprice END AS DECIMAL(18,4))) AS DOUBLE) AS returned_value
FROM typed
WHERE customerid IS NOT NULL AND quantity < 0
GROUP BY country
"""

# DuckDB SQL: groups of identical landed lines.
DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies
FROM raw_invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
"""
