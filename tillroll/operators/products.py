"""Product catalogue hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_description_variants(sales: DataFrame) -> DataFrame:
    """Stock codes sold under two or more distinct description spellings.

    Lines are first summed per (stock code, description), so the second
    aggregation sees one row per spelling; the spellings of one code are
    few, and only those are gathered into the sorted ``descriptions`` list.
    """
    spellings = sales.groupBy("stockcode", "description").agg(F.count(F.lit(1)).alias("_lines"))
    by_code = spellings.groupBy("stockcode").agg(
        F.count("description").alias("variants"),
        F.sum("_lines").alias("lines"),
        F.sort_array(F.collect_list("description")).alias("descriptions"),
    )
    return by_code.filter(F.col("variants") >= 2)


def stockcode_price_variants(sales: DataFrame) -> DataFrame:
    """Stock codes sold at two or more distinct unit prices, with the price range.

    Several prices for one code come from price changes, volume tiers or keying
    errors, and split any per-price analysis of the product. Lines are first
    counted per (stock code, price), so the second aggregation sees one row per
    price point. The null stock code is a group of its own; null prices are not
    price points.
    """
    points = sales.groupBy("stockcode", "unitprice").agg(F.count(F.lit(1)).alias("_lines"))
    by_code = points.groupBy("stockcode").agg(
        F.count("unitprice").alias("price_points"),
        F.min("unitprice").alias("min_price"),
        F.max("unitprice").alias("max_price"),
        F.sum("_lines").alias("lines"),
    )
    return by_code.filter(F.col("price_points") >= 2)


# DuckDB SQL: stock codes with several description spellings.
PRODUCT_DESCRIPTION_VARIANTS_SQL = """
SELECT stockcode, count(DISTINCT description) AS variants, count(*) AS lines,
       list_sort(list(DISTINCT description) FILTER (WHERE description IS NOT NULL)) AS descriptions
FROM lake_invoice_lines GROUP BY stockcode
HAVING count(DISTINCT description) >= 2
"""

# DuckDB SQL: stock codes sold at several unit prices.
STOCKCODE_PRICE_VARIANTS_SQL = """
SELECT stockcode, count(DISTINCT unitprice) AS price_points, min(unitprice) AS min_price,
       max(unitprice) AS max_price, count(*) AS lines
FROM lake_invoice_lines GROUP BY stockcode
HAVING count(DISTINCT unitprice) >= 2
"""
