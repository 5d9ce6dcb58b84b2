"""Landed invoice-line exports: headed ISO-8859-1 CSV files.

Reading happens in three steps, each usable on its own:

1. :func:`read_landed_text` reads every field as text and finds columns by header
   name. Exports may order their columns differently: those that share a header are
   read together under a declared all-string schema, and the groups are united by name.
2. :func:`normalize_headers` strips a byte-order mark from the first name and
   lower-cases all names. Spark drops a leading mark itself when reading line
   by line but keeps it (as ``ï»¿``) in multi-line mode.
3. :func:`type_landed_lines` turns null tokens into null and casts the numeric
   fields strictly; text that is not a number fails the job.

The same typing applies to landed lines that were already gathered into a
table of text fields (:func:`type_landed_lines` on the table directly).
"""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import strict_number, text_field
from tillroll.schema import (
    BOM_CHAR,
    BOM_LATIN1,
    LANDED_ENCODING,
    LINE_COLUMNS,
    SOURCE_FILE,
    UPLOADED_AT,
)
from tillroll.sources.storage import first_lines, literal_path


def normalize_header_name(name: str) -> str:
    """A header name without a leading byte-order mark, trimmed and lower-cased."""
    for mark in (BOM_CHAR, BOM_LATIN1):
        if name.startswith(mark):
            name = name[len(mark):]
    return name.strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header name, keeping the order."""
    return df.toDF(*[normalize_header_name(name) for name in df.columns])


def csv_read_options(encoding: str, multiline: bool) -> dict[str, str]:
    return {
        "header": "true",
        "encoding": encoding,
        # Doubled quotes inside a quoted field are a literal quote.
        "quote": '"',
        "escape": '"',
        "multiLine": str(bool(multiline)).lower(),
        # Keep spaces exactly as written: trailing blanks are part of the data.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # A ragged record fails the read instead of shifting fields.
        "mode": "FAILFAST",
        # Every landed file is an export, whatever its name; Spark itself leaves out
        # hidden ones, whose names begin with a dot or an underscore.
        "recursiveFileLookup": "true",
    }


def exports_by_header(
    spark: SparkSession, path: str | Iterable[str], encoding: str = LANDED_ENCODING, multiline: bool = False
) -> dict[tuple[str, ...], list[str]]:
    """The exports under ``path``, grouped by the column names in their header.

    Names are those that Spark finds, so a byte-order mark belongs to the first one in
    multi-line mode only. Only the first line of each file is read; empty files have no
    header and no lines.
    """
    paths = [path] if isinstance(path, str) else list(path)
    files = spark.read.schema("line string").options(**csv_read_options(encoding, multiline)).csv(paths).inputFiles()

    def names(first_line: bytes) -> tuple[str, ...]:
        line = first_line.decode(encoding)
        if not multiline:
            line = line.removeprefix(BOM_CHAR).removeprefix(BOM_LATIN1)
        return tuple(next(csv.reader([line]), ()))

    groups: dict[tuple[str, ...], tuple[tuple[str, ...], list[str]]] = {}
    for file, found in zip(files, map(names, first_lines(spark, files))):
        if found:
            # Spark compares headers regardless of case.
            groups.setdefault(tuple(name.lower() for name in found), (found, []))[1].append(file)
    return dict(groups.values())


def object_key(file_path: Column, key_root: str) -> Column:
    """The object key of a file: its path below ``key_root``.

    Spark gives file paths with special characters encoded; a plus sign stands for itself.
    This runs for every line, so only paths that hold an encoded character are decoded.
    """
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    file_path = F.when(file_path.contains("%"), decoded).otherwise(file_path)
    root = key_root.rstrip("/")
    if "://" in root:
        root = "/" + root.split("://", 1)[1].split("/", 1)[1]
    elif root.startswith("file:"):
        root = root[len("file:"):]
    root = root + "/"
    start = F.locate(root, file_path)
    return F.when(start > 0, file_path.substr(start + len(root), F.length(file_path)))


def read_landed_text(
    spark: SparkSession,
    path: str | Iterable[str],
    encoding: str = LANDED_ENCODING,
    multiline: bool = False,
    key_root: str | None = None,
) -> DataFrame:
    """Every field of every export under ``path`` as text, names normalised.

    Columns are found by header name in every export, whatever their order; an export
    that lacks one fails the read, as does a folder without any header. With ``key_root``
    the lines also carry ``source_file``, the object key of their file below that root,
    and ``uploaded_at``, when that file was last written.
    """
    paths = [path] if isinstance(path, str) else list(path)
    groups = exports_by_header(spark, paths, encoding, multiline)
    if not groups:
        raise ValueError(f"no export with a header under {paths}")
    parts = [
        _read_group(spark, names, paths if len(groups) == 1 else [literal_path(spark, f) for f in files], encoding, multiline, key_root)
        for names, files in groups.items()
    ]
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    return united


def _read_group(
    spark: SparkSession, names: tuple[str, ...], paths: list[str], encoding: str, multiline: bool, key_root: str | None
) -> DataFrame:
    """Exports that share the header ``names``; Spark checks each file against it."""
    normalised = [normalize_header_name(n) for n in names]
    missing = [c for c in LINE_COLUMNS if c not in normalised]
    if missing:
        raise ValueError(f"export header lacks columns {missing}: {list(names)}, in {paths[0]}")
    declared = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        spark.read.schema(declared)
        .options(**csv_read_options(encoding, multiline))
        .option("enforceSchema", "false")
        .csv(paths)
    )
    df = normalize_headers(df)
    columns = [F.col(c) for c in LINE_COLUMNS]
    if key_root is not None:
        columns.append(object_key(F.col("_metadata.file_path"), key_root).alias(SOURCE_FILE))
        columns.append(F.col("_metadata.file_modification_time").alias(UPLOADED_AT))
    return df.select(*columns)


def type_landed_lines(df: DataFrame) -> DataFrame:
    """Typed invoice lines from text fields with normalised names.

    Empty, NA, N/A, NaN and NULL fields become null. Quantity becomes bigint,
    UnitPrice and CustomerID double, after trimming spaces; text in them that
    is not a number fails the job. Other fields stay as written. The columns
    ``source_file`` and ``uploaded_at``, when present, are kept.
    """
    typed = [
        text_field("invoiceno").alias("invoiceno"),
        text_field("stockcode").alias("stockcode"),
        text_field("description").alias("description"),
        strict_number("quantity", "bigint").alias("quantity"),
        text_field("invoicedate").alias("invoicedate"),
        strict_number("unitprice", "double").alias("unitprice"),
        strict_number("customerid", "double").alias("customerid"),
        text_field("country").alias("country"),
    ]
    return df.select(*typed, *[c for c in (SOURCE_FILE, UPLOADED_AT) if c in df.columns])


def typed_landed_table(raw: DataFrame) -> DataFrame:
    """Typed lines from a table of landed text fields (header-spelled names)."""
    return type_landed_lines(normalize_headers(raw))


def read_sales_csv(
    spark: SparkSession,
    path: str | Iterable[str],
    encoding: str = LANDED_ENCODING,
    multiline: bool = False,
    key_root: str | None = None,
) -> DataFrame:
    """Landed exports under ``path`` as typed invoice lines, one row per CSV record."""
    return type_landed_lines(read_landed_text(spark, path, encoding, multiline, key_root))


# DuckDB SQL for the typed reading of the landed-lines table, used as a CTE.
TYPED_LANDED_LINES_SQL = """
SELECT
  CASE WHEN InvoiceNo IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL ELSE InvoiceNo END AS invoiceno,
  CASE WHEN StockCode IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL ELSE StockCode END AS stockcode,
  CASE WHEN Description IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL ELSE Description END AS description,
  CASE WHEN trim(Quantity) IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL
       ELSE CAST(trim(Quantity) AS BIGINT) END AS quantity,
  CASE WHEN InvoiceDate IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL ELSE InvoiceDate END AS invoicedate,
  CASE WHEN trim(UnitPrice) IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL
       ELSE CAST(trim(UnitPrice) AS DOUBLE) END AS unitprice,
  CASE WHEN trim(CustomerID) IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL
       ELSE CAST(trim(CustomerID) AS DOUBLE) END AS customerid,
  CASE WHEN Country IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN NULL ELSE Country END AS country,
  source_file
FROM raw_invoice_lines
"""
