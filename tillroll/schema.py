"""Column names, declared schemas and text conventions of invoice lines."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a landed export, as spelled in its CSV header.
LANDED_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# The same fields after header normalisation (byte-order mark removed, lower case).
LINE_COLUMNS = tuple(name.lower() for name in LANDED_HEADER)

# Field text that a typed read turns into null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

# Invoice date text: month, day and hour may lack leading zeros; seconds optional.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm[:ss]"

# Character set of the landed exports.
LANDED_ENCODING = "ISO-8859-1"

# A UTF-8 byte-order mark, as a character and as its three ISO-8859-1 characters.
BOM_CHAR = "\ufeff"
BOM_LATIN1 = "\u00ef\u00bb\u00bf"

# Column carrying the object key of the landed file a line came in.
SOURCE_FILE = "source_file"

# Column carrying the time that file was last written.
UPLOADED_AT = "uploaded_at"

# Landed lines with every field kept as text, names normalised.
LANDED_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LINE_COLUMNS]
)

# Landed lines after the typed read: numbers typed, everything else text.
TYPED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoiceno", T.StringType(), True),
        T.StructField("stockcode", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoicedate", T.StringType(), True),
        T.StructField("unitprice", T.DoubleType(), True),
        T.StructField("customerid", T.DoubleType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

# The processed sales table; country is the partition column and reads back last.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("invoiceno", T.StringType(), True),
        T.StructField("stockcode", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoicedate", T.TimestampNTZType(), True),
        T.StructField("unitprice", T.DoubleType(), True),
        T.StructField("customerid", T.LongType(), True),
        T.StructField("totalamount", T.DoubleType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)
SALES_COLUMNS = tuple(field.name for field in SALES_SCHEMA.fields)
PARTITION_COLUMN = "country"

# One storage notification per delivery of an upload event.
UPLOAD_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("object_size", T.LongType(), True),
        T.StructField("sequencer", T.StringType(), True),
    ]
)

# Markets the dashboard offers.
DASHBOARD_MARKET_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("display_order", T.IntegerType(), True),
        T.StructField("is_default", T.BooleanType(), True),
    ]
)

DEFAULT_COUNTRY = "United Kingdom"
PREVIEW_COUNTRY = "France"
