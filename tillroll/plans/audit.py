"""Full load that judges every export before publishing.

One broken export would stop a plain load, and one suspect export would spoil its
figures. Here each export is judged by its own lines; sound ones are published together
and the others are set aside whole, with the finding on each line.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_null_token, lenient_invoice_date, lenient_number, text_field
from tillroll.operators.cleaning import add_line_total, cast_customer_id, kept_line
from tillroll.schema import LANDED_ENCODING, SOURCE_FILE
from tillroll.sources.landed import read_landed_text
from tillroll.sources.storage import new_scratch_dir, stored
from tillroll.sources.versions import read_sales, replace_sales

MAX_SUSPECT_SHARE = 0.01
NUMBERS = {"quantity": "bigint", "unitprice": "double", "customerid": "double"}
UNREADABLE, SUSPECT, KEPT, DROPPED = "unreadable", "suspect", "kept", "dropped"


def _start_of(as_of: date | str | None) -> Column:
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return day.cast("timestamp_ntz")


def judged_lines(text: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Landed text lines, typed, with a ``finding``: unreadable, suspect, kept or dropped.

    Unreadable: a number field holds other text, or a line worth keeping has no valid
    date. Suspect: a kept line without a market, or dated after the start of ``as_of``
    (by default today).
    """
    typed = text.select(
        *[text_field(c).alias(c) for c in ("invoiceno", "stockcode", "description", "country")],
        *[lenient_number(c, kind).alias(c) for c, kind in NUMBERS.items()],
        *[(~is_null_token(F.trim(c))).alias(f"{c}_given") for c in NUMBERS],
        lenient_invoice_date("invoicedate").alias("invoicedate"),
        F.col("invoicedate").alias("date_text"),
        *[c for c in text.columns if c not in ("invoicedate", "invoiceno", "stockcode", "description", "country", *NUMBERS)],
    )
    no_number = F.lit(False)
    for c in NUMBERS:
        no_number = no_number | (F.col(f"{c}_given") & F.col(c).isNull())
    suspect = F.col("country").isNull() | (F.col("invoicedate") > _start_of(as_of))
    finding = (
        F.when(no_number | (kept_line() & F.col("invoicedate").isNull()), UNREADABLE)
        .when(~kept_line(), DROPPED).when(suspect, SUSPECT).otherwise(KEPT)
    )
    return typed.withColumn("finding", finding).drop(*[f"{c}_given" for c in NUMBERS])


def judged_exports(lines: DataFrame, max_share: float = MAX_SUSPECT_SHARE) -> DataFrame:
    """One row per export with its counts and whether it may be published.

    Held back are exports with an unreadable line, or of whose kept lines more than
    ``max_share`` are suspect, compared as whole counts.
    """
    kept = F.col("finding").isin(KEPT, SUSPECT)
    counts = lines.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(kept).alias("rows_kept"),
        F.count_if(F.col("finding") == UNREADABLE).alias("unreadable_lines"), F.count_if(F.col("finding") == SUSPECT).alias("suspect_lines"),
    )
    above, below = (F.lit(n).cast("decimal(18,0)") for n in Decimal(str(max_share)).as_integer_ratio())
    few = F.col("suspect_lines").cast("decimal(20,0)") * below <= F.col("rows_kept").cast("decimal(20,0)") * above
    return counts.withColumn("published", (F.col("unreadable_lines") == 0) & few)


def audited_sales_load(
    spark: SparkSession,
    landing: str | Iterable[str],
    table: str,
    key_root: str,
    max_share: float = MAX_SUSPECT_SHARE,
    as_of: date | str | None = None,
    held: str | None = None,
    name: str | None = None,
    encoding: str = LANDED_ENCODING,
) -> DataFrame:
    """Replace the versioned sales table at ``table`` by the kept lines of all sound exports.

    All lines of the other exports are written to the new folder ``held`` (by default
    one under the session's checkpoint folder). Returns one row per export, with the
    lines it has in the new table. A load that fails leaves the old table.
    """
    lines = stored(judged_lines(read_landed_text(spark, landing, encoding, key_root=key_root), as_of), "judged-lines")
    exports = stored(judged_exports(lines, max_share), "judged-exports")
    aside = lines.join(exports.filter("NOT published").select(SOURCE_FILE), SOURCE_FILE, "left_semi")
    aside.write.parquet(held or new_scratch_dir(spark, "held-exports"))
    sound = lines.filter(F.col("finding").isin(KEPT, SUSPECT)).join(exports.filter("published").select(SOURCE_FILE), SOURCE_FILE, "left_semi")
    replace_sales(sound.transform(add_line_total).transform(cast_customer_id), table, name)
    loaded = read_sales(spark, table, with_source=True).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("table_rows"))
    return exports.join(loaded, SOURCE_FILE, "left").withColumn("table_rows", F.coalesce("table_rows", F.lit(0)))
