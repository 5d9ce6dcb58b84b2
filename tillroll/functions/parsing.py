"""Typed reading of landed text fields.

Each numeric field is trimmed, a null token becomes null, and any other text
that is not a number stops the job with an error naming the field; a cast that
silently yields null would hide bad data. These checks do not depend on the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import INVOICE_DATE_FORMAT, NULL_TOKENS

# Invoice date text: M/d/yyyy H:mm with optional :ss, leading zeros optional.
# Seconds stop at 59 as in the strict parser (a timestamp builder would roll 60 over).
INVOICE_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::([0-5]\d))?$"


def is_null_token(text: Column) -> Column:
    """True when a field holds no value: null or one of the null tokens."""
    return text.isNull() | text.isin(*NULL_TOKENS)


def text_field(name: str) -> Column:
    """A text field as written, with null tokens turned into null."""
    return F.when(~is_null_token(F.col(name)), F.col(name))


def _number(trimmed: Column, data_type: str) -> Column:
    """Trimmed text as a number, null if it is none.

    Whole numbers may be written with a decimal point and zeros, as ``6.0``. Spellings
    that only a programming language takes for a number, as ``2.5d``, are none.
    """
    if data_type == "bigint":
        whole = F.when(trimmed.rlike(r"^[+-]?\d+\.0*$"), F.substring_index(trimmed, ".", 1))
        return F.coalesce(trimmed.try_cast(data_type), whole.try_cast(data_type))
    return F.when(trimmed.rlike("^[-+.0-9eE]+$"), trimmed.try_cast(data_type))


def strict_number(name: str, data_type: str) -> Column:
    """A trimmed numeric field cast to ``data_type``; non-numbers raise.

    Null tokens are no numbers either, so only text that gives none is compared with them.
    """
    trimmed = F.trim(F.col(name))
    no_number = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), F.col(name))).cast(data_type)
    return F.coalesce(_number(trimmed, data_type), F.when(~is_null_token(trimmed), no_number))


def lenient_number(name: str, data_type: str) -> Column:
    """A trimmed numeric field cast to ``data_type``, null for null tokens and non-numbers alike."""
    trimmed = F.trim(F.col(name))
    return F.when(~is_null_token(trimmed), _number(trimmed, data_type))


def strict_timestamp(name: str, fmt: str = INVOICE_DATE_FORMAT) -> Column:
    """Date text parsed to a zone-less timestamp; text that does not match raises.

    The wall-clock time written is kept as is: no zone is applied.
    """
    parsed = F.to_timestamp_ntz(F.col(name), F.lit(fmt))
    return F.when(F.col(name).isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(
                F.concat(F.lit(f"{name} does not match {fmt}: "), F.col(name))
            ).cast("timestamp_ntz"),
        )
    )


def lenient_invoice_date(name: str) -> Column:
    """Invoice date text as a zone-less timestamp, null when it is not a valid date.

    Used by quality reports, which count bad dates instead of failing on them.
    Text is split once into its numbers and an impossible date such as 2/30
    gives null. The shape check enters as a null-or-zero term added to the
    year rather than as a condition around the parse: expressions inside a
    conditional branch are not shared, which would split the text six times.
    """
    text = F.col(name)
    parts = F.split(text, "[/ :]")
    shape_ok = F.when(text.rlike(INVOICE_DATE_PATTERN), F.lit(0))

    def number(index: int) -> Column:
        return F.get(parts, index).try_cast("int")

    return F.try_make_timestamp_ntz(
        number(2) + shape_ok, number(0), number(1), number(3), number(4), F.coalesce(number(5), F.lit(0))
    )
