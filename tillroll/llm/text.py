"""Word functions built from Spark's own expressions.

A word is a run of characters other than space and the control characters tab
to carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words, without keeping them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def text_places(rows: DataFrame) -> DataFrame:
    """The distinct rows with the hash of their text, ``place``, instead of the text."""
    return rows.withColumn("place", F.xxhash64("text")).drop("text").distinct()


def texts_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """One row of ``rows`` for each of a few ``places``, found by the columns they share; none of these may be null."""
    rows = rows.withColumn("place", F.xxhash64("text"))
    shared = [name for name in places.columns if name in rows.columns]
    return rows.join(F.broadcast(places), shared).dropDuplicates(places.columns)
