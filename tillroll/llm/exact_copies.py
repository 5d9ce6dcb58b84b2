"""Exact copies of texts, with very frequent texts split from the rest.

Texts are equal when identical after lower-casing A to Z only; they are compared by
SHA-256. A group of copies may hold a large share of all rows, so copies are found in
two ways:

- A Misra-Gries summary (Spark's ``approx_top_k``, which subtracts in batches) names
  the digests that may be frequent. Their rows are counted exactly, and the row that
  stays of each is broadcast: at most ``MOST_FREQUENT`` rows. Rows of these groups are
  then decided where they lie, without a shuffle.
- All other digests are shuffled by value, with ids but without texts. What the summary
  misses is decided here, so the result does not depend on it.

Defined results for odd input: a null text equals the empty one. Of equal texts the row
with the largest id stays, a null id counting as smallest; of rows repeated with their id
one stays. An empty table gives an empty result. Other columns pass through
:func:`drop_copies`, whatever their names.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.scratch import written
from tillroll.sources.tables import read_table

MOST_FREQUENT = 1000
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text`` after lower-casing A to Z, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def frequent_groups(rows: DataFrame) -> DataFrame:
    """The most frequent digests of ``rows`` (digest, place), each with its greatest place and its exact size."""
    short = F.xxhash64("digest")
    found = rows.agg(F.expr(f"approx_top_k(xxhash64(digest), {MOST_FREQUENT}, {COUNTERS})").alias("found"))
    candidates = found.select(F.explode("found").alias("found")).filter("found.count > 1").select(F.col("found.item").alias("short"))
    return (
        rows.join(F.broadcast(candidates), short == F.col("short"), "left_semi")
        .groupBy("digest")
        .agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("size"))
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (of the row that stays), group_size, kept, text_sha256."""
    place = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(place.alias("place"), text_digest(F.col("text")).alias("digest")))
    frequent = written(frequent_groups(rows))
    split = rows.join(F.broadcast(frequent), "digest", "left")
    group = W.partitionBy("digest")
    others = split.filter("size is null").withColumns({"last": F.max("place").over(group), "size": F.count(F.lit(1)).over(group)})
    return split.filter("size is not null").unionByName(others).select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("last.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("place.row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    digests = docs.select(F.struct("doc_id").alias("place"), text_digest(F.col("text")).alias("digest"))
    frequent = written(frequent_groups(digests)).select("digest", "last")
    rows = docs.select(F.struct("*").alias("document"), text_digest(F.col("text")).alias("digest"))
    is_last = F.col("last").isNull() | F.col("document.doc_id").eqNullSafe(F.col("last.doc_id"))
    candidates = rows.join(F.broadcast(frequent), "digest", "left").filter(is_last)
    newest = W.partitionBy("digest").orderBy(F.col("document.doc_id").desc_nulls_last())
    return candidates.withColumn("nth", F.row_number().over(newest)).filter("nth = 1").select("document.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its copies."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
