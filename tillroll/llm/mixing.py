"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target number of words. A source whose target exceeds its own
size is repeated: complete passes over all its documents come first, and a
fraction of one more pass fills the rest. For that fraction each document draws
an exponential key, divided by its quality weight, from a hash of its content
(Efraimidis and Spirakis). Documents are taken in key order until their summed
sizes reach the budget, so better documents are likelier and reruns agree.

The running sum is never taken over a whole source. Keys fall into slices; sizes
are summed per slice, and only the slice in which a source's budget ends is
sorted. A source that holds most rows is therefore spread over all tasks. What
decides for a source is one row: its passes, the last key taken, and one closing
document chosen to fill the gap that whole documents leave.

Everything here is a Spark expression.

Defined results for odd input: documents without words take part with size 0. A
null source is a source of its own, after all others. Repeated rows share a key
and are taken or left together. A missing or non-positive quality weight counts as
the smallest weight. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.scratch import written
from tillroll.llm.text import word_count
from tillroll.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
ROWS_PER_SLICE = 2000
LEAST_QUALITY = 0.05
SEED = 20


def text_quality(text: Column) -> Column:
    """Share of a text's characters that are letters, as a sampling weight."""
    value = F.coalesce(text, F.lit(""))
    letters = F.char_length(value) - F.char_length(F.regexp_replace(value, r"\p{L}+", ""))
    return letters / F.greatest(F.char_length(value), F.lit(1))


def _key(doc_id: str, source: str, quality: Column, seed: int) -> Column:
    uniform = (F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source)).bitwiseAND(2**52 - 1) + F.lit(0.5)) / 2**52
    return -F.log(uniform) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(LEAST_QUALITY))


def sampling_keys(docs: DataFrame, doc_id: str, text: str, source: str, quality: Column | None, seed: int) -> DataFrame:
    """One slim row per document: id, source, size in words and exponential key."""
    quality = text_quality(F.col(text)) if quality is None else quality
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        _key(doc_id, source, quality, seed).alias("key"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Add each source's ``target`` to a table of one row per source with its ``source_size``.

    Sources in order of their names (null last) take the weights in turn and share
    the total size. A target stops at ``max_passes`` times the source's size; what
    is cut off goes to the others by weight, again and again. Sorting sources by
    that limit over weight gives the outcome at once: those that stop are a prefix.
    """
    everything = W.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_limit = everything.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, W.unboundedFollowing)
    all_by_limit = by_limit.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    within = F.when(F.col("level") <= F.col("ratio"), F.col("level"))
    ranked = (
        sizes.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.lit(float(max_passes)) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("level", F.first(within, ignorenulls=True).over(all_by_limit))
    )
    return ranked.select(
        "source", "source_size", F.least(F.col("limit"), F.col("level") * F.col("weight")).alias("target")
    )


def mixing_plan(keys: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: target, complete passes, last key taken and closing document."""
    totals = keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    plan = (
        source_targets(totals.drop("rows"), weights, max_passes)
        .join(totals.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .withColumn("slices", F.ceil(F.col("rows") / ROWS_PER_SLICE))
    )
    p, k = plan.alias("p"), keys.alias("k")
    sliced = k.join(p, F.col("k.source").eqNullSafe(F.col("p.source"))).select(
        "k.*", "budget", F.floor((1 - F.exp(-F.col("key"))) * F.col("slices")).alias("slice")
    )
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"), F.first("budget").alias("budget"))
    running = F.sum("slice_size").over(W.partitionBy("source").orderBy("slice"))
    ends = (
        slices.withColumn("reached", running)
        .filter(F.col("reached") > F.col("budget"))
        .groupBy("source")
        .agg(F.min_by(F.struct("slice", (F.col("reached") - F.col("slice_size")).alias("before")), "slice").alias("end"))
    )
    e, s = ends.alias("e"), sliced.alias("s")
    last = (
        s.join(e, F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s.slice") == F.col("e.end.slice")))
        .select("s.*", F.col("e.end.before").alias("before"))
        .withColumn("reached", F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("key", "doc_id")))
    )
    place = F.struct("key", "doc_id")
    fits = F.col("reached") <= F.col("budget")
    cut = last.groupBy("source").agg(
        F.min("slice").alias("end_slice"),
        F.max(F.when(fits, place)).alias("last_taken"),
        (F.first("budget") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before"))).alias("gap"),
    )
    c = cut.alias("c")
    left_over = s.join(c, F.col("s.source").eqNullSafe(F.col("c.source"))).filter(
        (F.col("s.slice") > F.col("end_slice"))
        | ((F.col("s.slice") == F.col("end_slice")) & (F.col("last_taken").isNull() | (F.struct("s.key", "s.doc_id") > F.col("last_taken"))))
    )
    miss = F.abs(F.col("gap") - F.col("size"))
    closing = (
        left_over.filter(miss < F.col("gap"))
        .groupBy("s.source")
        .agg(F.min(F.struct(miss.alias("miss"), F.col("key"), F.col("doc_id"))).alias("closing"))
    )
    c2 = closing.alias("x")
    return (
        p.join(c, F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .join(c2, F.col("p.source").eqNullSafe(F.col("x.source")), "left")
        .select("p.source", "source_size", "target", "passes", "budget", "slices", "end_slice", "last_taken", "closing")
    )


def copies_taken(keys: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the number of times the mix takes each document, by its source's row in ``plan``."""
    k, p = keys.alias("k"), plan.alias("p")
    slice_of = F.floor((1 - F.exp(-F.col("key"))) * F.col("slices"))
    place = F.struct("key", "doc_id")
    in_part = (
        F.when(F.col("budget") <= 0, False)
        .when(F.col("end_slice").isNull(), True)
        .when(slice_of != F.col("end_slice"), slice_of < F.col("end_slice"))
        .otherwise(F.coalesce(place <= F.col("last_taken"), F.lit(False)))
    )
    closes = F.coalesce((F.col("key") == F.col("closing.key")) & F.col("doc_id").eqNullSafe(F.col("closing.doc_id")), F.lit(False))
    return k.join(p, F.col("k.source").eqNullSafe(F.col("p.source"))).select(
        "k.*", "source_size", "target", (F.col("passes") + (in_part | closes).cast("long")).cast("long").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_passes: int = MAX_PASSES,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, copies."""
    keys = written(sampling_keys(docs, doc_id, text, source, quality, seed))
    return copies_taken(keys, written(mixing_plan(keys, weights, max_passes)))


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_passes: int = MAX_PASSES,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """The mix itself: every document repeated as often as it is taken, columns unchanged.

    What is taken depends only on a document and its source's row of the plan, so
    the texts are read a second time but never shuffled.
    """
    plan = written(mixing_plan(written(sampling_keys(docs, doc_id, text, source, quality, seed)), weights, max_passes))
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        _key(doc_id, source, text_quality(F.col(text)) if quality is None else quality, seed).alias("key"),
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return copies_taken(rows, plan).filter("copies > 0").select("row", copies).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table: words taken of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
