"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its runs of five words, weighted by one plus the logarithm
of their number. Every run sends out points of a Poisson process whose rate is its
weight; each point falls on one of the signature's places, which keeps the earliest
arrival. A run stops when its next point would come too late for any place. Two
signatures agree in a place with the probability Jaccard similarity of the documents.
A shorter signature in which every run weighs the same is added, so that texts are also
found whose runs agree but not how often each occurs.

Documents with the same words are one text from the start. Signatures are cut into
bands, and texts that share a band are candidates. They are not compared pair by
pair: in each bucket all texts are first compared with the most typical one, the text
that shares most bands with others. Where a bucket still holds texts of different
classes, each is reduced to its difference from the typical text. Two texts can only be
alike if these differences have much in common, so only texts whose differences meet in
their first runs are compared (a prefix filter, which loses no link). Links are verified
on the exact sets: at least ``similarity`` of the runs in either text must be common.
Classes are the connected components of these links.

Defined results for odd input: a text of one to four words is one run; a text without
words, or null, is alike to none. Rows that repeat an id share a class. Rows without
an id have none and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.scratch import written
from tillroll.llm.words import Words, find_words, mix, slices, text_bytes, window_keys, word_keys
from tillroll.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BAND_ROWS = 5
WEIGHTED_BANDS = 30
PLAIN_BANDS = 15
BANDS = WEIGHTED_BANDS + PLAIN_BANDS
# Two texts at the limit agree in fewer places of the plain signature about once in ten million.
PLAUSIBLE = SIMILARITY - 0.3
_SALT = 0xD1B54A32D192ED03


def shingle_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number, 64-bit key and how often it occurs there."""
    texts = text_bytes(column)
    words = find_words(texts)
    keys = word_keys(texts, words)
    shingles, first = window_keys(keys, words, SHINGLE)
    text = np.searchsorted(words.first, first, "right") - 1
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE)):
        own = keys[words.first[i] : words.first[i + 1]]
        whole, _ = window_keys(own, Words(own, own, np.array([0, len(own)])), len(own))
        shingles, text = np.append(shingles, whole), np.append(text, i)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    return text[starts], shingles[starts], np.diff(np.append(starts, len(order)))


def signatures(texts: int, text: np.ndarray, keys: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` shingle keys per text; zeros for a text without shingles."""
    earliest = np.full(texts * places, np.inf)
    chosen = np.zeros(texts * places, np.uint64)
    latest = np.full(texts, np.inf)
    weight = 1 + np.log(counts)
    time, turn = np.zeros(len(keys)), 0
    while len(keys):
        turn += 1
        draw = mix(keys + np.uint64(_SALT * turn % 2**64))
        time = time - np.log(((draw >> np.uint64(12)) + 0.5) / 2.0**52) / weight
        place = text * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        useful = np.flatnonzero(time < earliest[place])
        order = useful[np.argsort(-time[useful], kind="stable")]
        earliest[place[order]] = time[order]  # of several, the last and so the earliest stays
        chosen[place[order]] = keys[order]
        active = np.flatnonzero(np.bincount(text, minlength=texts))
        latest[active] = earliest.reshape(texts, places)[active].max(axis=1)
        going = time < latest[text]
        text, keys, weight, time = text[going], keys[going], weight[going], time[going]
    return chosen.reshape(texts, places)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) with words: a 128-bit key of its words, its bands and a short plain signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column("text")):
                column = batch.column("text")[rows]
                texts = text_bytes(column)
                words = find_words(texts)
                keys = word_keys(texts, words)
                filled = np.flatnonzero(np.diff(words.first))
                if not len(filled):
                    continue
                place = np.arange(len(keys), dtype=np.uint64) - np.repeat(words.first[:-1], np.diff(words.first)).astype(np.uint64)
                whole = [np.add.reduceat(mix(keys ^ mix(place * np.uint64(_SALT) + np.uint64(i))), words.first[filled]) for i in (1, 2)]
                text, shingles, counts = shingle_keys(column)
                found = np.hstack([
                    signatures(len(column), text, shingles, repeats, bands * BAND_ROWS)
                    for repeats, bands in ((counts, WEIGHTED_BANDS), (np.ones_like(counts), PLAIN_BANDS))
                ])[filled]
                bands = np.zeros((len(filled), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(_SALT) + found[:, i::BAND_ROWS])
                bands = (bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                short = (mix(found[:, WEIGHTED_BANDS * BAND_ROWS :]) & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows].take(pa.array(filled)),
                        pa.array(whole[0].view(np.int64)),
                        pa.array(whole[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
                        pa.array([row.tobytes() for row in short], pa.binary()),
                    ],
                    ["doc_id", "key1", "key2", "bands", "signature"],
                )

    return docs.mapInArrow(sketch, "doc_id long, key1 long, key2 long, bands array<long>, signature binary")


def agreement(a: Column, b: Column) -> Column:
    """Share of places in which two short signatures agree."""

    @F.arrow_udf("double")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pa.array((left == right).mean(axis=1) if len(left) else np.zeros(0))

    return agree(a, b)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Sorted distinct shingles of the documents whose doc_id is in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column("text")):
                column = batch.column("text")[rows]
                text, keys, _ = shingle_keys(column)
                edges = np.searchsorted(text, np.arange(len(column) + 1))
                sets = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], sets], ["doc_id", "shingles"])

    wanted = docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return written(wanted.mapInArrow(collect, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))


def verified_links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose exact shingle sets are at least ``similarity`` alike."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    alike = common >= similarity * (F.size("of_a") + F.size("of_b") - common)
    return pairs.join(left, "a").join(right, "b").filter(alike).select("a", "b")


def pairs_by_difference(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different classes under one hub that may be alike, judged by how each differs from the hub.

    ``members`` has hub, doc_id, class and far: whether the text is of another class than
    its hub. Texts x and y are alike if their sets differ in at most
    (1 - similarity) / (1 + similarity) of their summed sizes. What x and y have in
    common in their differences from the hub must then reach a minimum, and so must
    what is left of either difference from the first common shingle on. Shingles that
    the hub lacks come first, as few texts share them.
    """
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("of_hub"))
    differing = members.join(hubs, "hub").join(sets, "doc_id").select(
        "hub", "doc_id", "class", "far", F.size("shingles").alias("size"),
        F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles")).alias("difference"),
    )
    slack, size, of = (1 - similarity) / (1 + similarity), F.col("size"), F.size("difference")
    reach = F.floor(size * (1 - similarity) / similarity + 1e-6).cast("int") + 1
    parts = written(
        differing.select(
            "hub", "doc_id", "class", "far", of.alias("of"), (of - size * slack).alias("need"), F.posexplode(F.slice("difference", 1, reach))
        )
        .select("hub", "doc_id", "class", "far", "need", (F.col("of") - F.col("pos")).alias("left"), F.col("col").alias("shingle"))
    )
    a, b = parts.filter("far").alias("a"), parts.alias("b")
    same = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") != F.col("b.class"))
    enough = 2 * F.least("a.left", "b.left") >= F.col("a.need") + F.col("b.need") - 1e-6
    low, high = F.least("a.doc_id", "b.doc_id"), F.greatest("a.doc_id", "b.doc_id")
    return a.join(b, same & enough).select(low.alias("a"), high.alias("b")).distinct()


def _buckets(texts: DataFrame) -> DataFrame:
    """Texts that share a band with another: band, doc_id and the bucket's hub, its most typical text."""
    members = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = written(members.join(shared, "band"))
    typical = members.groupBy("doc_id").agg(F.sum("size").alias("shared"))
    hubs = members.join(typical, "doc_id").groupBy("band").agg((-F.max(F.struct("shared", -F.col("doc_id")))["col2"]).alias("hub"))
    return written(members.join(hubs, "band").select("band", "doc_id", "hub"))


def _undecided(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes beside the hub: hub, doc_id, class, far."""
    classed = buckets.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("class", F.coalesce("component", "doc_id"))
    is_hub = F.col("doc_id") == F.col("hub")
    others = F.when(~is_hub, F.col("class"))
    mixed = classed.groupBy("band").agg(
        F.min(others).alias("low"), F.max(others).alias("high"), F.max(F.when(is_hub, F.col("class"))).alias("hub_class")
    )
    members = classed.filter(~is_hub).join(mixed.filter("low != high").select("band", "hub_class"), "band")
    return written(members.select("hub", "doc_id", "class", (F.col("class") != F.col("hub_class")).alias("far")).distinct())


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` that has an id: doc_id and class_id, the smallest id of its class."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    sketches = written(sketch_documents(docs))
    texts = written(
        sketches.groupBy("key1", "key2").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")
        )
    )
    buckets = _buckets(texts)
    short = texts.select("doc_id", "signature")
    with_hub = written(
        buckets.filter("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
        .join(short.select(F.col("doc_id").alias("a"), F.col("signature").alias("of_a")), "a")
        .join(short.select(F.col("doc_id").alias("b"), F.col("signature").alias("of_b")), "b")
        .filter(agreement(F.col("of_a"), F.col("of_b")) >= similarity - (SIMILARITY - PLAUSIBLE))
        .select("a", "b")
    )
    compared = with_hub.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = written(verified_links(with_hub, shingle_sets(docs, compared), similarity))
    members = _undecided(buckets, connected_components(links))
    sets = shingle_sets(docs, members.select(F.explode(F.array("doc_id", "hub")).alias("doc_id")))
    pairs = written(pairs_by_difference(members, sets, similarity))
    classes = connected_components(links.union(verified_links(pairs, sets, similarity)))
    first = texts.select("key1", "key2", F.col("doc_id").alias("node")).join(classes, "node", "left")
    first = first.select("key1", "key2", F.coalesce("component", "node").alias("class_id"))
    classed = sketches.join(first, ["key1", "key2"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(classed, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of smallest id of every class; columns unchanged."""
    classes = near_duplicate_classes(docs, doc_id, text, similarity)
    gone = written(classes.filter("doc_id != class_id").select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
