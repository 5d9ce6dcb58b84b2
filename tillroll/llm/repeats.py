"""Removing passages that an earlier document already contains.

A passage counts as repeated if at least ``window`` consecutive words also stand in a
document with a smaller id. Matches are found by anchors. Every text is cut into
blocks of half a window, rounded up, from its first word on; any repeated window holds
one of these blocks whole. Blocks are the index, and every run of as many words in
every text is looked up in it. Around the hits, full windows are compared exactly.
Overlapping repeated windows join to maximal repeats, whose words are removed.

Looking up every run means moving one small entry per word. Entries are therefore
packed: tasks send arrays of short hashes to shards, and Spark groups them by shard.
Short hashes only select; a second exchange compares 64-bit hashes of full windows.

Defined results for odd input: null texts and rows without an id stay as they are. Ids
identify texts, so rows that repeat an id lose the same words and never match each
other. Texts shorter than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import WHITE_SPACE
from tillroll.llm.words import Texts, Words, find_words, slices, text_bytes, window_keys, word_keys
from tillroll.sources.tables import read_table

WINDOW = 13
FINDINGS = "part int, ids binary, found binary"
PACKED = "shard int, keys binary, marks binary, ids binary, counts binary"


def _shards(docs: DataFrame) -> int:
    """As many as keep a shard about as large as an input partition."""
    return 2 * max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _pack(shards: int, keys: np.ndarray, text: np.ndarray, marks: np.ndarray, ids: np.ndarray, short: bool) -> pa.RecordBatch:
    """One row per shard with its entries: hash and mark, and how many belong to each document found there.

    Only the ids of documents with an entry in the shard go there, so that a document
    sends no more ids than it has words, however many shards there are.
    """
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    shard, text = shard[order], text[order]
    keys = (keys >> np.uint64(32)).astype(np.uint32) if short else keys
    runs = np.flatnonzero(np.diff(shard * (len(ids) + 1) + text, prepend=-1))
    counts = np.diff(np.append(runs, len(order)))
    counts = counts.astype(np.uint16 if counts.max(initial=0) < 1 << 16 else np.uint32)
    edges = np.searchsorted(shard, np.arange(shards + 1))
    run_edges = np.searchsorted(runs, edges)
    used = np.flatnonzero(np.diff(edges))
    cut = lambda x, at: pa.array([x[at[i] : at[i + 1]].tobytes() for i in used], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), cut(keys[order], edges), cut(marks[order], edges), cut(ids[text[runs]], run_edges), cut(counts, run_edges)],
        ["shard", "keys", "marks", "ids", "counts"],
    )


def _unpack(table: pa.Table, key: type, mark: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a shard: hashes, document ids and marks."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), key)
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), mark)
    documents = []
    for ids, counts in zip(table["ids"].to_pylist(), table["counts"].to_pylist()):
        ids = np.frombuffer(ids, np.int64)
        documents.append(np.repeat(ids, np.frombuffer(counts, np.uint16 if len(counts) == 2 * len(ids) else np.uint32)))
    return keys, np.concatenate(documents), marks


def _by_part(documents: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """A shard's findings, packed in one row for each of ``parts`` groups of documents."""
    part = documents % parts
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(edges))
    cut = lambda x: pa.array([x[edges[i] : edges[i + 1]].tobytes() for i in used], pa.binary())
    return pa.table({"part": pa.array(used, pa.int32()), "ids": cut(documents[order]), "found": cut(values[order])})


def _by_document(packed: DataFrame, kind: type) -> DataFrame:
    """One row per document with all that the shards found for it."""

    def gather(part: pa.Table) -> pa.Table:
        documents = np.frombuffer(b"".join(part["ids"].to_pylist()), np.int64)
        values = np.frombuffer(b"".join(part["found"].to_pylist()), kind)
        order, starts = _groups(documents)
        rows = [x.tobytes() for x in np.split(values[order], starts[1:])]
        return pa.table({"doc_id": pa.array(documents[order][starts], pa.int64()), "found": pa.array(rows, pa.binary())})

    return packed.groupBy("part").applyInArrow(gather, "doc_id long, found binary")


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each group starts."""
    order = np.argsort(keys)
    found = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))


def _each_slice(batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch, Texts, Words], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch.column("text"), 4 << 20):
            part = batch.slice(rows.start, rows.stop - rows.start)
            texts = text_bytes(part.column("text"))
            yield work(part, texts, find_words(texts))


def _anchor_hits(docs: DataFrame, block: int, shards: int) -> DataFrame:
    """Per document the short hashes of runs that equal a block of one document and a run of another."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(part: pa.RecordBatch, texts: Texts, words: Words) -> pa.RecordBatch:
            keys, first = window_keys(word_keys(texts, words), words, block)
            text = np.searchsorted(words.first, first, "right") - 1
            is_block = ((first - words.first[text]) % block == 0).astype(np.uint8)
            return _pack(shards, keys, text, is_block, part.column("doc_id").to_numpy(), short=True)

        yield from _each_slice(batches, entries)

    def match(shard: pa.Table) -> pa.Table:
        keys, documents, is_block = _unpack(shard, np.uint32, np.uint8)
        order, starts = _groups(keys)
        documents, is_block = documents[order], is_block[order]
        shared = np.minimum.reduceat(documents, starts) != np.maximum.reduceat(documents, starts)
        hit = np.repeat(shared & (np.maximum.reduceat(is_block, starts) > 0), np.diff(np.append(starts, len(keys))))
        return _by_part(documents[hit], keys[order][hit], shards)

    found = docs.mapInArrow(look_up, PACKED).groupBy("shard").applyInArrow(match, FINDINGS)
    return _by_document(found, np.uint32)


def _repeated_windows(docs: DataFrame, hits: DataFrame, window: int, block: int, shards: int) -> DataFrame:
    """Per document the positions of windows that also stand in a document with a smaller id.

    The join keeps documents without hits, and all columns, so that its shuffle of the
    texts is the one that :func:`cut_repeats` needs again.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(part: pa.RecordBatch, texts: Texts, words: Words) -> pa.RecordBatch:
            keys = word_keys(texts, words)
            runs, first = window_keys(keys, words, block)
            text = np.searchsorted(words.first, first, "right") - 1
            found = [np.frombuffer(x, np.uint32).astype(np.uint64) for x in part.column("found").to_pylist()]
            wanted = np.concatenate([x | np.uint64(i << 32) for i, x in enumerate(found)])
            near = np.zeros(len(keys) + 1, np.int64)
            near[first[np.isin((runs >> np.uint64(32)) | (text.astype(np.uint64) << np.uint64(32)), wanted)] + 1] = 1
            near = np.cumsum(near)
            whole, start = window_keys(keys, words, window)
            chosen = near[start + window - block + 1] > near[start]
            whole, start = whole[chosen], start[chosen]
            text = np.searchsorted(words.first, start, "right") - 1
            return _pack(shards, whole, text, (start - words.first[text]).astype(np.uint32), part.column("doc_id").to_numpy(), short=False)

        yield from _each_slice((batch.filter(pc.is_valid(batch.column("found"))) for batch in batches), entries)

    def compare(shard: pa.Table) -> pa.Table:
        keys, documents, positions = _unpack(shard, np.uint64, np.uint32)
        order, starts = _groups(keys)
        documents, positions = documents[order], positions[order]
        earliest = np.repeat(np.minimum.reduceat(documents, starts), np.diff(np.append(starts, len(keys))))
        later = documents > earliest
        return _by_part(documents[later], positions[later], shards)

    packed = docs.join(hits, "doc_id", "left").mapInArrow(candidates, PACKED)
    return _by_document(packed.groupBy("shard").applyInArrow(compare, FINDINGS), np.uint32)


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated words cut from ``text``, and a struct ``repeats`` of n_words and n_removed added."""
    block = (window + 1) // 2
    others = [name for name in docs.columns if name not in (doc_id, text)]
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        *([F.struct(*[F.col(f"`{name}`") for name in others]).alias("others")] if others else []),
    )
    shards = _shards(docs)
    plain = rows.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    removed = _repeated_windows(rows, _anchor_hits(plain, block, shards), window, block, shards)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(column: pa.Array, found: pa.Array) -> pa.Array:
        parts = []
        for rows in slices(column):
            texts = text_bytes(column[rows])
            words = find_words(texts)
            change = np.zeros(len(words.starts) + window + 1, np.int64)
            for first, x in zip(words.first, found[rows].to_pylist()):
                if x:
                    at = first + np.frombuffer(x, np.uint32)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
            gone = np.cumsum(change)[: len(words.starts)] > 0
            stops = np.minimum(np.append(words.starts[1:], len(texts.data)), np.repeat(texts.offsets[1:], np.diff(words.first)))
            edge = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(edge, words.starts[gone], 1)
            np.add.at(edge, stops[gone], -1)
            keep = np.cumsum(edge)[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
            left = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[keep])])
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            parts.append(pa.StructArray.from_arrays(
                [left.cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)], ["text", "n_words", "n_removed"]
            ))
        kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    done = rows.join(removed, "doc_id", "left").withColumn("cut", cut(F.col("text"), F.col("found")))
    columns = {doc_id: F.col("doc_id").cast(docs.schema[doc_id].dataType), text: F.when(F.col("text").isNotNull(), F.col("cut.text"))}
    return done.select(
        *[(columns[name] if name in columns else F.col(f"others.`{name}`")).alias(name) for name in docs.columns],
        F.struct("cut.n_words", "cut.n_removed").alias("repeats"),
    )


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated words cut from ``text``; same columns and rows."""
    found = cut_repeats(docs, doc_id, text, window)
    return found.toDF(*docs.columns, "words cut from the text").drop("words cut from the text")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses, and a digest of the words it keeps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return cut_repeats(docs).select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))
