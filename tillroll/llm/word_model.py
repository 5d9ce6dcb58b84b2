"""Text probabilities from a hierarchical Pitman-Yor model of words.

Every word is a restaurant whose customers are the words seen after it. Its parent is
shared by all words that end in the same two bytes (hashed to 255 classes), which tells
languages and word forms apart where a word is rare; all classes share one root.
Customers sit at tables by the Chinese restaurant process, and each table is a customer
of the parent. Tables are sampled by Gibbs sweeps, and probabilities follow from the
average tables of the last ones. The root knows all training words and one unknown word,
which takes the mass of new tables. After every word, the probabilities of all words sum to 1.

Neither pairs of words nor restaurants fit one machine. Tasks send packed pair counts to
shards by hash of the second word, so a shard sees all tables of its words. There, tables
are sampled with the size of each restaurant estimated from the shard's own share of it.
The resulting customers and tables of every restaurant are summed in a shuffled table,
which returns them to the shards that hold the restaurant. A last exchange scores: from the
same seed, shards repeat the very seating that was summed. A shard is seated in ``PARTS``,
and only the pairs of one are unpacked at a time.

Words that make up at least 1 / ``FREQUENT`` of all tokens, of which there can be only
that many, would fill a shard. Their pairs are spread over all shards instead, and their
probabilities by class are computed once. The most frequent pairs are scored where they
stand.

Defined results for odd input: a null text is an empty one, whose only token is the
end. Without training texts every token is unknown. Repeated rows count as often as
they stand in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import written
from tillroll.llm.words import find_words, mix, running_hash, slices, text_bytes
from tillroll.sources.tables import read_table

CLASSES = 256
DISCOUNT = 0.75
STRENGTH = 1.0
FREQUENT = 2000
FREQUENT_PAIRS = 20_000
BURN_IN = 3
SAMPLES = 4
SHARD_TOKENS = 4_000_000
PARTS = 8
HELD_PAIRS = 1_500_000
BLOCK = 12  # a block is this part of the customers seated before it
SLICE = 4 << 20
END = np.uint64(0x5D2A9C41E7B3F086)
PACKED = {"high": np.uint32, "low": np.uint16, "before_high": np.uint32, "before_low": np.uint16, "ending": np.uint8, "texts_high": np.uint16, "texts": np.uint16, "counts": np.uint32}
ENTRIES = f"shard int, part int, {', '.join(f'{name} binary' for name in PACKED)}, slice long, done binary"
SEATED = "home int, shard int, contexts binary, customers binary, tables binary, found array<struct<word: long, context: long, customers: long, tables: long, seen: long>>"
MEASURES = 4  # tokens, known tokens, sum of log10(count + 1), log10 probability
TEXT_SUMS = np.dtype([("text", np.uint32), ("sums", np.float32, MEASURES - 1)])


class Classes(NamedTuple):
    """Customers and tables of each class restaurant, and the number of different words."""

    customers: np.ndarray
    tables: np.ndarray
    words: float


class FrequentWords(NamedTuple):
    """Sorted word keys, and for each log10(count + 1) and its probability by class."""

    keys: np.ndarray
    counted: np.ndarray
    chances: np.ndarray


class FrequentPairs(NamedTuple):
    """Sorted pair keys, and for each its word, context, customers, its word's log10(count + 1) and its own log10 probability."""

    keys: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    customers: np.ndarray
    counted: np.ndarray
    scores: np.ndarray


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts, words and ends: the 48-bit key, the context and the text.

    A context is the key of the token before, with its class in the low byte.
    """
    texts = text_bytes(column)
    words = find_words(texts)
    hashed = running_hash(texts, fold_case=True)
    number = words.text_of_word()
    keys = np.full(len(number) + len(column) + 1, END)
    place = np.arange(len(number)) + number + 1
    keys[place] = hashed.of(words.starts, words.ends)
    keys >>= np.uint64(16)
    contexts = keys << np.uint64(8)
    contexts[place] |= hashed.of(np.maximum(words.starts, words.ends - 2), words.ends) % np.uint64(CLASSES - 1) + np.uint64(1)
    text = np.repeat(np.arange(len(column)), np.diff(words.first) + 1)
    return keys[1:], contexts[:-1], text


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(words + mix(contexts))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by ``keys``, and where in it a new combination begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, np.flatnonzero(new)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def open_tables(customers: np.ndarray, odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that the ``customers`` of each word open; ``odds`` weigh a new table against one customer.

    The first customers are seated one by one, later ones in blocks that grow with the
    number seated, so that the chance hardly changes within a block.
    """
    customers = np.rint(customers).astype(np.int64)
    tables = np.minimum(customers, 1).astype(float)
    seated, j = np.flatnonzero(customers > 1), 1
    while len(seated):
        block = max(1, j // BLOCK)
        chance = odds[seated] / (odds[seated] + j + (block - 1) / 2 - DISCOUNT * tables[seated])
        if block == 1:
            tables[seated] += rng.random(len(seated)) < chance
        else:
            tables[seated] += rng.binomial(np.minimum(block, customers[seated] - j), chance)
        j += block
        seated = seated[customers[seated] > j]
    return tables


def class_chances(customers: np.ndarray, tables: np.ndarray, of_word: np.ndarray, ending: np.ndarray, classes: Classes) -> np.ndarray:
    """Probability of each word in a class, given its customers and tables there and its tables in all classes."""
    root = np.where(of_word > 0, of_word - DISCOUNT, STRENGTH + DISCOUNT * classes.words) / (STRENGTH + classes.tables.sum())
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * classes.tables[ending]) * root) / (STRENGTH + classes.customers[ending])


def seat_classes(
    customers: np.ndarray, tables: np.ndarray, word: np.ndarray, ending: np.ndarray, classes: Classes, rng: np.random.Generator
) -> np.ndarray:
    """One sweep over the tables of each (word, class)."""
    new = STRENGTH + DISCOUNT * classes.tables[ending]
    elsewhere = np.bincount(word, tables)[word] - tables
    return open_tables(customers, new * (elsewhere + DISCOUNT) / (STRENGTH + classes.tables.sum()), rng)


class Seating(NamedTuple):
    """Tables of each pair, and sorted (word, class) keys with their customers and tables, all summed over the samples."""

    tables: np.ndarray
    keys: np.ndarray
    class_customers: np.ndarray
    class_tables: np.ndarray


def seat_pairs(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, often: np.ndarray, shards: int, seed: int) -> Seating:
    """Gibbs sweeps over the tables of a shard's distinct pairs; equal pairs and seeds give equal tables.

    The sizes of restaurants are estimated: a shard holds all pairs of words that are not
    ``often``, and of everything else one part in ``shards``.
    """
    rng = np.random.default_rng(seed)
    keys, first, group = np.unique(words << np.uint64(8) | contexts & np.uint64(255), return_index=True, return_inverse=True)
    _, word = np.unique(words[first], return_inverse=True)
    ending = (contexts[first] & np.uint64(255)).astype(np.int64)
    _, context = np.unique(contexts, return_inverse=True)
    part = np.where(often[first], 1 / shards, 1.0)
    tables = np.minimum(counts, 1).astype(float)
    above = np.ones(len(first))
    sums = np.zeros(len(words)), np.zeros(len(first)), np.zeros(len(first))
    for sweep in range(-BURN_IN, SAMPLES):
        customers = np.bincount(group, tables, len(first)) / part
        classes = Classes(*[shards * np.bincount(ending, x * part, CLASSES) for x in (customers, above)], 0)
        chance = class_chances(customers, above, np.bincount(word, above)[word], ending, classes)
        size = tables + shards * (np.bincount(context, tables)[context] - tables)
        tables = open_tables(counts, (STRENGTH + DISCOUNT * size) * chance[group], rng)
        customers = np.bincount(group, tables, len(first))
        above = seat_classes(customers / part, np.minimum(above, customers / part), word, ending, classes, rng)
        if sweep >= 0:
            for total, x in zip(sums, (tables, customers, above)):
                total += x
    return Seating(sums[0], keys, sums[1], sums[2])


def pair_chances(
    words: np.ndarray, contexts: np.ndarray, counts: np.ndarray, seating: Seating, inside: np.ndarray, opened: np.ndarray,
    classes: Classes, often: np.ndarray, chances: np.ndarray,
) -> np.ndarray:
    """Each pair's probability; count 0 means not seen in training, and the seating has the seen pairs in order.

    ``inside`` and ``opened`` are the customers and tables in each pair's context, and
    ``chances`` the probability in the class of words that are ``often``.
    """
    tables = np.zeros(len(words))
    tables[counts > 0] = seating.tables / SAMPLES
    at, here = find(seating.keys, words << np.uint64(8) | contexts & np.uint64(255))
    lower, upper = (np.where(here, x[at], 0) / SAMPLES if len(x) else tables for x in (seating.class_customers, seating.class_tables))
    known, word = np.unique(seating.keys >> np.uint64(8), return_inverse=True)
    of_word = np.bincount(word, seating.class_tables, len(known)) / SAMPLES
    at, here = find(known, words)
    of_word = np.where(here, of_word[at], 0) if len(known) else tables
    chance = class_chances(lower, upper, of_word, (contexts & np.uint64(255)).astype(np.int64), classes)
    chance = np.where(often, chances, chance)
    return (counts - DISCOUNT * tables + (STRENGTH + DISCOUNT * opened) * chance) / (STRENGTH + inside)


def _shard_of(words: np.ndarray, contexts: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """By word; pairs of frequent words are spread by both. The parts of shard ``i`` are numbered from ``i * PARTS``."""
    keys = np.where(find(frequent, words)[1], pair_keys(words, contexts), mix(words))
    return (keys % np.uint64(shards * PARTS)).astype(np.int64)


def _rows(shard: np.ndarray, words: np.ndarray, contexts: np.ndarray, texts: np.ndarray, counts: np.ndarray, number: int, done: np.ndarray) -> pa.RecordBatch:
    """One row per part of a shard with its entries; the first also carries what is already summed."""
    order = np.argsort(shard, kind="stable")
    used, edges = np.unique(shard[order], return_index=True)
    used = used if len(used) else np.zeros(1, np.int64)
    edges = np.append(edges, len(order)) if len(edges) else np.zeros(2, np.int64)
    words, contexts = words[order], contexts[order]
    columns = [words >> np.uint64(16), words, contexts >> np.uint64(24), contexts >> np.uint64(8), contexts, texts[order] >> 16, texts[order], counts[order]]
    columns = [x.astype(kind) for x, kind in zip(columns, PACKED.values())]
    packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in columns]
    sums = [done.tobytes()] + [b""] * (len(used) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(used // PARTS, pa.int32()), pa.array(used % PARTS, pa.int32()), *packed, pa.array([number] * len(used), pa.int64()), pa.array(sums, pa.binary())],
        ["shard", "part", *PACKED, "slice", "done"],
    )


def _joined(shard: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(shard[name].to_pylist()), kind)


def _pairs(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    high, low, before_high, before_low, ending = (_joined(shard, n, PACKED[n]).astype(np.uint64) for n in list(PACKED)[:5])
    return high << np.uint64(16) | low, before_high << np.uint64(24) | before_low << np.uint64(8) | ending


def _by_text(rows: np.ndarray) -> np.ndarray:
    """Sums of rows with the same text, whose number is the first column."""
    texts, at = np.unique(rows[:, 0], return_inverse=True)
    return np.column_stack([texts, *(np.bincount(at, x, len(texts)) for x in rows[:, 1:].T)])


def _part(shard: pa.Table, number: int) -> pa.Table:
    return shard.filter(pc.equal(shard["part"], number))


def find_frequent(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of tokens, and sorted keys of the words that make up a large part of them.

    A word with such a part of all tokens has it in some slice too, so a slice sends only those.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column(0), SLICE):
                words, counts = np.unique(tokens_of(batch.column(0)[rows])[0], return_counts=True)
                often = counts * FREQUENT >= counts.sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words[often].view(np.int64), -1)), pa.array(np.append(counts[often], counts.sum()))], ["word", "n"]
                )

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).persist()
    try:
        tokens = counted.filter("word = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        found = counted.filter((F.col("word") >= 0) & (F.col("n") * FREQUENT >= tokens)).select("word").toPandas()
    finally:
        counted.unpersist()
    return tokens, np.sort(found["word"].to_numpy(np.int64)).view(np.uint64)


def seat_words(docs: DataFrame, tokens: int, frequent: np.ndarray, shards: int) -> DataFrame:
    """Per shard, the customers and tables that its pairs add to each context, and sums over classes and frequent words."""

    def packed_pairs(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, contexts, counts = map(np.concatenate, zip(*held))
        order, starts = _distinct(words, contexts)
        counts = _sums(counts[order], starts)
        words, contexts = words[order[starts]], contexts[order[starts]]
        return _rows(_shard_of(words, contexts, frequent, shards), words, contexts, np.zeros(len(words), np.int64), counts, 0, np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
            for rows in slices(batch.column("text"), SLICE):
                words, contexts, text = tokens_of(batch.column("text")[rows])
                order, starts = _distinct(words, contexts)
                counts = _sums(learn[rows][text[order]], starts)
                held.append((words[order[starts]], contexts[order[starts]], counts))
                if sum(len(x[0]) for x in held) >= HELD_PAIRS:
                    yield packed_pairs(held)
                    held = []
        if held:
            yield packed_pairs(held)

    def seat_part(number: int, part: pa.Table) -> tuple[list[np.ndarray], list[tuple]]:
        """The part's contexts with their customers and tables, and what it found about classes and frequent words."""
        words, contexts = _pairs(part)
        counts = _joined(part, "counts", np.uint32).astype(np.int64)
        order, starts = _distinct(words, contexts)
        counts = _sums(counts[order], starts)
        words, contexts = words[order[starts]], contexts[order[starts]]
        seen = np.flatnonzero(counts)
        w, c, n = words[seen], contexts[seen], counts[seen]
        often = find(frequent, w)[1]
        seating = seat_pairs(w, c, n, often, shards * PARTS, number)
        tables = np.zeros(len(words))
        tables[seen] = seating.tables
        rare = ~find(frequent, seating.keys >> np.uint64(8))[1]
        ending = (seating.keys[rare] & np.uint64(255)).astype(np.int64)
        lower, upper = (np.bincount(ending, x[rare], CLASSES) for x in (seating.class_customers, seating.class_tables))
        size = np.zeros(CLASSES)
        size[0] = len(np.unique(w[~often]))
        found = list(zip([-1] * CLASSES, range(CLASSES), lower, upper, size))
        ending = (c[often] & np.uint64(255)).astype(np.int64)
        order, starts = _distinct(w[often], ending)
        at = order[starts]
        found += zip(w[often][at], ending[at], _sums(seating.tables[often][order], starts), np.zeros(len(at)), _sums(n[often][order], starts))
        hot = often & (n * FREQUENT_PAIRS >= tokens)
        found += zip(w[hot], c[hot], n[hot], seating.tables[hot], n[hot])
        context, at = np.unique(contexts, return_inverse=True)
        return [context, *(np.bincount(at, x, len(context)).astype(np.uint32) for x in (counts, tables))], found

    def seat(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        parts = [seat_part(number * PARTS + i, _part(shard, i)) for i in range(PARTS)]
        every = np.concatenate([sums[0] for sums, _ in parts])
        context, at = np.unique(every, return_inverse=True)
        sums = [np.bincount(at, np.concatenate([x[i] for x, _ in parts]), len(context)).astype(np.uint32) for i in (1, 2)]
        found = [x for _, part_found in parts for x in part_found]
        home = (mix(context) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        used, edges = np.unique(home[order], return_index=True)
        edges = np.append(edges, len(order))
        packed = [pa.array([x[order][a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (context, *sums)]
        names = ("word", "context", "customers", "tables", "seen")
        structs = [[dict(zip(names, map(int, x))) for x in found]] + [[]] * (len(used) - 1)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
        return pa.table([pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int32()), *packed, pa.array(structs[:len(used)], kind)],
                        ["home", "shard", "contexts", "customers", "tables", "found"])

    return docs.select("text", "learn").mapInArrow(count, ENTRIES).groupBy("shard").applyInArrow(seat, SEATED)


def context_sizes(seated: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Customers and mean tables of a few contexts, given by sorted keys."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, here = find(wanted, _joined(batch, "contexts", np.uint64))
            sums = [np.bincount(at[here], _joined(batch, x, np.uint32)[here], len(wanted)).astype(np.int64) for x in ("customers", "tables")]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), *map(pa.array, sums)], ["at", "customers", "tables"])

    if not len(wanted):
        return np.zeros(0), np.zeros(0)
    picked = seated.select("contexts", "customers", "tables").mapInArrow(pick, "at long, customers long, tables long")
    sums = picked.groupBy("at").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).orderBy("at").toPandas()
    return sums["customers"].to_numpy(float), sums["tables"].to_numpy(float) / SAMPLES


def train_words(seated: DataFrame, frequent: np.ndarray) -> tuple[Classes, FrequentWords, FrequentPairs]:
    """Class restaurants, and what is known of frequent words and pairs."""
    found = seated.select(F.explode("found").alias("x")).select("x.*").groupBy("word", "context").agg(
        *[F.sum(x).alias(x) for x in ("customers", "tables", "seen")]
    ).toPandas().astype(np.int64)
    rare = found[found["word"] < 0].set_index("context").reindex(range(CLASSES), fill_value=0)
    of_word = found[(found["word"] >= 0) & (found["context"] < CLASSES)]
    row = np.searchsorted(frequent, of_word["word"].to_numpy().view(np.uint64))
    customers, seen = np.zeros((len(frequent), CLASSES)), np.bincount(row, of_word["seen"], len(frequent))
    customers[row, of_word["context"]] = of_word["customers"] / SAMPLES
    word, ending = (x.ravel() for x in np.indices(customers.shape))
    tables, mean = np.minimum(customers, 1).ravel(), np.zeros(customers.size)
    rng = np.random.default_rng(0)

    def classes(tables: np.ndarray) -> Classes:
        return Classes(
            rare["customers"].to_numpy(float) / SAMPLES + customers.sum(axis=0),
            rare["tables"].to_numpy(float) / SAMPLES + np.bincount(ending, tables, CLASSES),
            float(rare["seen"].sum() + len(frequent)),
        )

    for sweep in range(BURN_IN + SAMPLES if len(frequent) else 0):
        tables = seat_classes(customers.ravel(), tables, word, ending, classes(tables), rng)
        mean += tables / SAMPLES if sweep >= BURN_IN else 0
    chances = class_chances(customers.ravel(), mean, np.bincount(word, mean, len(frequent))[word], ending, classes(mean))
    words = FrequentWords(frequent, np.log10(seen + 1), chances.reshape(customers.shape))

    hot = found[found["context"] >= CLASSES]
    key, context = (hot[x].to_numpy().view(np.uint64) for x in ("word", "context"))
    wanted, at = np.unique(context, return_inverse=True)
    inside, opened = (x[at] for x in context_sizes(seated, wanted))
    row = np.searchsorted(frequent, key)
    chance = words.chances[row, (context & np.uint64(255)).astype(np.int64)]
    score = (hot["customers"] - DISCOUNT / SAMPLES * hot["tables"]).to_numpy() + (STRENGTH + DISCOUNT * opened) * chance
    keys = pair_keys(key, context)
    order = np.argsort(keys)
    known = [x[order] for x in (keys, key, context, hot["customers"].to_numpy())]
    return classes(mean), words, FrequentPairs(*known, words.counted[row][order], np.log10(score / (STRENGTH + inside))[order])


def context_totals(seated: DataFrame) -> DataFrame:
    """Customers and tables of every context, sent to each shard that has it, as entries without a slice."""

    def total(rows: pa.Table) -> pa.Table:
        contexts, at = np.unique(_joined(rows, "contexts", np.uint64), return_inverse=True)
        sums = [np.bincount(at, _joined(rows, x, np.uint32), len(contexts)).astype(np.float32)[at] for x in ("customers", "tables")]
        edges = np.cumsum([0, *(len(x) // 8 for x in rows["contexts"].to_pylist())])
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in sums]
        return pa.table([rows["shard"], rows["contexts"], *packed], ["shard", "done", "counts", "texts"])

    totals = seated.groupBy("home").applyInArrow(total, "shard int, done binary, counts binary, texts binary")
    empty = [F.lit(None).cast("binary").alias(x) for x in list(PACKED)[:6]]
    return totals.select("shard", F.lit(None).cast("int").alias("part"), *empty, "texts", "counts", F.lit(None).cast("long").alias("slice"), "done")


def score_words(docs: DataFrame, totals: DataFrame, classes: Classes, frequent: FrequentWords, hot: FrequentPairs, shards: int) -> DataFrame:
    """Per row of (doc_id, text, learn): doc_id, tokens, known, counted and score."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch.column("text"), SLICE):
                number += 1
                part = batch.slice(rows.start, rows.stop - rows.start)
                words, contexts, text = tokens_of(part.column("text"))
                at, often = find(hot.keys, pair_keys(words, contexts))
                of, at, size = text[often], at[often], part.num_rows
                done = np.column_stack([
                    part.column("doc_id").fill_null(0).to_numpy().view(np.float64),  # the id's own bits
                    np.bincount(text, minlength=size), np.bincount(of, minlength=size),
                    np.bincount(of, hot.counted[at], size), np.bincount(of, hot.scores[at], size),
                ])
                words, contexts, text = words[~often], contexts[~often], text[~often]
                order, starts = _distinct(words, contexts, text)
                new = order[starts]
                words, contexts, text = words[new], contexts[new], text[new]
                learn = part.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
                text = 2 * text + learn[text]
                yield _rows(_shard_of(words, contexts, frequent.keys, shards), words, contexts, text, np.diff(np.append(starts, len(order))), number, done)

    def score_part(
        number: int, words: np.ndarray, contexts: np.ndarray, learn: np.ndarray, counts: np.ndarray, sizes: list[np.ndarray]
    ) -> np.ndarray:
        """For each entry of a part: whether its word is known, log10(count + 1) and log10 probability, times its count."""
        mine = np.flatnonzero(_shard_of(hot.words, hot.contexts, frequent.keys, shards) == number)
        entries = len(words)
        words, contexts = np.concatenate([words, hot.words[mine]]), np.concatenate([contexts, hot.contexts[mine]])
        customers = np.concatenate([counts * learn, hot.customers[mine]])
        order, starts = _distinct(words, contexts)
        customers = _sums(customers[order], starts)
        words, contexts = words[order[starts]], contexts[order[starts]]
        at = np.searchsorted(sizes[0], contexts)
        inside, opened = sizes[1][at].astype(float), sizes[2][at] / SAMPLES
        known, often = find(frequent.keys, words)
        chances = np.zeros(len(words))
        chances[often] = frequent.chances[known[often], (contexts[often] & np.uint64(255)).astype(np.int64)]
        seen = customers > 0
        seating = seat_pairs(words[seen], contexts[seen], customers[seen], often[seen], shards * PARTS, number)
        chance = pair_chances(words, contexts, customers, seating, inside, opened, classes, often, chances)
        _, word = np.unique(words, return_inverse=True)
        counted = np.log10(np.bincount(word, customers)[word] + 1)
        counted[often] = frequent.counted[known[often]]
        pair = np.empty(len(order), np.int64)
        pair[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
        pair = pair[:entries]
        return np.column_stack([counts * x[pair] for x in (counted > 0, counted, np.log10(chance))])

    def score(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        totals = shard.filter(pc.is_null(shard["slice"]))
        keys, at = np.unique(_joined(totals, "done", np.uint64), return_index=True)
        sizes = [keys, *(_joined(totals, x, np.float32)[at] for x in ("counts", "texts"))]
        found: dict[int, np.ndarray] = {}
        for i in range(PARTS):
            part = _part(shard, i)
            edges = np.cumsum([0, *(len(x) // 4 for x in part["counts"].to_pylist())])
            if not edges[-1]:
                continue
            counts = _joined(part, "counts", np.uint32).astype(np.int64)
            text = _joined(part, "texts_high", np.uint16).astype(np.int64) << 16 | _joined(part, "texts", np.uint16)
            sums = score_part(number * PARTS + i, *_pairs(part), text & 1, counts, sizes)
            for name, a, b in zip(part["slice"].to_pylist(), edges, edges[1:]):
                rows = np.column_stack([text[a:b] >> 1, sums[a:b]])
                found[name] = _by_text(np.concatenate([found[name], rows]) if name in found else rows)
        packed = []
        for sums in found.values():
            rows = np.empty(len(sums), TEXT_SUMS)
            rows["text"], rows["sums"] = sums[:, 0], sums[:, 1:]
            packed.append(rows.tobytes())
        first = shard.select(["slice", "done"]).filter(pc.and_(pc.is_valid(shard["slice"]), pc.greater(pc.binary_length(shard["done"]), 0)))
        return pa.table({
            "slice": pa.array([*found, *first["slice"].to_pylist()], pa.int64()),
            "sums": pa.array(packed + [b""] * len(first), pa.binary()),
            "done": pa.array([b""] * len(packed) + first["done"].to_pylist(), pa.binary()),
        })

    def add_up(part: pa.Table) -> pa.Table:
        done = np.frombuffer(b"".join(part["done"].to_pylist()), np.float64).reshape(-1, MEASURES + 1)
        sums = np.zeros((len(done), MEASURES - 1))
        for x in part["sums"].to_pylist():
            found = np.frombuffer(x, TEXT_SUMS)
            sums[found["text"]] += found["sums"]
        return pa.table({
            "doc_id": done[:, 0].copy().view(np.int64), "tokens": done[:, 1].astype(np.int64),
            "known": (done[:, 2] + sums[:, 0]).astype(np.int64), "counted": done[:, 3] + sums[:, 1], "score": done[:, 4] + sums[:, 2],
        })

    entries = docs.mapInArrow(look_up, ENTRIES).unionByName(totals)
    scored = entries.groupBy("shard").applyInArrow(score, "slice long, sums binary, done binary")
    return scored.groupBy("slice").applyInArrow(add_up, "doc_id long, tokens long, known long, counted double, score double")


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows with ``learn`` and score all.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score (words by their
    frequency with one added) and score, both log10 probabilities, and perplexity.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    tokens, often = find_frequent(docs.filter("learn").select("text"))
    shards = max(tokens // SHARD_TOKENS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    seated = written(seat_words(docs, tokens, often, shards))
    classes, frequent, hot = train_words(seated, often)
    total = float(np.log10(tokens + classes.words + 1))
    return score_words(docs, context_totals(seated), classes, frequent, hot, shards).select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("tokens") * total).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, chosen by id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
