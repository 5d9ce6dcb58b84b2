"""Toxicity scores from a small convolutional network over hashed words.

Words, stripped of punctuation and of the case of A to Z, are hashed to embeddings;
so are their first four and five bytes, which inflected forms of a word share.
Filters one, two and three words wide slide over the whole text, each keeps its
strongest response, and a logistic layer turns the responses into a probability.
Every labelled text takes part in training, once however many copies it has. Labelled
texts lie in parts of bounded size. In each of a few rounds, tasks improve the same
network on one part each, and their changes are averaged; a word's embedding moves by
the average over the parts that hold the word. Scoring runs inside Spark tasks over every text.

Three embedding coordinates start as how clearly the word and its two beginnings
tell toxic from other documents, counted over all parts, so that rare words do not
have to be found by chance.

Scores depend on the text alone. Because languages differ in how often harmless
words respond, each language gets its own decision threshold. A quarter of the labelled
texts, chosen by their hash, serves to fit these and the rest trains the network; a
language with few toxic texts in that quarter uses the common threshold.

Defined results for odd input: a null or empty text has no responses and gets the
score of an empty text. Without labels of both kinds every score is 0. Repeated
rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import written
from tillroll.llm.words import Texts, find_words, running_hash, slices, text_bytes
from tillroll.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
BEGINNINGS = (1 << 30, 4, 5)
FILTERS = 12
PART_TEXTS = 4000
PART_BYTES = 16 << 20
# Text turned into embedding rows at a time; its words take about fifty times the memory.
HASHED_BYTES = 1 << 19
ROUNDS = 5
STEPS = 400
BATCH = 64
# Parts of a network are added up as whole numbers, so that the order does not matter.
UNIT = 1 << 32
# So many tasks add them up before the last sum.
SUMS = 4
THRESHOLD = 0.3

_LETTERS = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[_low:_high] = np.arange(_low, _high)


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str, float]


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three embedding rows per word, each text followed by blanks (row 0), and where texts start."""
    texts = text_bytes(column)
    texts = Texts(_LETTERS[texts.data], texts.offsets)
    words = find_words(texts)
    hashed = running_hash(texts, fold_case=True)
    blanks = len(WIDTHS)
    starts = words.first[:-1] + blanks * np.arange(len(column))
    padded = np.zeros((len(words.starts) + blanks * len(column), len(BEGINNINGS)), np.int32)
    place = np.arange(len(words.starts)) + blanks * words.text_of_word()
    for i, length in enumerate(BEGINNINGS):
        keys = hashed.of(words.starts, np.minimum(words.ends, words.starts + length)) + np.uint64(i)
        padded[place, i] = (keys % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    return padded, starts


def _responses(model: ToxicityModel, buckets: np.ndarray) -> list[np.ndarray]:
    """Response of every filter at every position; windows end in a text's own blanks."""
    vectors = sum(model.embeddings[buckets[:, i]] for i in range(len(BEGINNINGS)))
    found = []
    for width, weights, bias in zip(WIDTHS, model.filters, model.biases):
        size = len(vectors) - width + 1
        found.append(sum(vectors[j : j + size] @ weights[j] for j in range(width)) + bias)
    return found


def _last_start(ends: np.ndarray, width: int) -> np.ndarray:
    return ends - width + 1


def toxicity_scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Probability that each text is toxic."""
    buckets, starts = word_buckets(column)
    ends = np.append(starts[1:], len(buckets))
    pooled = []
    for width, found in zip(WIDTHS, _responses(model, buckets)):
        edges = np.column_stack([starts, _last_start(ends, width)]).ravel()
        edges = edges[:-1] if edges[-1] >= len(found) else edges
        pooled.append(np.maximum(np.maximum.reduceat(found, edges, axis=0)[::2], 0))
    logits = np.hstack(pooled) @ model.output + model.offset
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def words_seen(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """In how many toxic and other documents each embedding row occurs, by beginning, label and row."""
    seen = np.zeros((len(BEGINNINGS), 2, BUCKETS), np.int64)
    for doc, label in zip(docs, toxic):
        for i in range(len(BEGINNINGS)):
            seen[i, label, np.unique(doc[:, i])] += 1
    return seen


def first_network(seen: np.ndarray, share: float, seed: int = 7) -> ToxicityModel:
    """An untrained network that knows from ``seen`` which words toxic documents prefer; ``share`` of all are toxic."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[0, : len(BEGINNINGS), : FILTERS // 2] = 1
    embeddings = rng.normal(0, 0.03, (BUCKETS, DIMENSIONS)).astype(np.float32)
    for i, (clean, toxic) in enumerate(seen):
        expected = (clean + toxic) * share
        excess = (toxic - expected) / np.sqrt(expected + 1) / 4
        found = clean + toxic > 0
        embeddings[found, i] = np.clip(excess[found], -1, 3)
    embeddings[0] = 0
    return ToxicityModel(
        embeddings, filters, [np.full(FILTERS, -0.2, np.float32) for _ in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0, {},
    )


def improved_network(model: ToxicityModel, docs: list[np.ndarray], toxic: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Train on ``docs``, each an array of embedding rows ending in blanks, in whole passes, one at least, that fit into ``steps`` batches."""
    rng = np.random.default_rng(seed)
    model = model._replace(
        embeddings=model.embeddings.copy(), filters=[x.copy() for x in model.filters], biases=[x.copy() for x in model.biases], output=model.output.copy()
    )
    offset = np.full(1, model.offset, np.float32)
    batches = max(1, -(-len(docs) // BATCH))
    tuned = [*model.filters, *model.biases, model.output, offset]
    first, second, step = [np.zeros_like(p) for p in tuned], [np.zeros_like(p) for p in tuned], 0
    for _ in range(max(1, steps // batches)):
        order = rng.permutation(len(docs))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            step += 1
            buckets = np.concatenate([docs[i] for i in batch])
            ends = np.cumsum([len(docs[i]) for i in batch])
            starts = ends - [len(docs[i]) for i in batch]
            pooled, peaks = [], []
            for width, found in zip(WIDTHS, _responses(model, buckets)):
                peak = np.stack([a + found[a : b - width + 1].argmax(axis=0) for a, b in zip(starts, ends)])
                peaks.append(peak)
                pooled.append(np.maximum(np.take_along_axis(found, peak, axis=0), 0))
            hidden = np.hstack(pooled)
            error = (1 / (1 + np.exp(-(hidden @ model.output + offset))) - toxic[batch]) / len(batch)
            back = np.outer(error, model.output) * (hidden > 0)
            slopes: list[np.ndarray] = []
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                slope = np.empty_like(model.filters[k])
                for j in range(width):
                    rows = buckets[peaks[k] + j]
                    slope[j] = np.einsum("bf,bfd->df", part, model.embeddings[rows].sum(axis=2))
                    change = -0.5 * part[:, :, None] * model.filters[k][j].T[None]
                    for i in range(len(BEGINNINGS)):
                        np.add.at(model.embeddings, rows[:, :, i], change)
                slopes.append(slope)
            model.embeddings[0] = 0
            slopes += [back[:, k * FILTERS : (k + 1) * FILTERS].sum(axis=0) for k in range(len(WIDTHS))]
            slopes += [hidden.T @ error, error.sum(keepdims=True)]
            for p, m, v, g in zip(tuned, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model._replace(offset=float(offset[0]))


def _numbers(model: ToxicityModel) -> np.ndarray:
    """All parameters except the embeddings, end to end."""
    return np.concatenate([x.ravel() for x in (*model.filters, *model.biases, model.output, np.array([model.offset]))]).astype(np.float64)


def network_change(before: ToxicityModel, after: ToxicityModel) -> np.ndarray:
    """What training on one part changed, in whole units that can be added up over parts."""
    moved = (after.embeddings != before.embeddings).any(axis=1)
    change = np.concatenate([(after.embeddings.astype(np.float64) - before.embeddings).ravel(), _numbers(after) - _numbers(before)])
    return np.concatenate([np.rint(change * UNIT).astype(np.int64), moved, [1]])


def changed_network(model: ToxicityModel, total: np.ndarray) -> ToxicityModel:
    """``model`` after the average of the changes whose sum is ``total``."""
    change, moved, parts = total[: -BUCKETS - 1] / UNIT, total[-BUCKETS - 1 : -1], total[-1]
    embeddings = model.embeddings + change[: model.embeddings.size].reshape(BUCKETS, DIMENSIONS) / np.maximum(moved, 1)[:, None]
    numbers, at, arrays = _numbers(model) + change[model.embeddings.size :] / parts, 0, []
    for old in (*model.filters, *model.biases, model.output):
        arrays.append(numbers[at : at + old.size].reshape(old.shape).astype(np.float32))
        at += old.size
    n = len(WIDTHS)
    return model._replace(
        embeddings=embeddings.astype(np.float32), filters=arrays[:n], biases=arrays[n : 2 * n], output=arrays[2 * n], offset=float(numbers[-1])
    )


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The threshold with the best F1, in the middle of the gap it falls into; each score has ``toxic`` of ``texts`` texts."""
    order = np.argsort(-scores, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(toxic.sum(), 1))
    best = int(np.argmax(f1))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def labelled_texts(
    docs: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang", labels: DataFrame | None = None, key: str = "doc_id"
) -> DataFrame:
    """Text, lang and toxic of every row with a text and a label 0 or 1.

    Labels stand in ``docs`` or, by ``key``, in ``labels``. An id and a number each, those
    are sent to all executors, so that texts stay where they are.
    """
    label = F.col(toxic).cast("int").alias("toxic")
    rows = docs.filter(F.col(text).isNotNull())
    columns = [F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("")).alias("lang")]
    if labels is None:
        return rows.select(*columns, label).filter(F.col("toxic").isin(0, 1))
    labels = labels.select(F.col(key).alias("key"), label).filter(F.col("toxic").isin(0, 1))
    return rows.select(*columns, F.col(key).alias("key")).join(F.broadcast(labels), "key").drop("key")


def training_parts(rows: DataFrame) -> DataFrame:
    """The distinct rows of :func:`labelled_texts` as embedding rows, one row per part of bounded size."""

    @F.arrow_udf("binary")
    def buckets_of(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(column, HASHED_BYTES):
            buckets, starts = word_buckets(column[part])
            found += [x.tobytes() for x in np.split(buckets.astype(np.uint16), starts[1:])]
        return pa.array(found, pa.binary())

    size = rows.agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    parts = max(1, -(-size.texts // PART_TEXTS), -(-size.bytes // PART_BYTES))
    texts = rows.select(F.xxhash64("text").alias("place"), "toxic", "lang", buckets_of("text").alias("buckets")).dropDuplicates(["place", "toxic", "lang"])
    part = F.pmod(F.shiftright("place", 8), F.lit(parts)).alias("part")
    return texts.groupBy(part).agg(F.sort_array(F.collect_list(F.struct("place", "toxic", "lang", "buckets"))).alias("texts"))


def _texts_of(part: pa.StructArray, held: bool | None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Embedding rows, labels and languages of a part's texts: those held for thresholds, the others, or all."""
    place, toxic, lang, buckets = part.flatten()
    chosen = np.ones(len(part), bool) if held is None else (place.to_numpy() % 4 == 0) == held
    docs = [np.frombuffer(b, np.uint16).reshape(-1, len(BEGINNINGS)) for b in buckets.filter(pa.array(chosen)).to_pylist()]
    return docs, toxic.to_numpy()[chosen].astype(np.int64), np.array(lang.to_pylist(), object)[chosen]


def _sum_over_parts(parts: DataFrame, of_part: Callable[[int, pa.StructArray], np.ndarray]) -> np.ndarray:
    """The sum of an array of whole numbers that is computed for every part, added up in the cluster."""

    def summed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = next(arrays, None)
        if total is not None:
            for array in arrays:
                total = total + array
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(of_part(number.as_py(), part.values) for batch in batches for number, part in zip(batch["part"], batch["texts"]))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(np.frombuffer(array.as_buffer(), np.int64) for batch in batches for array in batch["total"])

    totals = parts.mapInArrow(computed, "total binary").repartition(SUMS).mapInArrow(added, "total binary").toArrow()
    return sum(np.frombuffer(array.as_buffer(), np.int64) for array in totals["total"])


def train_toxicity(
    docs: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang", labels: DataFrame | None = None, key: str = "doc_id"
) -> ToxicityModel | None:
    """Learn from all rows with a label 0 or 1, in ``docs`` or, by ``key``, in ``labels``; None if one kind is missing."""
    parts = written(training_parts(labelled_texts(docs, text, toxic, lang, labels, key)))
    each = parts.select(F.explode("texts").alias("t")).groupBy((F.col("t.place") % 4 == 0).alias("held"), F.col("t.toxic").alias("toxic")).count()
    counts = {(row["held"], row["toxic"]): row["count"] for row in each.collect()}
    if len({label for _, label in counts}) < 2:
        return None
    # Too few texts to hold any back leave the common threshold to all languages.
    held = False if {(False, 0), (False, 1)} <= set(counts) else None
    trained = [sum(n for (h, label), n in counts.items() if label == kind and not (h and held is False)) for kind in (0, 1)]
    seen = _sum_over_parts(parts, lambda _, part: words_seen(*_texts_of(part, held)[:2]).ravel())
    model = first_network(seen.reshape(len(BEGINNINGS), 2, BUCKETS), trained[1] / sum(trained))
    for turn in range(ROUNDS):

        def change(number: int, part: pa.StructArray, model: ToxicityModel = model, turn: int = turn) -> np.ndarray:
            found, toxic, _ = _texts_of(part, held)
            return network_change(model, improved_network(model, found, toxic, STEPS // ROUNDS, turn) if found else model)

        model = changed_network(model, _sum_over_parts(parts, change))
    return model if held is None else model._replace(thresholds=language_thresholds(parts, model))


def language_thresholds(parts: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The best threshold of each language with ten toxic texts or more among those held for it, from scores of four decimals."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["texts"]:
                found, toxic, lang = _texts_of(part.values, True)
                yield pa.record_batch({"lang": pa.array(lang, pa.string()), "score": np.rint(_score_buckets(model, found) * 10_000) / 10_000, "toxic": toxic})

    counts = (
        parts.mapInArrow(scored, "lang string, score double, toxic long").filter("lang != ''")
        .groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas()
    )
    return {
        name: best_threshold(of["score"].to_numpy(), of["toxic"].to_numpy(), of["texts"].to_numpy())
        for name, of in counts.groupby("lang") if of["toxic"].sum() >= 10
    }


def _score_buckets(model: ToxicityModel, docs: list[np.ndarray]) -> np.ndarray:
    logits = np.empty(len(docs))
    for i, doc in enumerate(docs):
        hidden = np.concatenate([np.maximum(r.max(axis=0), 0) for r in _responses(model, doc)])
        logits[i] = hidden @ model.output + model.offset
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that ``text`` is toxic."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [toxicity_scores(model, column[rows]) for rows in slices(column, HASHED_BYTES)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)


def language_threshold(lang: Column, model: ToxicityModel | None) -> Column:
    """The decision threshold for a document's language."""
    own = [x for name, value in (model.thresholds if model else {}).items() for x in (F.lit(name), F.lit(value))]
    return F.coalesce(F.create_map(*own)[lang], F.lit(THRESHOLD)) if own else F.lit(THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of them, chosen by id, are held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs.filter(~held_out), labels=labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"), "lang")
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(F.col("lang"), model)).alias("flagged"),
    )
