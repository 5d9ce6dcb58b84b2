"""Language identification by nearest centroid.

A text becomes a vector of hashed three-byte sequences of its letters, weighted by
TF-IDF and scaled to length one. Each language has several centroids, found by
clustering a bounded sample of its documents, because one language's documents do
not form one cloud. A text takes the language of the centroid with the largest
cosine. If it is farther from that centroid than almost all training documents of
the language were, it is marked as rejected.

Document frequencies are counted over all training documents. Clustering sees at
most ``per_language`` different texts of a language.

Defined results for odd input: a text that is null or has no letter is ``und`` with
score 0 and is rejected, and so is every text if there was nothing to learn from.
Rows without a language are not learned from. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import text_places, texts_at
from tillroll.llm.words import slices, text_bytes
from tillroll.sources.tables import read_table

FEATURES = 4096
CENTROIDS = 4
PER_LANGUAGE = 400
REJECT_QUANTILE = 0.005
UNKNOWN = "und"

_CODES = np.zeros(256, np.uint32)
_CODES[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


class LanguageModel(NamedTuple):
    languages: np.ndarray
    centroids: np.ndarray
    least_cosine: np.ndarray
    rarity: np.ndarray


def count_sequences(column: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences, one row per text; all but letters count as a gap."""
    texts = text_bytes(column)
    codes = _CODES[texts.data]
    sequences = np.zeros(len(codes), np.uint32)
    if len(codes) > 2:
        sequences[:-2] = codes[:-2] * np.uint32(24036583) + codes[1:-1] * np.uint32(155921) + codes[2:] * np.uint32(2654435761)
        sequences[:-2] = np.where(codes[1:-1] > 0, (sequences[:-2] ^ (sequences[:-2] >> np.uint32(15))) % np.uint32(FEATURES - 1) + 1, 0)
    lengths = np.diff(texts.offsets)
    for back in (1, 2):  # sequences must not run into the next text
        sequences[(texts.offsets[1:] - back)[lengths >= back]] = 0
    at = np.repeat(np.arange(len(column)) * FEATURES, lengths) + sequences
    counts = np.bincount(at, minlength=len(column) * FEATURES).reshape(len(column), FEATURES).astype(np.float32)
    counts[:, 0] = 0
    return counts


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for rows in slices(batch.column(0)):
                counts = count_sequences(batch.column(0)[rows])
                counts[:, 0] = 1
                found += np.count_nonzero(counts, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(found)], ["feature", "texts"])

    frequencies = np.zeros(FEATURES, np.int64)
    for feature, n in texts.mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect():
        frequencies[feature] = n
    return int(frequencies[0]), frequencies


def cluster(vectors: np.ndarray, k: int, steps: int = 15) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine, started from vectors far from one another."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        means = np.stack([vectors[nearest == i].mean(axis=0) if np.any(nearest == i) else c for i, c in enumerate(centroids)])
        centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return centroids


def train_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", centroids: int = CENTROIDS, per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language."""
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    n, frequencies = _document_frequencies(known.select("text"))
    rarity = np.log((1 + n) / (1 + frequencies)).astype(np.float32) + np.float32(0.1)
    order = Window.partitionBy("lang").orderBy("place")
    places = text_places(known).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language).drop("rank")
    sample = texts_at(known, places)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        column = pa.array(rows["text"], pa.string())
        vectors = np.vstack([weigh(count_sequences(column[r]), rarity) for r in slices(column)])
        found = cluster(vectors, centroids)
        cosine = vectors @ found.T
        least = float(np.quantile(cosine.max(axis=1), REJECT_QUANTILE))
        return pd.DataFrame({"lang": key[0], "centroid": list(found), "least": least})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, least double").orderBy("lang").collect()
    return LanguageModel(
        np.array([row["lang"] for row in fitted], object),
        np.array([row["centroid"] for row in fitted], np.float32).reshape(len(fitted), FEATURES),
        np.array([row["least"] for row in fitted]),
        rarity,
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (the cosine) and ``rejected``."""

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(column: pa.Array) -> pa.Array:
        parts = []
        for rows in slices(column):
            cosine = weigh(count_sequences(column[rows]), model.rarity) @ model.centroids.T
            best = np.argmax(cosine, axis=1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
            parts.append((model.languages[best], score, score < model.least_cosine[best]))
        lang, score, rejected = (np.concatenate(x) if parts else [] for x in (zip(*parts) if parts else ((), (), ())))
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"],
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not len(model.languages):
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )
