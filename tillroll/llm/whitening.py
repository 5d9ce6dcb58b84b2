"""Whitening of embeddings: projections on the main directions, scaled to unit variance.

Vectors are first put on a grid, ``floor(256 * c)`` for each number c, and every distinct
grid vector counts once in the fit. Its covariance is never formed from uncentred sums:

1. Each partition adds its vectors one by one to the eigenpairs of their scatter
   (:mod:`tillroll.llm.spectra`), centred on the mean so far.
2. The partitions' eigenpairs are combined in groups, level by level, again by updates of
   one direction at a time.
3. A last pass over all vectors projects them on the directions found, centred on the
   exact mean, and solves the small covariance of these projections (Rayleigh-Ritz), which
   removes the error that updates have gathered.

The driver and each task hold matrices of width by width numbers, whatever the number of
rows. An update costs time in proportion to the cube of the width.

Defined results for odd input: a vector takes no part if it is null or empty, holds null
or non-finite numbers or one beyond ``LARGEST``, or if its length is not the most common
one. Repeated rows are all returned. Only directions in which vectors differ are
components, so equal vectors have none and give no rows; nor does an empty table. A
``deviation`` too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import written
from tillroll.llm.spectra import Spectrum, add_row, combine, empty_spectrum
from tillroll.sources.tables import read_table

GRID = 256
LARGEST = float(2**23)
COMPONENTS = 4
GROUP = 8
# Directions with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12
STATE = "state array<double>"
OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """``scaled`` holds a component per column, divided by the square root of its variance."""

    rows: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows that take part, with their grid vector ``x`` beside ``vec_id``."""
    number = F.transform("embedding", lambda c: c.cast("double"))
    good = F.forall(number, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    rows = embeddings.filter((F.size("embedding") > 0) & good).select("vec_id", number.alias("number"))
    lengths = rows.groupBy(F.size("number").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("number", lambda c: F.floor(c * GRID).cast("long"))
    return rows.filter(F.size("number") == (lengths.length if lengths else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _gathered(rows: DataFrame, summarise: Callable[[Iterator[np.ndarray]], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """One array of numbers for all vectors: ``summarise`` per partition, then ``merge`` in groups until one is left."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (_matrix(batch.column("x")) for batch in batches if batch.num_rows)
        if (first := next(filled, None)) is not None:
            state = summarise(part for parts in ([first], filled) for part in parts)
            yield pa.record_batch([pa.array([state.tolist()], pa.list_(pa.float64()))], ["state"])

    def merged(table: pa.Table) -> pa.Table:
        states = [np.array(state) for state in table["state"].to_pylist()]
        while len(states) > 1:
            states.append(merge(states.pop(0), states.pop(0)))
        return pa.table({"part": pa.array([table["part"][0].as_py() // GROUP], pa.int64()), "state": pa.array([states[0].tolist()], pa.list_(pa.float64()))})

    parts = written(rows.select("x").mapInArrow(per_partition, STATE).select(F.spark_partition_id().cast("long").alias("part"), "state"))
    highest = parts.agg(F.max("part")).first()[0]
    while highest:
        parts = written(parts.groupBy(F.floor(F.col("part") / GROUP)).applyInArrow(merged, f"part long, {STATE}"))
        highest //= GROUP
    return np.array(parts.first().state)


def _packed(spectrum: Spectrum) -> np.ndarray:
    return np.concatenate([[spectrum.rows], spectrum.mean, spectrum.values, spectrum.basis.ravel()])


def _unpacked(state: np.ndarray, width: int) -> Spectrum:
    return Spectrum(state[0], state[1 : width + 1], state[width + 1 : 2 * width + 1], state[2 * width + 1 :].reshape(width, width))


def _partition_spectrum(parts: Iterator[np.ndarray]) -> np.ndarray:
    spectrum = None
    for part in parts:
        for row in part.astype(float):
            spectrum = add_row(spectrum or empty_spectrum(len(row)), row)
    return _packed(spectrum)


def _off_mean(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean, rounded once."""
    return (rows * x - sums) / rows


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Main directions of the distinct grid vectors in column ``x``; None without a row."""
    fit = written(vectors.select("x").distinct())
    totals = fit.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("x")).alias("width")).first()
    if not totals.rows:
        return None
    rows, width = totals.rows, totals.width
    sums = np.array(fit.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first(), np.int64)
    spectrum = _unpacked(_gathered(fit, _partition_spectrum, lambda a, b: _packed(combine(_unpacked(a, width), _unpacked(b, width)))), width)
    basis, _ = np.linalg.qr(spectrum.basis)

    def covariance(directions: np.ndarray) -> np.ndarray:
        def products(parts: Iterator[np.ndarray]) -> np.ndarray:
            projected = (_off_mean(part, rows, sums) @ directions for part in parts)
            return sum(part.T @ part for part in projected).ravel()

        return _gathered(fit, products, np.add).reshape(directions.shape[1], -1) / rows

    values, turns = np.linalg.eigh(covariance(basis))
    best = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * values.max()]
    scaled = basis @ turns[:, best] / np.sqrt(values[best])
    error = float(np.abs(covariance(scaled) - np.eye(len(best))).max()) if best else 0.0
    return Whitening(rows, sums, scaled, values[best] / max(values.sum(), 1e-300), error)


def deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of squares of ``rows * x - sums`` for each vector."""
    off = rows * x - sums
    if (off.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0**62:
        return (off * off).sum(axis=1).tolist()
    exact = [sum(value * value for value in row) for row in off.tolist()]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector (vec_id, x) and component, with the figures of the fit beside the projection."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fitted is None or not batch.num_rows or not fitted.scaled.shape[1]:
                continue
            x, count = _matrix(batch.column("x")), fitted.scaled.shape[1]
            size = len(x) * count
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(size, fitted.rows), pa.int64()),
                "deviation": pa.array([value for value in deviations(x, fitted.rows, fitted.sums) for _ in range(count)], pa.int64()),
                "whitened": pa.array((_off_mean(x, fitted.rows, fitted.sums) @ fitted.scaled).ravel()),
                "explained": pa.array(np.tile(fitted.explained, len(x))),
                "identity_error": pa.array(np.full(size, fitted.identity_error)),
            })

    return vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, {OUTPUT}")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four main directions of all distinct ones."""
    vectors = grid_vectors(read_table(spark, tables_dir, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
