"""Whitening against numpy's eigenvectors, and eigenvalue updates against full solutions."""

import numpy as np
import pytest

from tillroll.llm import whitening
from tillroll.llm.spectra import add_row, combine, empty_spectrum


@pytest.mark.parametrize("kind", ["noise", "fading", "few directions", "repeated", "equal", "large and small"])
def test_updates_equal_a_full_solution(kind):
    rng = np.random.default_rng(3)
    rows = {
        "noise": rng.normal(size=(80, 9)) * 50,
        "fading": rng.normal(size=(60, 12)) * np.logspace(2, -6, 12),
        "few directions": rng.normal(size=(50, 2)) @ rng.normal(size=(2, 8)),
        "repeated": np.eye(6)[rng.integers(0, 6, 70)],
        "equal": np.ones((9, 4)),
        "large and small": rng.normal(size=(40, 5)) + 1e6,
    }[kind]
    half = len(rows) // 3
    parts = []
    for part in (rows[:half], rows[half:], rows[:0]):
        spectrum = empty_spectrum(rows.shape[1])
        for row in part:
            spectrum = add_row(spectrum, row)
        parts.append(spectrum)
    found = combine(combine(parts[0], parts[1]), parts[2])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    room = 1e-9 * max(np.abs(scatter).max(), 1e-3)
    assert np.allclose(found.basis * found.values @ found.basis.T, scatter, rtol=0, atol=room)
    assert np.allclose(found.basis.T @ found.basis, np.eye(rows.shape[1]), atol=1e-11)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(400, 7)) * np.array([3, 2, 1.5, 1, 0.3, 0.2, 0.1]) + 0.7).astype(np.float32)
    vectors[100:250] = vectors[7]
    odd = [(900, None), (901, []), (902, [1.0] * 6 + [None]), (903, [float("inf")] * 7), (904, [float("nan")] * 7), (905, [1.0, 2.0]), (906, [1e30] * 7)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    points = whitening.grid_vectors(table.selectExpr("*", "1 as x", "2 as number").repartition(20))
    found = whitening.whiten(points, whitening.fit_whitening(points)).collect()
    assert len(found) == 4 * 400
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    off = fit - fit.mean(axis=0)
    covariance = off.T @ off / len(fit)
    values, turns = np.linalg.eigh(covariance)
    for i in range(4):
        rows = sorted((row for row in found if row.component == i + 1), key=lambda row: row.vec_id)
        wanted = (x - fit.mean(axis=0)) @ turns[:, -1 - i] / np.sqrt(values[-1 - i])
        got = np.array([row.whitened for row in rows])
        assert np.allclose(got * np.sign(got[0] * wanted[0]), wanted, atol=1e-9)
        assert {row.n for row in rows} == {len(fit)} and rows[0].identity_error < 1e-9
        assert rows[0].explained == pytest.approx(values[-1 - i] / np.trace(covariance))
        assert [row.deviation for row in rows] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    for rows in (table, table.limit(0)):
        points = whitening.grid_vectors(rows)
        assert whitening.whiten(points, whitening.fit_whitening(points)).count() == 0


def test_large_deviations_are_exact_or_null():
    x, sums = np.array([[2**31, 0], [3, 4]]), np.array([0, 0])
    assert whitening.deviations(x, 1, sums) == [2**62, 25] and whitening.deviations(x, 2, sums) == [None, 100]
