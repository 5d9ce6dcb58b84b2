"""Eigenvalues and eigenvectors of a scatter matrix, kept up to date row by row.

A spectrum describes rows by their number, their mean and the eigenpairs of their
scatter, the sum of outer products of centred rows. A new row changes the scatter by one
outer product, so the new eigenvalues are the roots of a secular equation between the old
ones. Directions that the row does not touch, and those that share an eigenvalue, are
set aside first (deflation); the others are computed from weights that fit the roots
found, which keeps eigenvectors orthogonal however close the roots lie.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
MAX_STEPS = 80


class Spectrum(NamedTuple):
    """``basis`` holds the eigenvectors as columns, ``values`` in rising order."""

    rows: float
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray


def empty_spectrum(width: int) -> Spectrum:
    return Spectrum(0.0, np.zeros(width), np.zeros(width), np.eye(width))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0``, one above each of the rising ``poles``.

    Returned as the nearest pole's index and the distance from it, since a root may lie
    closer to its pole than the pole's own precision. Each step replaces the terms left
    and right of a root by one pole each and halves the interval where that leads outside.
    """
    size = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    gap = above - poles
    middle = 1 + (weights / ((poles[None, :] - poles[:, None]) - gap[:, None] / 2)).sum(axis=1)
    # The last root has no pole to its right.
    right = (middle < 0) & (np.arange(size) < size - 1)
    origin = np.arange(size) + right
    distance = poles[None, :] - poles[origin][:, None]
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
    last_high = middle[-1] < 0
    low[-1], high[-1] = (gap[-1] / 2, gap[-1]) if last_high else (0.0, gap[-1] / 2)
    step_left = np.where(right, -gap, 0.0)
    is_left = np.arange(size)[None, :] <= np.arange(size)[:, None]
    root = (low + high) / 2
    active = np.arange(size)
    for _ in range(MAX_STEPS):
        x = root[active]
        terms = weights / (distance[active] - x[:, None])
        slopes = terms / (distance[active] - x[:, None])
        value = 1 + terms.sum(axis=1)
        low[active] = np.where(value < 0, x, low[active])
        high[active] = np.where(value < 0, high[active], x)
        error = 8 * EPSILON * size * (1 + np.abs(terms).sum(axis=1))
        done = (np.abs(value) <= error) | (high[active] - low[active] <= 2 * EPSILON * np.abs(x))
        if done.all():
            break
        active, x, value, slopes = active[~done], x[~done], value[~done], slopes[~done]
        near, far = step_left[active] - x, step_left[active] + gap[active] - x
        left = np.where(is_left[active], slopes, 0.0).sum(axis=1)
        a = (near + far) * value - near * far * slopes.sum(axis=1)
        b = near * far * value
        c = value - near * left - far * (slopes.sum(axis=1) - left)
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            moved = x + np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        inside = (moved > low[active]) & (moved < high[active])
        root[active] = np.where(inside, moved, (low[active] + high[active]) / 2)
    return origin, root


def add_outer(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs after adding the outer product of ``vector`` with itself."""
    part = basis.T @ vector
    size = float(part @ part)
    if size == 0:
        return values, basis
    basis = basis.copy()
    tolerance = 4 * EPSILON * max(values[-1], size)
    # Equal eigenvalues leave their eigenvectors free: turn them so that one takes all of the vector.
    edges = np.flatnonzero(np.diff(values) > tolerance) + 1
    for begin, end in zip(np.append(0, edges), np.append(edges, len(values))):
        if end - begin > 1:
            mirror = part[begin:end].copy()
            length = np.linalg.norm(mirror)
            mirror[-1] += np.copysign(length, mirror[-1])
            if (norm := float(mirror @ mirror)) > 0:
                basis[:, begin:end] -= np.outer(basis[:, begin:end] @ mirror, mirror * (2 / norm))
                part[begin : end - 1], part[end - 1] = 0.0, -np.copysign(length, part[end - 1])
    touched = np.flatnonzero(np.abs(part) * np.sqrt(size) > tolerance)
    if not len(touched):
        return values, basis
    poles, part = values[touched], part[touched]
    origin, root = secular_roots(poles, part * part)
    # above[i, j]: root i minus pole j.
    above = root[:, None] - (poles[None, :] - poles[origin][:, None])
    apart = poles[None, :] - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    order = np.arange(len(poles))
    # Root i belongs with pole i for earlier poles and with pole i + 1 for later ones.
    partner = np.where(order[:-1, None] < order[None, :], apart.T[:-1], apart.T[1:])
    fitted = np.sqrt(np.abs(np.prod(above[:-1] / partner, axis=0) * above[-1]))
    vectors = (np.copysign(fitted, part) / -above).T
    vectors /= np.linalg.norm(vectors, axis=0)
    basis[:, touched] = basis[:, touched] @ vectors
    values = values.copy()
    values[touched] = poles[origin] + root
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


def add_row(spectrum: Spectrum, row: np.ndarray) -> Spectrum:
    """The spectrum with one more row."""
    rows, off = spectrum.rows + 1, row - spectrum.mean
    values, basis = add_outer(spectrum.values, spectrum.basis, off * np.sqrt(spectrum.rows / rows))
    return Spectrum(rows, spectrum.mean + off / rows, values, basis)


def combine(one: Spectrum, other: Spectrum) -> Spectrum:
    """The spectrum of the rows of both, by one update per direction of ``other`` and one for the means."""
    if one.rows == 0 or other.rows == 0:
        return other if one.rows == 0 else one
    rows, off = one.rows + other.rows, other.mean - one.mean
    values, basis = one.values, one.basis
    for value, vector in zip(other.values, other.basis.T):
        if value > 0:
            values, basis = add_outer(values, basis, vector * np.sqrt(value))
    values, basis = add_outer(values, basis, off * np.sqrt(one.rows * other.rows / rows))
    return Spectrum(rows, one.mean + off * (other.rows / rows), values, basis)
