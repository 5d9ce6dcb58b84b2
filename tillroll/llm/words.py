"""Words of Arrow text columns as numpy arrays, without a Python object per word.

Texts stay the UTF-8 bytes that Arrow holds. White space is a set of single bytes
that never occur inside a longer character, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of splitmix64)."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys = keys ^ (keys >> np.uint64(27))
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class Texts(NamedTuple):
    """Bytes of several texts end to end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> Texts:
    """A text column's bytes. A null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def ranges(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges holding up to ``limit`` bytes each, row ``i`` being ``offsets[i]`` to ``offsets[i + 1]``; a longer row is a range of its own."""
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield slice(begin, end)
        begin = end


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges holding up to ``limit`` bytes of text each; a longer text is a range of its own."""
    return ranges(text_bytes(column).offsets, limit)


def find_words(texts: Texts) -> Words:
    inside = ~_SPACES[texts.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    after_break = ~before
    after_break[filled] = True
    starts = np.flatnonzero(inside & after_break)
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[:-1] = ~inside
    breaks[filled] = True
    breaks[-1] = True
    stops = np.flatnonzero(breaks)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.uint64]:
    """Powers of the hash's base up to ``size``, and the inverse of the last."""
    powers = np.full(size + 1, _STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    return powers, np.uint64(pow(int(powers[size]), -1, 1 << 64))


class RunningHash(NamedTuple):
    """Hashes any span of bytes in constant time: a polynomial's running sums."""

    sums: np.ndarray
    powers: np.ndarray
    inverse: np.uint64

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit keys, equal for equal bytes wherever they stand."""
        shifted = (self.sums[ends] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts]
        return mix(shifted * self.inverse)


def running_hash(texts: Texts, fold_case: bool = False) -> RunningHash:
    n = len(texts.data)
    powers, inverse = _powers(max(SLICE_BYTES, 1 << n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[texts.data] * powers[:n], out=sums[1:])
    return RunningHash(sums, powers, inverse)


def word_keys(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return running_hash(texts, fold_case).of(words.starts, words.ends)


def window_keys(keys: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and each run's first word."""
    if len(keys) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(keys) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + keys[i : len(keys) - width + 1 + i]
    room = np.repeat(words.first[1:], np.diff(words.first))[: len(total)] - np.arange(len(total)) >= width
    return mix(total[room]), np.flatnonzero(room)
