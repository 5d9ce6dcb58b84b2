"""SentencePiece encoding that keeps track of the original bytes, and decoding.

A model first normalises text: at each position the longest sequence found in the
model's compiled character map is replaced, spaces become a visible mark and a mark
may be put in front. Here that step records which original byte every normalised
byte came from. The pieces of the normalised text can then be projected back, so
each id comes with its byte span in the text as given.

Ids equal those of the sentencepiece library for the same model. The library splits
the normalised text; its own normaliser is switched off for that.

Defined results for odd input: a null text counts as empty. An empty text has only
the end id, if one is asked for. Very long texts are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.scratch import share_file
from tillroll.llm.words import Texts, running_hash, slices, text_bytes
from tillroll.sources.tables import read_table

MARK = "▁".encode()

# Bytes of text encoded at a time.
SLICE_BYTES = 2 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield number, message[at : at + size]
            at += size


class CharacterMap:
    """Replacements of byte sequences, stored as a double-array trie and its texts."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        if not self.units:
            return None
        found, node = None, self._child(0, self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 512) >> 6)


class Normaliser(NamedTuple):
    """What a model does to text before splitting it."""

    characters: CharacterMap | None
    prefix: bool
    squeeze: bool

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and for the end the original position."""
        if self.characters is None and not self.squeeze:
            return self._spaces_only(data)
        out, origin, at = bytearray(), [], 0
        after_space = self.squeeze
        started = False
        while at < len(data):
            mapped = self.characters.longest(data, at) if self.characters else None
            if mapped is None:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                mapped = size, data[at : at + size]
            size, text = mapped
            if self.squeeze and after_space:
                text = text.lstrip(b" ")
            if text:
                if not started and self.prefix:
                    out += MARK
                    origin += [at] * len(MARK)
                started = True
                after_space = text.endswith(b" ")
                shown = text.replace(b" ", MARK)
                out += shown
                origin += [at] * len(shown)
            at += size
        end = len(data)
        while self.squeeze and out.endswith(MARK):
            end = origin[-len(MARK)]
            del out[-len(MARK) :], origin[-len(MARK) :]
        return bytes(out), np.array([*origin, end], np.int64)

    def _spaces_only(self, data: bytes) -> tuple[bytes, np.ndarray]:
        lead = len(MARK) if self.prefix and data else 0
        widths = np.where(np.frombuffer(data, np.uint8) == 0x20, len(MARK), 1)
        origin = np.concatenate([np.zeros(lead, np.int64), np.repeat(np.arange(len(data)), widths), [len(data)]])
        return (MARK if lead else b"") + data.replace(b" ", MARK), origin


class Pieces(NamedTuple):
    """Ids and piece widths of many different words, end to end; word i begins at ``first[i]``."""

    ids: np.ndarray
    widths: np.ndarray
    first: np.ndarray


class PieceModel:
    """A SentencePiece model that can tell where in the text its pieces lie."""

    def __init__(self, serialised: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialised)
        rules = dict(pair for number, value in _fields(serialised) if number == 3 for pair in _fields(value))
        self.normaliser = Normaliser(
            CharacterMap(rules[2]) if rules.get(2) else None, bool(rules.get(3, 1)), bool(rules.get(4, 1))
        )
        # A repeated field of a message overrides: no character map, prefix or removal of spaces.
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=serialised + bytes([26, 6, 18, 0, 24, 0, 32, 0]))
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.widths = np.array([1 if self.library.is_byte(i) else len(x.encode()) for i, x in enumerate(pieces)], np.int32)
        mark = MARK.decode()
        self.by_word = not any(mark in piece.lstrip(mark) for piece in pieces)

    def _pieces(self, words: list[str], sizes: np.ndarray) -> Pieces:
        """Pieces of different words of ``sizes`` bytes."""
        found = self.splitter.encode(words, num_threads=1)
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        ids = np.fromiter(chain.from_iterable(found), np.int32, first[-1])
        widths = self.widths[ids]
        for i in np.flatnonzero(np.add.reduceat(widths, first[:-1]) != sizes):
            # Unknown characters are as wide as they are.
            pieces = self.splitter.encode(words[i], out_type="immutable_proto").pieces
            widths[first[i] : first[i + 1]] = [len(piece.surface.encode()) for piece in pieces]
        return Pieces(ids, widths, first)

    def _word_starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where no piece can reach across: at the first of a run of marks, and where a text begins."""
        starts = np.zeros(len(data) + 1, bool)
        if self.by_word and len(data) > 2:
            marks = np.zeros(len(data) + 3, bool)
            marks[3:-2] = (data[:-2] == MARK[0]) & (data[1:-1] == MARK[1]) & (data[2:] == MARK[2])
            starts[:-1] = marks[3:] & ~marks[:-3]
        starts[texts] = True
        return np.flatnonzero(starts[:-1])

    def encode(self, texts: list[bytes], end: bool = True) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and the original byte positions where its pieces begin, then the last one's end.

        No piece holds a mark after another character, so words can be split one by
        one, and each different word only once.
        """
        normalised = [self.normaliser.apply(text) for text in texts]
        data = b"".join(text for text, _ in normalised)
        edges = np.concatenate([[0], np.cumsum([len(text) for text, _ in normalised])])
        array = np.frombuffer(data, np.uint8)
        starts = self._word_starts(array, edges)
        if not len(starts):
            ids, spans = np.zeros(0, np.int32), np.zeros(0, np.int64)
            per_text = np.zeros(len(texts), np.int64)
        else:
            stops = np.append(starts[1:], len(data))
            _, example, word = np.unique(
                running_hash(Texts(array, edges)).of(starts, stops), return_index=True, return_inverse=True
            )
            spelled = [data[a:b].decode() for a, b in zip(starts[example].tolist(), stops[example].tolist())]
            pieces = self._pieces(spelled, (stops - starts)[example])
            lengths = np.diff(pieces.first)[word]
            ends = np.cumsum(lengths)
            take = np.arange(ends[-1]) + np.repeat(pieces.first[word] - ends + lengths, lengths)
            ids, widths = pieces.ids[take], pieces.widths[take]
            per_text = np.diff(np.concatenate([[0], ends])[np.searchsorted(starts, edges)])
            place = np.cumsum(widths, dtype=np.int64) - widths + np.repeat(np.arange(len(texts)), per_text)
            spans = np.concatenate([origin for _, origin in normalised])[place]
        last = np.array([origin[-1] for _, origin in normalised], np.int64)
        text_ends = np.cumsum(per_text)
        spans = np.insert(spans, np.repeat(text_ends, 1 + end), np.repeat(last, 1 + end))
        if end:
            ids = np.insert(ids, text_ends, self.library.eos_id())
        return _lists(ids, per_text + end), _lists(spans, per_text + end + 1)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for."""
        values, edges = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
        return pa.array([self.library.decode(values[a:b].tolist()) for a, b in zip(edges, edges[1:])], pa.string())


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.astype(np.int32)))


@lru_cache(maxsize=2)
def _model(name: str) -> PieceModel:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceModel(file.read())


def encoded_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add the columns ``ids``, ``offsets`` and ``decoded``, in place of any of these names.

    Piece i of a text covers its bytes offsets[i] to offsets[i + 1]. Each task has one
    Python process, which encodes and decodes a slice of text at a time and hands it on.
    """
    model = share_file(docs.sparkSession, model_path)
    others = [field for field in docs.schema.fields if field.name not in ("ids", "offsets", "decoded")]
    names = [field.name for field in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for rows in slices(column, SLICE_BYTES):
                found = _model(model)
                data, at = text_bytes(column[rows])
                data = data.tobytes()
                ids, offsets = found.encode([data[a:b] for a, b in zip(at, at[1:])])
                kept = [batch.column(i)[rows] for i in range(len(names))]
                yield pa.record_batch([*kept, ids, offsets, found.decode(ids)], [*names, "ids", "offsets", "decoded"])

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("offsets", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    # Numbered, as names may hold dots; the text comes once more at the end, since a replaced column may hold it.
    columns = [F.col(f"`{name}`").alias(str(i)) for i, name in enumerate([*names, text])]
    return docs.select(*columns).mapInArrow(encode, T.StructType(others + added))


def piece_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, and the bytes its pieces cover."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoded_documents(docs, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).cast("long").alias("n_bytes"),
    )
