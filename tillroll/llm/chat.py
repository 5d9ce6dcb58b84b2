"""Chat conversations as training text, with a loss mask over tokens.

A conversation is rendered whole: each turn is a start mark, the role, a separator,
the text and an end mark. Control strings inside roles and texts are escaped by one
backslash, and those already escaped by one more, so reading back restores them. The
rendered text is encoded once, with character offsets. A token counts towards the
loss if a binary search finds its span inside the text of a turn to be learned; marks
are tokens of their own, so no token crosses the edge of a turn.

Defined results for odd input: a null role or text is empty. Turns are in order of
their number, null first, then of role and text; repeated turns all stay. An empty
table gives an empty result. One conversation is one row of the result, so its turns
meet in one task; the number of conversations is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from tillroll.llm.scratch import share_file
from tillroll.llm.words import ranges

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Text encoded at a time: the encoder's tokens take about a hundred times its memory.
ENCODED_BYTES = 1 << 19
RENDERED = pa.struct([
    ("text", pa.string()), ("ids", pa.list_(pa.int32())), ("in_loss", pa.list_(pa.bool_())),
    ("loss_spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
])
TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, SEPARATOR, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def spans_inside(begins: np.ndarray, ends: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Which token spans lie within one of the sorted, disjoint ``turns`` (rows of begin and end)."""
    if not len(turns):
        return np.zeros(len(begins), bool)
    turn = np.searchsorted(turns[:, 0], begins, "right") - 1
    return (turn >= 0) & (ends <= turns[turn, 1]) & (ends > begins)


def joined_spans(begins: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Touching or overlapping spans as one; tokens that share a character overlap."""
    if not len(begins):
        return []
    new = np.concatenate([[True], begins[1:] > np.maximum.accumulate(ends)[:-1]])
    first = np.flatnonzero(new)
    return [{"begin": int(b), "end": int(e)} for b, e in zip(begins[first], np.maximum.reduceat(ends, first))]


def conversation_ranges(column: pa.ListArray) -> Iterator[slice]:
    """Ranges of conversations with a bounded amount of text each."""
    sizes = pc.binary_length(column.values.field("text")).to_numpy(zero_copy_only=False)
    return ranges(np.concatenate([[0], np.cumsum(sizes)])[column.offsets.to_numpy()], ENCODED_BYTES)


def render_chats(conversations: list[list[dict[str, str]]], tokenizer: Tokenizer, learned_role: str) -> pa.Array:
    """Each conversation, given as its turns, as text, token ids, loss mask and character ranges under it."""
    texts, learned = [], []
    for turns in conversations:
        parts, spans, at = [], [], 0
        for row in turns:
            head = f"{START}{row['role']}{SEPARATOR}"
            begin = at + len(head)
            at = begin + len(row["text"]) + len(END)
            if row["role"] == learned_role:
                spans.append((begin, begin + len(row["text"])))
            parts += [head, row["text"], END]
        texts.append("".join(parts))
        learned.append(np.array(spans, np.int64).reshape(-1, 2))
    rows = []
    for text, spans, tokens in zip(texts, learned, tokenizer.encode_batch(texts, add_special_tokens=False)):
        begins, ends = np.array(tokens.offsets, np.int64).reshape(-1, 2).T
        inside = spans_inside(begins, ends, spans)
        rows.append({"text": text, "ids": tokens.ids, "in_loss": inside.tolist(), "loss_spans": joined_spans(begins[inside], ends[inside])})
    return pa.array(rows, RENDERED)


def format_conversations(conversations: DataFrame, tokenizer_path: str, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: conv_id, text, ids, in_loss (per token) and loss_spans (character ranges)."""
    name = share_file(conversations.sparkSession, tokenizer_path)
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))

    @F.arrow_udf("text string, ids array<int>, in_loss array<boolean>, loss_spans array<struct<begin: int, end: int>>")
    def render(column: pa.Array) -> pa.Array:
        parts = [render_chats(column[rows].to_pylist(), _tokenizer(name), learned_role) for rows in conversation_ranges(column)]
        return pa.concat_arrays(parts) if parts else pa.array([], RENDERED)

    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", render("turns").alias("chat")).select("conv_id", "chat.*")


def read_turns(text: Column) -> Column:
    """The turns of a rendered conversation as an array of role and text, unescaped."""
    return F.zip_with(
        F.regexp_extract_all(text, F.lit(TURN), F.lit(1)),
        F.regexp_extract_all(text, F.lit(TURN), F.lit(2)),
        lambda role, said: F.struct(unescape(role).alias("role"), unescape(said).alias("text")),
    )


def chat_digests(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of what can be read back from each rendered conversation and from under its loss mask."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["begin"] + 1, s["end"] - s["begin"])))
    return (
        format_conversations(conversations, tokenizer_path)
        .withColumns({"turns": read_turns(F.col("text")), "learned": F.array_join(learned, "")})
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("text").cast("long").alias("formatted_chars"),
            F.size("ids").cast("long").alias("n_tokens"),
        )
    )
