"""Quality rules applied as a short-circuit cascade.

Each rule is a condition that rejects a document. What a rule costs and how many
documents it rejects are estimated on a sample; the rules then run in order of
rejections per unit of cost, and a document leaves at the first rule it fails.
The order changes the work, never the verdict, which is that no rule rejects.

:func:`keep_good_documents` needs no counts besides the verdict, so each rule computes its
own there and a document costs no more than the rules it comes to.
:func:`judge_documents` returns all counts and applies the rules to them.

Everything here is a Spark expression.

Defined results for odd input: a null or empty text has no words and fails the
minimum length. Repeated rows each get the same verdict. Other columns, whatever
their names, pass through. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import let, word_count, words_of
from tillroll.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SAMPLE_ROWS = 1000
SYMBOLS = r"[#*$%&|<>]+"


class Rule(NamedTuple):
    """A rule's name and the condition, over a text column, under which it rejects."""

    name: str
    rejects: Column


def _removed(text: Column, pattern: str) -> Column:
    """Number of characters of ``text`` that ``pattern`` matches."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _words_in_repeated_windows(words: Column) -> Column:
    """Words covered by windows of three words that occur at least twice.

    A window becomes one long: its hash in the high bits, its position in as many
    low bits as this text needs. Sorting these puts equal windows side by side, so
    the work is that of one sort, also where a text repeats itself throughout.
    """

    def of_text(found: Column) -> Column:
        bits = F.char_length(F.bin(F.size(found)))
        return let(bits, lambda b: let(F.sort_array(windows(found, b)), lambda w: covered(w, b)))

    def windows(found: Column, bits: Column) -> Column:
        return F.transform(
            F.slice(found, 1, F.greatest(F.size(found) - (REPEAT_WINDOW - 1), F.lit(0))),
            lambda word, i: F.call_function(
                "shiftleft", F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)), bits
            ).bitwiseOR(i.cast("long")),
        )

    def covered(windows: Column, bits: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)

        again = F.filter(windows, lambda w, i: same(w, F.get(windows, i + 1)) | same(w, F.get(windows, i - 1)))
        position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        starts = F.sort_array(F.transform(again, lambda w: w.bitwiseAND(position)))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(REPEAT_WINDOW).cast("long"), F.get(s, i + 1) - at)),
                F.lit(0).cast("long"),
                lambda total, step: total + step,
            ),
        )

    return of_text(words)


def _repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def measure_text(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts: words, their characters, symbols, repeated lines and repeated words."""
    value = F.coalesce(docs[text], F.lit(""))
    counted = let(
        words_of(value),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _words_in_repeated_windows(words).alias("n_repeat_words"),
        ),
    )
    return docs.withColumn(
        into,
        let(
            counted,
            lambda c: F.struct(
                c["n_words"].alias("n_words"),
                c["word_chars"].alias("word_chars"),
                _removed(value, SYMBOLS).cast("long").alias("n_symbols"),
                _repeated_lines(value).cast("long").alias("n_dup_lines"),
                c["n_repeat_words"].alias("n_repeat_words"),
            ),
        ),
    )


def separate_measures(value: Column) -> dict[str, Column]:
    """The same counts, each as an expression of its own over the text ``value``."""
    return {
        "n_words": word_count(value),
        "word_chars": _removed(value, r"[^\x20\x09-\x0D]+").cast("long"),
        "n_symbols": _removed(value, SYMBOLS).cast("long"),
        "n_dup_lines": _repeated_lines(value).cast("long"),
        "n_repeat_words": let(words_of(value), _words_in_repeated_windows),
    }


def base_rules(measures: Column | dict[str, Column]) -> list[Rule]:
    """Rules that every document must pass: enough words, and not mostly repetition."""
    return [
        Rule("too_short", measures["n_words"] < MIN_WORDS),
        Rule("repetitive", 100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]),
    ]


def content_rules(text: Column, measures: Column | dict[str, Column]) -> list[Rule]:
    """Rules on what the text consists of.

    They aim at text that is mostly markup residue, shouting, digits or copied
    lines, and leave room for prose that merely contains some of each.
    """
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return [
        Rule("symbols", 5 * measures["n_symbols"] > measures["n_words"]),
        Rule("repeated_lines", (measures["n_dup_lines"] > 3) & (2 * measures["n_dup_lines"] > F.size(F.split(text, "\n")))),
        Rule("shouting", 2 * capitals > letters),
        Rule("few_letters", 2 * letters < measures["word_chars"]),
        Rule("long_words", measures["word_chars"] > 25 * measures["n_words"]),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, both estimated on up to ``sample_rows`` documents."""
    sample = docs.limit(sample_rows).persist()
    try:
        rows = sample.count()
        started = time.perf_counter()
        sample.agg(F.count(F.lit(1))).collect()
        overhead = time.perf_counter() - started
        gain = {}
        for rule in rules:
            started = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            cost = max(time.perf_counter() - started - overhead, 1e-3)
            gain[rule.name] = rejected / max(rows, 1) / cost
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_failure(rules: Sequence[Rule]) -> Column:
    """True if a rule rejects. Later rules are not evaluated for documents that an earlier one rejects."""
    cascade = F.when(F.coalesce(rules[0].rejects, F.lit(False)), True)
    for rule in rules[1:]:
        cascade = cascade.when(F.coalesce(rule.rejects, F.lit(False)), True)
    return cascade.otherwise(False)


def judge_documents(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct to every document: its counts, ``base_failed`` and ``kept``."""
    measured = measure_text(docs, text, into)
    value, measures = F.coalesce(F.col(text), F.lit("")), F.col(into)
    base = first_failure(base_rules(measures))
    sample = measure_text(docs.select(text).limit(SAMPLE_ROWS), text, into)
    ordered = order_rules(sample, content_rules(value, measures))
    kept = F.when(base, False).otherwise(~first_failure(ordered))
    return measured.withColumn(
        into, F.struct(f"{into}.*", base.alias("base_failed"), kept.alias("kept"))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    value = F.coalesce(F.col(text), F.lit(""))
    measures = separate_measures(value)
    ordered = order_rules(docs.select(text), base_rules(measures) + content_rules(value, measures))
    return docs.filter(~first_failure(ordered))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id",
        *[F.col(f"quality.{name}") for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        )],
    )
