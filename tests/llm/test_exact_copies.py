"""Exact copies against plain Python, with one text that holds a third of the rows."""

import hashlib
from string import ascii_lowercase, ascii_uppercase

from tests.llm.rows import documents, odd_texts, prose
from tillroll.llm import exact_copies

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def digest(text):
    return hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()


def test_copies_equal_brute_force(spark):
    texts = odd_texts() + ["É Same", "É SAME", "é same", "same ", "same"] + [prose(i % 90, 12) for i in range(200)] + ["Hot Text"] * 150
    docs = documents(spark, texts).repartition(7)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(digest(text), []).append(i)
    rows = {row.doc_id: row for row in exact_copies.mark_copies(docs).collect()}
    assert len(rows) == len(texts)
    for sha, ids in groups.items():
        for i in ids:
            assert tuple(rows[i]) == (i, max(ids), len(ids), i == max(ids), sha)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (7, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as digest", "2 as last", "3 as nth", "4 as document")
    marked = exact_copies.mark_copies(docs).collect()
    assert len(marked) == 7 and sorted((row.keep_id or 0, row.group_size) for row in marked if row.kept) == [(0, 2), (1, 3), (7, 2)]
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == [(0, "b"), (1, "a"), (7, "")]
    assert exact_copies.mark_copies(docs.limit(0)).count() == exact_copies.drop_copies(docs.limit(0)).count() == 0
