"""Near duplicates by the exact measure keep their class, however often passages occur in them."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from tillroll.llm import near_duplicates


def runs(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def similarity(a, b):
    a, b = runs(a), runs(b)
    return len(a & b) / len(a | b)


def test_texts_that_differ_in_repeated_passages_share_a_class(spark):
    common = prose(1, 600)
    # Each text has a passage of its own, a hundred times over.
    texts = [common + f" {prose(10 + i, 40)}" * 100 for i in range(6)]
    assert all(similarity(texts[0], other) >= 0.8 for other in texts[1:])
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {row.class_id for row in found} == {0}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for family in range(25):
        base = prose(100 + family, 150).split()
        for _ in range(6):
            # Words changed at random places lead to similarities on both sides of the limit.
            copy = list(base)
            for at in rng.sample(range(150), rng.choice([0, 1, 2, 3, 4, 6, 9])):
                copy[at] = prose(rng.randrange(10**6), 1) + "x"
            texts.append(" ".join(copy))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8]
    for i, j in links:
        parent[max(root(i), root(j))] = min(root(i), root(j))
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert sum(found[i] == found[j] for i, j in links) >= 0.97 * len(links) and len(links) > 50
    assert all(root(i) == root(j) for i, j in found.items())
    assert near_duplicates.near_duplicate_classes(documents(spark, texts).filter(F.lit(False))).count() == 0
