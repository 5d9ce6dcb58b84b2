"""Operators over documents agree with plain Python on small tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, odd_texts, prose
from tillroll.llm import mixing, near_duplicates, quality, repeats, word_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, odd_texts())


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(spark):
    texts = [*odd_texts(), "a b c a b c d", "x y z\nx y z\n\nx y z", "% & a|b\n% & a|b", prose(4, 60) + "\n" + prose(5, 5)]
    for row in quality.judge_documents(documents(spark, texts)).collect():
        found, text = words(row.text), row.text or ""
        windows = defaultdict(list)
        for i in range(len(found) - 2):
            windows[tuple(found[i : i + 3])].append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (q.base_failed and q.kept)


def test_quality_keeps_prose_and_rejects_junk(spark):
    shouting = prose(8, 90).upper()
    symbols = " ".join(w + "%%%" for w in prose(9, 90).split())
    kept = quality.keep_good_documents(documents(spark, [prose(7, 90), shouting, symbols]))
    assert [row.doc_id for row in kept.collect()] == [0]


def expected_targets(sizes, weights=(5, 2, 1)):
    names = sorted(n for n in sizes if n is not None) + ([None] if None in sizes else [])
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    targets, left = {}, sum(sizes.values())
    while True:
        total = sum(w for n, w in weight.items() if n not in targets)
        over = [n for n in names if n not in targets and left * weight[n] / total > 3 * sizes[n]]
        if not over:
            return targets | {n: left * weight[n] / total for n in names if n not in targets}
        for n in over:
            targets[n] = 3 * sizes[n]
        left = sum(sizes.values()) - sum(targets.values())


def test_mix_meets_targets_with_whole_documents(spark):
    texts = [prose(i, 20 + i % 50) for i in range(900)]
    rows = [(i, t, "en", ["big", "mid", "tiny", None][0 if i % 10 < 6 else 1 if i % 10 < 9 else 2 + (i % 20 == 9)], 0, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for row in mix:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        assert 0 <= row.copies <= 3
    targets = expected_targets(sizes)
    for row in mix:
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=40)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in mix if r.copies})


def test_repeats_match_brute_force(spark):
    shared, other = prose(50, 60), prose(51, 13)
    texts = odd_texts() + [prose(60, 40) + "\n" + shared + " tail", shared, f"{prose(61, 20)}\n{other}  {prose(62, 5)}", "lead " + other, " ".join(other.split()[:12])]
    docs = documents(spark, texts)
    earliest = {}
    for i, text in enumerate(texts):
        found = words(text)
        for p in range(len(found) - 12):
            earliest.setdefault(tuple(found[p : p + 13]), i)
    cut = repeats.cut_repeats(docs)
    assert cut.columns == [*docs.columns, "repeats"]
    for row in cut.collect():
        found, gone = words(texts[row.doc_id]), set()
        for p in range(len(found) - 12):
            if earliest[tuple(found[p : p + 13])] < row.doc_id:
                gone.update(range(p, p + 13))
        assert words(row.text) == [w for i, w in enumerate(found) if i not in gone]
        if not gone:
            assert row.text == texts[row.doc_id]


def expected_classes(texts):
    """Smallest number of the texts each is linked to, by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and common >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(spark):
    base = prose(70, 200).split()
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (20, 90, 150)]
    chain = [" ".join(base[: 200 - 18 * k] + prose(80 + k, 18 * k).split()) for k in (1, 2)]
    texts = odd_texts() + [" ".join(base), *copies, *chain, "\n".join(base)]
    group = expected_classes(texts)
    docs = documents(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(group))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_versions_of_one_text_link_only_where_alike(spark):
    """Versions too far from the common original still find versions near themselves."""
    rng = random.Random(5)

    def edited(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice([["new" + str(rng.random())], [], ["more" + str(rng.random()), text[at]]]) + text[at + rng.choice([1, 8]) :]
        return text

    base = prose(90, 150).split()
    versions = [edited(base, rng.randint(0, 9)) for _ in range(120)]
    versions += [edited(v, rng.randint(1, 3)) for v in versions[::3]]
    texts = [" ".join(v) for v in versions]
    group = expected_classes(texts)
    assert sum(n > 1 for n in Counter(group).values()) > 5
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()} == dict(enumerate(group))


def test_word_model_counts_and_beats_them(spark):
    docs = documents(spark, odd_texts() + [prose(i, 150) for i in range(100, 160)])
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    rows = word_model.score_texts(docs, learn).collect()
    texts = {r.doc_id: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(w in counts for w in text), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_word_model_learns_which_word_follows_which(spark):
    """Words with the same ending have different followers."""
    follower = {f"{a}ta": b for a, b in zip("bcdfghkl", ["moke", "riso", "luka", "vino", "pela", "sande", "kero", "novi"])}
    rng = random.Random(3)
    firsts = [rng.choices(list(follower), k=40) for _ in range(60)]
    texts = [" ".join(f"{a} {follower[a]}" for a in first) for first in firsts]
    others = dict(zip(follower, [*list(follower.values())[1:], "moke"]))
    texts += [" ".join(f"{a} {follower[a]}" for a in follower), " ".join(f"{a} {others[a]}" for a in follower)]
    rows = {r.doc_id: r.score for r in word_model.score_texts(documents(spark, texts), F.col("doc_id") < 60).collect()}
    assert rows[60] > rows[61] + 8


def test_probabilities_of_all_texts_sum_to_one(spark, monkeypatch):
    """Texts are paths through the words: their probabilities sum to 1 if the matrix of steps has 1 as its largest eigenvalue."""
    monkeypatch.setattr(word_model, "FREQUENT", 25)  # so that there are frequent words and others
    rng = random.Random(8)
    known = [prose(1, 60).split()[0]] + [f"{a}{b}" for a in "bcdfg" for b in ("ta", "mo", "ri")]
    weights = [40 / (i + 1) for i in range(len(known))]
    training = [" ".join(rng.choices(known, weights, k=rng.randint(1, 60))) for _ in range(150)]
    vocabulary = sorted({w for t in training for w in t.split()}) + ["unseen"]
    pairs = [(x, y) for x in vocabulary for y in vocabulary]
    tested = ["", *vocabulary, *map(" ".join, pairs)]
    scored = word_model.score_texts(documents(spark, training + tested), F.col("doc_id") < len(training))
    score = {r.doc_id - len(training): r.score for r in scored.filter(F.col("doc_id") >= len(training)).collect()}
    score = {text: score[i] for i, text in enumerate(tested)}
    steps = [[10 ** (score[f"{x} {y}"] - score[y]) for y in vocabulary] + [10 ** score[x]] for x in vocabulary]
    steps.append([1.0] * len(vocabulary) + [10 ** score[""]])
    # A step from x to y is scaled by the chance of starting with x over that of starting with y, which leaves eigenvalues as they are.
    assert max(abs(np.linalg.eigvals(np.array(steps)))) == pytest.approx(1, abs=0.001)


@pytest.mark.parametrize("odds", [0.5, 40, 2000])
def test_many_customers_open_as_many_tables_as_one_by_one(odds):
    expected = 1.0
    for j in range(1, 5000):
        expected += odds / (odds + j - word_model.DISCOUNT * expected)
    opened = word_model.open_tables(np.full(2000, 5000), np.full(2000, float(odds)), np.random.default_rng(1))
    assert opened.mean() == pytest.approx(expected, rel=0.03)


def test_empty_tables(nothing):
    assert quality.keep_good_documents(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == mixing.mixed_documents(nothing).count() == 0
    assert repeats.cut_repeats(nothing).count() == 0
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0
    assert word_model.score_texts(nothing, F.lit(True)).count() == 0


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, prose(1, 60), None, None, 1, "x", 1)] * 2 + [(1, prose(1, 60), None, None, 1, "x", 1)], SCHEMA)
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    assert repeats.without_repeats(docs).count() == 3
    assert mixing.mix_sources(docs).count() == 3
    assert word_model.score_texts(docs, F.lit(True)).count() == 3


def test_digest_of_kept_words(spark, small_tables):
    row = repeats.repeat_report(spark, small_tables).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small_tables}/documents.parquet").orderBy("doc_id").first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(words(text)).encode()).hexdigest()
