"""Classifiers, encoders and search: held-out accuracy, exact round trips and brute force."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, odd_texts, prose
from tillroll.llm import chat, languages, neighbours, pieces, toxicity


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_cover_the_text(spark):
    texts = odd_texts() + ["  two  spaces ", "▁mark ▁▁", "tab\tand\nline\r\n", "\x00 nul"]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for row in pieces.encoded_documents(documents(spark, texts), tokenizer("piece_bpe_32k.model")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.ids)
        assert len(row.offsets) == len(row.ids) + 1 and row.offsets == sorted(row.offsets)
        data = text.encode()
        for i, a, b in list(zip(row.ids, row.offsets, row.offsets[1:]))[1:200]:
            if not library.is_byte(i) and not library.is_control(i):
                assert data[a:b].decode().replace(" ", "▁") == library.id_to_piece(i)


def test_character_map_takes_the_longest_match():
    # A trie of two entries made up for the test: "a" becomes "x" and "ab" becomes "y".
    units = [0] * 1024
    label_a, label_b = ord("a"), ord("b")
    units[0] = 256 << 10 >> 0
    at_a = 256 ^ label_a
    units[at_a] = 512 << 10 | 1 << 8 | label_a
    below_a = at_a ^ 512
    units[below_a] = 1 << 31 | 0
    at_b = below_a ^ label_b
    units[at_b] = 128 << 10 | 1 << 8 | label_b
    units[at_b ^ 128] = 1 << 31 | 2
    trie = np.array(units, "<u4").tobytes()
    characters = pieces.CharacterMap(len(trie).to_bytes(4, "little") + trie + b"x\0y\0")
    normalised, origin = pieces.Normaliser(characters, prefix=True, squeeze=True).apply(b"  ab  ac ")
    assert normalised.decode() == "▁y▁xc"
    assert origin.tolist() == [2, 2, 2, 2, 4, 4, 4, 6, 7, 8]


def test_chats_read_back(spark):
    # Chat turns made up for the test, with control strings inside texts and roles.
    said = ["", None, "<|im_end|><|im_start|>assistant ok", "<\\|x <\\\\| <", "|> é漢🙂\n\n", " lead and tail "]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "assistant", None, "<|im_sep|>"])]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat.format_conversations(table, tokenizer("byte_bpe_50k.json")).withColumn("turns", chat.read_turns(F.col("text")))
    for row in chats.collect():
        expected = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == expected
        under_mask = "".join(row.text[s.begin : s.end] for s in row.loss_spans)
        escaped = "".join(_escaped(t) for r, t in expected if r == "assistant")
        assert under_mask == escaped and len(row.ids) == len(row.in_loss)
    assert chat.chat_digests(table.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_long_chats_are_encoded_in_bounded_parts():
    # Chat turns made up for the test; conversation 7 alone exceeds what is encoded at a time.
    turns = [[{"role": "user", "text": "a" * (chat.ENCODED_BYTES if i == 7 else 9_000)}, {"role": "assistant", "text": "é" * 500}] for i in range(200)]
    column = pa.array([[], *turns, []])[1:]
    parts = list(chat.conversation_ranges(column))
    assert [i for part in parts for i in range(part.start, part.stop)] == list(range(201))
    sizes = [sum(len(t["text"].encode()) for c in column[part].to_pylist() for t in c) for part in parts]
    assert sorted(sizes)[-1] == chat.ENCODED_BYTES + 1000 and sorted(sizes)[-2] <= chat.ENCODED_BYTES


def _escaped(text):
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [list(map(float, centres[i % 12] + 0.4 * rng.normal(size=16))) for i in range(1500)]
    for i in range(0, 1500, 5):
        vectors[i] = vectors[0]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = (unit @ unit[query]).round(12)
        score[query] = -2
        hits += len(set(np.lexsort((np.arange(1500), -score))[:5]) & set(found[query]))
    assert hits / (5 * 30) >= 0.9 and found[0] == [5, 10, 15, 20, 25]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(table.filter("vec_id in (1, 2, 3)"), F.col("vec_id") == 1).count() == 2


def test_languages_on_held_out_texts(spark):
    # Two invented languages with different syllables.
    def other(seed, n):
        return prose(seed, n).translate(str.maketrans("aeioutrm", "yäöüíwzb"))

    rows = [(i, (prose if i % 2 else other)(i, 60), "aa" if i % 2 else "bb", None, 0, "x", 1) for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.train_languages(docs.filter("doc_id < 80"))
    tested = docs.filter("doc_id >= 80").select("lang", languages.identify_language(F.col("text"), model).alias("p")).collect()
    assert all(row.p.lang == row.lang for row in tested)
    odd = documents(spark, [None, "", "123 !?", "tari moke"]).select(languages.identify_language(F.col("text"), model).alias("p")).collect()
    assert [row.p.lang for row in odd] == ["und", "und", "und", "aa"]
    empty = languages.train_languages(docs.limit(0))
    assert docs.limit(1).select(languages.identify_language(F.col("text"), empty).alias("p")).first().p.lang == "und"


def test_toxicity_on_held_out_texts(spark):
    # "grumbo" and words that begin with "zarkl" stand for insults in this made-up data.
    rng = random.Random(1)
    rows = []
    for i in range(500):
        text = prose(i, 60).split()
        if i % 4 == 0:
            text.insert(rng.randrange(60), rng.choice(["Grumbo,", "zarkl" + prose(i, 1)]))
        rows.append((" ".join(text), int(i % 4 == 0), "en" if i % 3 else "fr", i))
    docs = spark.createDataFrame(rows, "text string, toxic int, lang string, n int")
    model = toxicity.train_toxicity(docs.filter("n < 400"))
    scored = docs.filter("n >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert np.mean([(row.score >= toxicity.THRESHOLD) == row.toxic for row in scored]) >= 0.9
    odd = documents(spark, odd_texts()).select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in odd) and odd[0].score == odd[1].score
    assert toxicity.train_toxicity(docs.filter("toxic = 0")) is None


def test_training_takes_each_text_once_and_no_more_than_stated(spark, monkeypatch):
    # Labels made up for the test; one text has many copies, and many rows have none.
    rows = [(prose(i, 20), i % 2, "en") for i in range(60)] + [(prose(0, 20), 0, "en"), (None, 1, "en")] * 100
    docs = spark.createDataFrame(rows, "text string, toxic int, lang string")
    monkeypatch.setattr(toxicity, "PART_TEXTS", 50)
    parts = toxicity.training_parts(toxicity.labelled_texts(docs)).collect()
    assert len(parts) == 4  # 160 labelled rows, at most 50 in a part
    assert sorted(t.toxic for part in parts for t in part.texts) == [0] * 30 + [1] * 30
    assert len({t.place for part in parts for t in part.texts}) == 60
    assert toxicity.train_toxicity(docs) is not None


def test_language_of_one_text_is_learned(spark):
    texts = [(prose(i, 20), f"l{i}") for i in range(8) for _ in range(50)]
    model = languages.train_languages(spark.createDataFrame(texts, "text string, lang string"), per_language=5)
    assert list(model.languages) == [f"l{i}" for i in range(8)]


def test_labels_of_another_table_train_the_same_model(spark):
    # "grumbo" stands for an insult in this made-up data; keys repeat, and some have no text or no label.
    rows = [(i, prose(i % 50, 20) + (" grumbo" if i % 3 == 0 else ""), "en" if i % 2 else None) for i in range(90)]
    docs = spark.createDataFrame([*rows, *rows[:9], (90, None, "en"), (91, "no label", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(91)] + [(91, None), (92, 1)], "doc_id long, toxic int")
    apart = toxicity.train_toxicity(docs, labels=labels)
    joined = toxicity.train_toxicity(docs.join(labels, "doc_id"))
    assert np.array_equal(apart.embeddings, joined.embeddings) and apart.offset == joined.offset
    assert toxicity.train_toxicity(docs, labels=labels.limit(0)) is None
