"""Small document tables built by the tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, found string, size int"
SYLLABLES = ["ta", "ri", "mo", "ke", "lu", "san", "der", "vi", "no", "pel"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    """One row per text; the last two columns clash with names that operators use inside."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, short, very long, accented, repeated and ordinary texts."""
    return [None, "", " \n\t ", "one", "Ünïcode é ß 漢字 🙂 x", prose(1, 30_000), prose(2, 80), prose(2, 80), *(prose(i, 120) for i in range(3, 12))]
