"""The stages in a row on odd documents with extra columns."""

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, prose


def test_pipeline_keeps_one_of_each_good_text(spark, workdir):
    texts = odd_texts() + [prose(50 + i // 3, 200) + " end" * (i % 3) for i in range(30)]
    documents(spark, texts).write.parquet(str(workdir / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(workdir))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "found", "size", "ids", "offsets", "decoded"]
    rows = found.collect()
    # Null, blank and short texts fail the rules; of copies the first stays.
    good = {5, 6, *range(8, 17), *range(17, 47, 3)}
    assert {row.doc_id for row in rows} <= good and len({row.doc_id for row in rows}) > len(good) / 2
    assert all(row.text == texts[row.doc_id] == row.decoded and row.found == "x" and row.n_chars == len(row.text) for row in rows)
