"""Operators that pass documents through keep columns whose names they might use themselves."""

import os

from tests.llm.rows import documents, odd_texts, prose
from tillroll.llm import near_duplicates, pieces, quality, repeats


def test_all_columns_pass_through(spark):
    texts = odd_texts() + [prose(60, 300), prose(60, 300) + " end", "short"]
    docs = documents(spark, texts).selectExpr(
        "*", "1 AS _gone", "2 AS repeats", "3 AS _quality_verdict", "4 AS _pieces", "5 AS measures", "'7' AS `with.dot`"
    )
    assert quality.keep_good_documents(docs).columns == docs.columns
    judged = {row.doc_id for row in quality.judge_documents(docs.select("doc_id", "text")).filter("quality.kept").collect()}
    assert {row.doc_id for row in quality.keep_good_documents(docs).collect()} == judged and judged
    encoded = pieces.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert encoded.columns == [*docs.columns, "ids", "offsets", "decoded"] and {row._pieces for row in encoded.collect()} == {4}
    for operator in (near_duplicates.drop_near_duplicates, repeats.without_repeats):
        found = operator(docs)
        assert found.columns == docs.columns and {(row._gone, row.repeats) for row in found.collect()} == {(1, 2)}
