"""End-to-end tests for the five pipeline stages on a corpus with injected test cases."""

from array import array
from collections import defaultdict

import tokenizers

import corpus_pipeline
from scrubwell.llm.pre_tokens import get_tokenizer_path
from scrubwell.llm.queries import BYTE_TOKENIZER
from scrubwell.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    VERY_LONG_TEXT,
    generate_paragraphs,
    generate_prose,
)

DOCUMENT_METADATA_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    clean_docs = [
        (generate_paragraphs(n, language=lang), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    passage = generate_prose("passage", 60)
    expected_by_input = {
        "1234 5678": None,
        clean_docs[0][0]: None,
        f"{clean_docs[3][0]} more": None,
        f"{generate_paragraphs('a')}\n{passage}": f"{generate_paragraphs('a')}\n{passage}",
        f"{passage}\n{generate_paragraphs('b')}": generate_paragraphs("b"),
        passage: None,
        # This password is fake test data.
        f"{generate_paragraphs('c')} password=abc123": f"{generate_paragraphs('c')} password=[SECRET]",
    }
    rows = enumerate([*clean_docs, *((text, "aa") for text in expected_by_input)])
    docs = spark.createDataFrame(
        [(n, t, lang, "web", len(t)) for n, (t, lang) in rows], DOCUMENT_METADATA_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = defaultdict(lambda: array("I"))
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[piece.doc_id].frombytes(piece.ids)
    decode = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).decode
    expected = enumerate(
        [*(text for text, _ in clean_docs), *expected_by_input.values()]
    )
    decoded_texts = {
        doc_id: decode(token_ids[:-1].tolist())
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded_texts == {doc_id: text for doc_id, text in expected if text}


def test_stages_preserve_schema_and_handle_edge_cases_and_empty_input(spark):
    rows = [
        (n, text, "aa", None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
    ]
    rows += [(None, generate_paragraphs(1), None, None, 0)] + [
        (99, generate_paragraphs(2), "aa", "web", 0)
    ] * 2
    input_df = spark.createDataFrame(rows, DOCUMENT_METADATA_SCHEMA)
    docs = input_df = input_df.selectExpr(
        "*", "'mine' AS score", "'mine' AS n_words", "'mine' AS rest"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, input_df.limit(0), "").collect() == []
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
    output_rows = docs.collect()
    assert all(
        row.n_chars == len(row.text) and row[-3:] == ("mine",) * 3
        for row in output_rows
    )
    assert [row.doc_id for row in output_rows].count(99) == 2 and None in [
        row.doc_id for row in output_rows
    ]
