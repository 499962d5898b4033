"""Tests for every text operator on null IDs, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import lit

from scrubwell.llm.language import fit_language_model, identify_languages
from scrubwell.llm.line_quality import fit_line_model, evaluate_quality
from scrubwell.llm.packing import pack_documents
from scrubwell.llm.piece_codec import encode_pieces
from scrubwell.llm.pre_tokens import get_tokenizer_path
from scrubwell.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from scrubwell.llm.repeats import remove_repeats
from scrubwell.llm.secret_scan import redact_secrets
from scrubwell.llm.token_counts import count_tokens
from scrubwell.llm.weighted_minhash import drop_near_duplicates
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_paragraphs
from tests.support import to_multiset

ROWS = [(1, generate_paragraphs(1))] * 2 + [
    (None, generate_paragraphs(1)),
    (-7, generate_paragraphs(2)),
]
ROWS += [(3, None), (None, None)]
CONFLICTING_COLUMN_NAMES = "_result _key _probe _salt row spans owner document block group start digest".split()

OPERATORS = {
    "language": lambda docs: identify_languages(
        docs, fit_language_model(docs, steps=5)
    ),
    "quality": lambda docs: evaluate_quality(docs, fit_line_model(docs, docs)),
    "near_duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "secrets": redact_secrets,
    "counts": lambda docs: count_tokens(docs, get_tokenizer_path(PIECE_TOKENIZER)),
    "pieces": lambda docs: encode_pieces(docs, get_tokenizer_path(PIECE_TOKENIZER)),
}


@pytest.fixture
def docs(spark):
    extra_columns = {
        name: lit(name) for name in ["lang", *CONFLICTING_COLUMN_NAMES]
    } | {"quality": lit(1)}
    return (
        spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_with_nothing_to_remove_are_unchanged(docs, name):
    result_df = OPERATORS[name](docs)
    assert to_multiset(result_df.select(docs.columns)) == to_multiset(docs)
    assert len(result_df.collect()) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_output_column_overwrites_existing_column(docs):
    counts_df = OPERATORS["counts"](docs.withColumn("n_tokens", lit("stale")))
    assert [dtype for name, dtype in counts_df.dtypes if name == "n_tokens"] == [
        "bigint"
    ]


def test_every_row_is_packed(docs):
    pieces = pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER))
    assert to_multiset(pieces.filter("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
    assert (
        pack_documents(docs.limit(0), get_tokenizer_path(BYTE_TOKENIZER)).collect()
        == []
    )


def test_redacts_secrets_with_null_or_duplicate_ids(spark):
    # These credentials are fake test data.
    rows = [
        (None, "token=abcdef"),
        (1, "a token=abcdef"),
        (1, "a token=abcdef"),
        (1, "plain"),
    ]
    expected = [(doc_id, text.replace("abcdef", "[SECRET]")) for doc_id, text in rows]
    assert to_multiset(
        redact_secrets(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ) == to_multiset(expected)
