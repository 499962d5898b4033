"""Tests for pre-tokenization, token counts and the Viterbi codec against the reference libraries."""

import functools
import itertools
import random
from array import array

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubwell.llm.piece_codec import PrefixViterbi, decode_pieces, encode_pieces
from scrubwell.llm.pre_tokens import (
    BoundedCache,
    PreTokens,
    TokenizerFile,
    get_tokenizer_path,
)
from scrubwell.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, document_token_counts
from scrubwell.llm.token_counts import count_tokens, find_whole_tokens
from scrubwell.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_paragraphs,
)
from tests.support import collect_column

FRAGMENTS = [*"  \n\r\t ▁　'.;é😀", "the", "ing", "s", "12", "<s>", "<|endoftext|>"]
RANDOM_TEXTS = [
    "".join(random.Random(n).choices(FRAGMENTS, k=n % 40)) for n in range(400)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *RANDOM_TEXTS,
    *(" " * count + "a" for count in range(40)),
    *(generate_paragraphs(1, language=language) for language in ("aa", "bb", "cc")),
    VERY_LONG_TEXT,
]
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [PIECE_TOKENIZER, BYTE_TOKENIZER]
)


@functools.cache
def library_encoder(name):
    if name == PIECE_TOKENIZER:
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@PARAMETRIZE_TOKENIZERS
def test_pre_token_encoding_matches_full_text_encoding(spark, name):
    tokenizer = TokenizerFile(spark, get_tokenizer_path(name)).load()

    def assert_matches_library(texts):
        pre_tokens = PreTokens(pa.array(["sliced off", *texts])[1:], tokenizer)
        encoded = tokenizer.encode_each(pre_tokens.distinct.to_pylist())
        ids, offsets = pre_tokens.join_ids(
            [array("i", token_ids).tobytes() for token_ids in encoded]
        )
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == list(map(library_encoder(name), texts))

    assert_matches_library(
        [f"a{c}b {c} 1{c}.{c}{c}  x{c}  " for c in map(chr, range(0x3100))]
    )
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
    ).map("".join)
    settings(max_examples=300)(
        given(st.lists(text_strategy, max_size=4))(assert_matches_library)
    )()


@PARAMETRIZE_TOKENIZERS
def test_token_counts_match_library(spark, name):
    results = collect_by_id(
        count_tokens(make_documents_df(spark, TEXTS), get_tokenizer_path(name))
    )
    expected = [len(library_encoder(name)(text or "")) for text in TEXTS]
    assert [results[doc_id].n_tokens for doc_id in range(len(TEXTS))] == expected


def test_whole_word_tokens_skip_bpe_merges(spark):
    path = get_tokenizer_path(PIECE_TOKENIZER)
    assert " the" in find_whole_tokens(TokenizerFile(spark, path).load())
    counts = count_tokens(
        make_documents_df(spark, ["the house of xqzzyv"]), path
    ).first()
    assert counts.n_whole == 3 and counts.n_tokens > 4


def test_query_counts_bytes_and_flags_long_documents(spark, small_dir):
    results = collect_by_id(document_token_counts(spark, small_dir))
    for doc in read_dataset(spark, small_dir, "documents").collect():
        token_count = len(library_encoder(PIECE_TOKENIZER)(doc.text))
        assert results[doc.doc_id][1:4] == (
            len(doc.text.encode()),
            token_count,
            token_count > 4096,
        )


def test_full_cache_recomputes_uncached_values(monkeypatch):
    monkeypatch.setattr("scrubwell.llm.pre_tokens._REMEMBERED", 2)
    cache_misses = []
    cache = BoundedCache(lambda texts: cache_misses.extend(texts) or map(len, texts))
    assert (
        cache(pa.array(["a", "bb", "ccc"]))
        == cache(pa.array(["a", "bb", "ccc"]))
        == [1, 2, 3]
    )
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_viterbi_ids_match_library_and_round_trip(spark):
    path = get_tokenizer_path(PIECE_TOKENIZER)
    results = collect_by_id(
        decode_pieces(encode_pieces(make_documents_df(spark, TEXTS), path), path)
    )
    for doc_id, text in enumerate(text or "" for text in TEXTS):
        assert results[doc_id].ids == library_encoder(PIECE_TOKENIZER)(text)
        assert results[doc_id].text == text.replace("▁", " ")
        assert results[doc_id].lossless == ("▁" not in text)


def test_edge_case_ids_decode_without_error(spark):
    edge_case_ids = [None, [1, 2], [None, -5, 10**6], [258]]
    ids_df = spark.createDataFrame([(ids,) for ids in edge_case_ids], "ids array<int>")
    decoded = collect_column(
        decode_pieces(ids_df, get_tokenizer_path(PIECE_TOKENIZER)), "text"
    )
    assert decoded == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_unigram_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    pieces = ["a", "b", "ab", "ba", "aab", "bab", "abab", "bbbb"]
    scores = {piece: -rng.uniform(1, 4) for piece in pieces}

    def best_score(word):
        candidate_scores = (
            scores[p] + best_score(word[len(p) :]) for p in pieces if word.startswith(p)
        )
        return max(candidate_scores, default=0)

    words = [
        "".join(letters)
        for n in range(8)
        for letters in itertools.product("ab", repeat=n)
    ]
    segmentations = dict(PrefixViterbi(scores, by_merges=False).segment(words * 2))
    assert segmentations.keys() == set(words)
    for word, parts in segmentations.items():
        assert "".join(parts) == word and sum(map(scores.get, parts)) == pytest.approx(
            best_score(word)
        )
