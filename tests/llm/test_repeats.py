"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import duckdb
import pytest

from scrubwell.llm.queries import REPEATED_PASSAGE_REMOVAL_SQL, repeated_passage_removal
from scrubwell.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import to_multiset


def reference_kept_words(texts, window_size):
    seen_windows, kept_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for i in range(len(words) - window_size + 1):
            window = " ".join(words[i : i + window_size])
            if window in seen_windows:
                removed_positions.update(range(i, i + window_size))
            seen_windows.add(window)
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return kept_words


def assert_matches_brute_force(spark, texts, min_words, anchor_words):
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts), min_words=min_words, anchor_words=anchor_words
    )
    results = collect_by_id(deduplicated_df)
    for doc_id, kept_words in enumerate(reference_kept_words(texts, min_words)):
        word_count = len(words_of(texts[doc_id]))
        assert words_of(results[doc_id].text) == kept_words
        assert (results[doc_id].n_words, results[doc_id].n_removed) == (
            word_count,
            word_count - len(kept_words),
        )
        assert word_count > len(kept_words) or results[doc_id].text == texts[doc_id]


@pytest.mark.parametrize(("min_words", "anchor_words"), [(7, 1), (8, 3), (6, 6)])
def test_handles_false_anchor_matches_in_small_vocabulary(
    spark, min_words, anchor_words
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(70))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, min_words, anchor_words)


def test_handles_high_frequency_passages_and_edge_case_texts(spark, no_broadcast):
    texts = [
        f"{generate_prose(n, n % 30)}\n{generate_prose('hot', 18 + n % 9)} {generate_prose(-n, 5)}"
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, VERY_LONG_TEXT, VERY_LONG_TEXT[-900:]]
    assert_matches_brute_force(spark, texts, 20, 8)


def test_repeats_are_maximal_and_remaining_whitespace_is_preserved(spark):
    passage = generate_prose("passage", 60)
    short_passage = generate_prose("short", 19)
    docs = make_documents_df(
        spark,
        [f"a {passage} b {short_passage}", f"c\td\n{passage}\ne  {short_passage}"],
    )
    assert to_multiset(find_repeats(docs)) == to_multiset([(1, 2, 62)])
    assert collect_by_id(remove_repeats(docs))[1].text == f"c\td\ne  {short_passage}"


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(REPEATED_PASSAGE_REMOVAL_SQL).fetchall()
    assert to_multiset(repeated_passage_removal(spark, small_dir)) == to_multiset(
        expected
    )
