"""Tests for the conditional random field, document quality metrics and quality filtering."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from scrubwell.llm.crf import ChainCrf
from scrubwell.llm.line_quality import fit_line_model, evaluate_quality
from scrubwell.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_paragraphs,
    generate_prose,
    words_of,
)

SEQUENCE_LENGTHS = np.array([3, 0, 1, 6, 2])
RATING_SCHEMA = "doc_id long, quality int"


def generate_menu_text(seed, num_lines):
    return "\n".join(
        " | ".join(generate_prose(f"menu{seed}/{n}", 12).split())
        for n in range(num_lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_menu_text(n, 5)
            if n % 4 == 0
            else f"Home page\n{generate_paragraphs(n)}"
        )
        for n in range(80)
    ]
    ratings = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (None, 1),
        (1, None),
        (999, 0),
        (0, 1),
    ]
    return fit_line_model(
        make_documents_df(spark, texts), spark.createDataFrame(ratings, RATING_SCHEMA)
    )


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    return crf, rng.normal(size=(SEQUENCE_LENGTHS.sum(), 4))


def score_all_label_paths(crf, features):
    """Yield one dict per sequence that maps every possible label path to its score."""
    for emission_scores in np.split(
        features @ crf.emission, np.cumsum(SEQUENCE_LENGTHS)[:-1]
    ):
        yield {
            path: sum(row[label] for row, label in zip(emission_scores, path))
            + sum(crf.transition[pair] for pair in itertools.pairwise(path))
            for path in itertools.product(range(3), repeat=len(emission_scores))
        }


def counts_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_viterbi_finds_highest_scoring_path(field):
    crf, features = field
    best_labels = [
        label
        for scores in score_all_label_paths(*field)
        for label in max(scores, key=scores.get)
    ]
    assert crf.decode(features, SEQUENCE_LENGTHS).tolist() == best_labels
    assert best_labels != (features @ crf.emission).argmax(axis=1).tolist()


def test_log_likelihood_gradients_match_finite_differences(field):
    crf, features = field
    labels = np.arange(len(features)) % 3

    def loss():
        observed_paths = np.split(labels, np.cumsum(SEQUENCE_LENGTHS)[:-1])
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in zip(score_all_label_paths(*field), observed_paths)
        )

    gradients = crf.gradients(features, labels, SEQUENCE_LENGTHS)
    for weights, gradient in zip((crf.emission, crf.transition), gradients):
        loss_before = loss()
        weights[1, 2] += 1e-6
        assert (loss() - loss_before) / 1e-6 == pytest.approx(gradient[1, 2], abs=1e-3)


def test_quality_metrics_match_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b c a b c #*$%&|<>",
        VERY_LONG_TEXT,
        generate_menu_text(0, 3) * 2,
    ]
    results = collect_by_id(evaluate_quality(make_documents_df(spark, texts), model))
    for doc_id, expected in enumerate(map(counts_by_hand, texts)):
        assert {name: results[doc_id][name] for name in expected} == expected
        assert not (results[doc_id].base_failed and results[doc_id].kept)


def test_content_share_determines_whether_document_is_kept(spark, model):
    mostly_content = (
        f"Home page\n\n{generate_paragraphs('new')}\n{generate_menu_text('new', 2)}"
    )
    mostly_menus = (
        f"{generate_paragraphs('new', count=2)}\n{generate_menu_text('new', 12)}"
    )
    results = collect_by_id(
        evaluate_quality(
            make_documents_df(spark, [mostly_content, mostly_menus]), model
        )
    )
    assert results[0].kept and results[0].boilerplate_lines == [0, 6, 7]
    assert not results[1].base_failed and not results[1].kept
    assert results[1].content_share == pytest.approx(90 / results[1].n_words)


def test_untrained_model_labels_every_line_as_content(spark):
    docs = make_documents_df(spark, [generate_menu_text(0, 9)])
    untrained_model = fit_line_model(docs, spark.createDataFrame([], RATING_SCHEMA))
    assert evaluate_quality(docs, untrained_model).first().content_share == 1


def test_predictions_match_held_out_ratings(spark, medium_dir):
    docs, ratings = (
        read_dataset(spark, medium_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, fit_line_model(docs, ratings.filter("doc_id % 2 = 0"))
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        ratings.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(held_out_df.select("quality", "kept").collect())
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(5 * confusion_matrix[0, True], 1)
