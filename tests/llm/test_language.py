"""Tests for the byte-level CNN language identifier and its held-out accuracy."""

import numpy as np
import pytest

from scrubwell.llm.byte_cnn import ByteCnn
from scrubwell.llm.language import fit_language_model, identify_languages
from scrubwell.llm.queries import document_languages
from scrubwell.sources.datasets import read_dataset
from tests.llm.corpus import (
    SYLLABLES,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_prose,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(n, 40, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    rows += [(None, "null"), ("123", "digits"), (generate_prose(0, 40), None)] + rows[
        :1
    ] * 500
    return fit_language_model(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA), steps=150
    )


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(3, filters=4)
    network.output += rng.normal(0, 0.3, network.output.shape)
    windows = rng.integers(256, size=(5, 12)).astype(np.uint8)
    labels = np.arange(5) % 3

    def loss():
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        loss_before = loss()
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        weights += step
        assert loss() - loss_before == pytest.approx((step * gradient).sum(), rel=0.05)
        weights -= step


def test_identifies_unseen_texts_using_all_windows(spark, model):
    texts = [generate_prose("unseen", 12, lang) for lang in SYLLABLES]
    texts += [
        f"{generate_prose(0, 300, 'bb')} {VERY_LONG_TEXT}",
        f"{generate_prose(0, 300)} {generate_prose(0, 240, 'bb')}",
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert [predictions[doc_id].lang_pred for doc_id in range(4)] == [*SYLLABLES, "aa"]
    assert 0.9 < predictions[3].score <= 1 and 0.4 < predictions[4].score < 0.65


def test_language_is_undetermined_without_letters_or_training_data(spark, model):
    docs = make_documents_df(spark, [None, "", " ", "12 + 3 😀", "漢"])
    predictions = collect_by_id(identify_languages(docs, model))
    assert [predictions[doc_id][-2:] for doc_id in range(4)] == [("und", 0)] * 4
    assert predictions[4].lang_pred in SYLLABLES
    untrained_model = fit_language_model(
        spark.createDataFrame([], LABELLED_TEXT_SCHEMA)
    )
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    docs = read_dataset(spark, medium_dir, "documents")
    rows = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
