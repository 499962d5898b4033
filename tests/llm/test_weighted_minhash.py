"""Tests for weighted MinHash, TF-IDF vectors and near-duplicate clustering against brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from scrubwell.llm.tfidf import build_shingle_vectors
from scrubwell.llm.weighted_minhash import (
    near_duplicate_classes,
    overlap,
    weighted_jaccard,
    compute_weighted_minhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import reference_connected_components


def reference_tfidf_vectors(texts):
    shingle_counts = []
    for text in texts:
        words = words_of(text and text.lower())
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingle_counts.append(Counter(tuple(words[i : i + 5]) for i in starts))
    doc_frequency = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: math.log(1 + len(texts) / n) ** 0.5
        for shingle, n in doc_frequency.items()
    }
    return [
        Counter({s: (1 + math.log(n)) * idf[s] for s, n in c.items()})
        for c in shingle_counts
    ]


def reference_duplicate_clusters(texts):
    vectors = {
        doc_id: vector
        for doc_id, vector in enumerate(reference_tfidf_vectors(texts))
        if vector
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(vectors, 2)
        if not vectors[a].keys().isdisjoint(vectors[b].keys())
        and (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total()
    ]
    cluster_ids = {
        node: min(component)
        for component in reference_connected_components(edges)
        for node in component
    }
    return {doc_id: cluster_ids.get(doc_id, doc_id) for doc_id in range(len(texts))}


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = rng.integers(2**63, size=300).astype(np.uint64)
    weights = rng.lognormal(size=300).astype(np.float32)
    left = features[:280], weights[:280]
    right = (
        features[20:],
        (weights * rng.lognormal(0, spread, 300)).astype(np.float32)[20:],
    )
    collision_rate = np.mean(
        compute_weighted_minhash(left, 4000) == compute_weighted_minhash(right, 4000)
    )
    similarity = weighted_jaccard(
        overlap(left, right).sum(), left[1].sum(), right[1].sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_document_frequencies_are_exact_across_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("scrubwell.llm.tfidf._BLOCK_BYTES", 2000)
    texts = [
        f"{generate_prose(n % 7, 30)} {generate_prose(f'own{n}', 20)} {generate_prose(0, 9)}"
        for n in range(40)
    ]
    texts += EDGE_CASE_TEXTS
    expected_totals = {
        n: vector.total()
        for n, vector in enumerate(reference_tfidf_vectors(texts))
        if vector
    }
    results = collect_by_id(build_shingle_vectors(make_documents_df(spark, texts)))
    assert {n: row.total for n, row in results.items()} == pytest.approx(
        expected_totals
    )
    weight_sums = {
        n: np.frombuffer(row.weights, np.float32).sum() for n, row in results.items()
    }
    assert weight_sums == pytest.approx(expected_totals, rel=1e-5)


def test_clusters_match_brute_force(spark, either_join):
    texts = [
        apply_random_edits(generate_prose(n % 3, 200), n % 8, n) for n in range(60)
    ]
    texts += [
        apply_random_edits(
            apply_random_edits(generate_prose(0, 200), 5, f"fork{n % 4}"), 1, n
        )
        for n in range(12)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda t, n: apply_random_edits(t, 2, n),
        initial=generate_prose("c", 200),
    )
    texts += [
        f"{generate_prose('frame', 80)} {generate_prose(f'body{n}', 60)}"
        for n in range(10)
    ]
    texts += [
        generate_prose("x", 90),
        generate_prose("x", 90).upper(),
        "too short",
        "too\nshort",
        "too shorts",
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    results = collect_by_id(near_duplicate_classes(make_documents_df(spark, texts)))
    expected = reference_duplicate_clusters(texts)
    assert 30 < len(set(expected.values())) < len(texts) - 30
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        expected.values()
    )


def test_large_clusters_and_long_texts_are_not_truncated(spark, no_broadcast):
    first_half = VERY_LONG_TEXT[: len(VERY_LONG_TEXT) // 2]
    texts = [VERY_LONG_TEXT, f"new {VERY_LONG_TEXT}", first_half]
    texts += [
        apply_random_edits(generate_prose("hot", 300), n % 2, n) for n in range(600)
    ]
    rows = near_duplicate_classes(make_documents_df(spark, texts)).collect()
    assert Counter(row.class_id for row in rows) == {0: 2, 2: 1, 3: 600}


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    texts = []
    for prefix, cluster_size in (("few", 2), ("many", 100)):
        words = [f"{prefix}{position}" for position in range(54)]
        texts.append(" ".join(words))
        for n in range(1, cluster_size):
            edit_position = 10 + n % 34
            texts.append(
                " ".join(
                    [*words[:edit_position], f"edit{n}", *words[edit_position + 1 :]]
                )
            )
    unrelated_texts = [f"unrelated{n}" for n in range(10_000)]
    rows = near_duplicate_classes(
        make_documents_df(spark, texts + unrelated_texts)
    ).collect()
    assert Counter(row.class_id for row in rows if not row.kept) == {0: 1, 2: 99}
