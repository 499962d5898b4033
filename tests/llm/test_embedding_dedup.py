"""Tests for cross-polytope LSH and embedding deduplication against an all-pairs reference."""

import math

import numpy as np
import pytest

from scrubwell.llm.cross_polytope import hadamard_transform, tuned_hasher, unit_rows
from scrubwell.llm.embedding_dedup import link_embeddings
from tests.support import to_multiset, reference_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & col).bit_count() for col in range(16)] for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize(
    ("dimension", "vectors"), [(3, 100), (64, 10**4), (100, 10**10)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(dimension, vectors):
    rng = np.random.default_rng(7)
    base, unrelated = map(unit_rows, rng.normal(size=(2, 1000, dimension)))
    hasher = tuned_hasher(dimension, vectors, 0.98, 1e-3)

    def collision_rate(other):
        return (
            (hasher.buckets(base) == hasher.buckets(other)[..., :1])
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        collision_rate(make_vectors_at_cosine(base, 0.98, rng)) >= 0.99
        and collision_rate(unrelated) < 0.2
    )


def test_links_and_components_match_brute_force(spark, either_join):
    rng = np.random.default_rng(0)
    centroids = unit_rows(rng.normal(size=(40, 64)))
    cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(40, size=200)])
    neighbors = make_vectors_at_cosine(
        centroids[cluster_ids], rng.uniform(0.975, 1, (len(cluster_ids), 1)), rng
    )
    chain = [centroids[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    vectors = rng.permutation(
        np.vstack([neighbors, neighbors[:60], *chain]).astype(np.float32)
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (unit_rows(vectors) @ unit_rows(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    components = reference_connected_components(
        [np.flatnonzero(row).tolist() for row in adjacency]
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(c), n == min(c)) for c in components for n in c
    ]
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = link_embeddings(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), tile_side=16
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    rows += [(100, [1.0, 2.0], 1)] * 2 + [(101, [1e30, 2e30], 1), (None, [1.0, 2.0], 1)]
    embeddings = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS point", "0 AS kept"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(100, 1, 100, True), (101, 1, 100, False)]
    assert to_multiset(link_embeddings(embeddings)) == to_multiset(expected)
    assert link_embeddings(embeddings.limit(0)).isEmpty()


def test_duplicate_id_uses_smallest_valid_vector(spark, no_broadcast):
    rows = [(1, None, 0), (1, [5.0, 0.0], 0), *[(1, [0.0, 1.0], 0)] * 30]
    rows += [(2, [0.0, 1.0], 0), (3, [0.01, 1.0], 0), (4, [5.0, 0.0], 0)]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]
    assert to_multiset(
        link_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    ) == to_multiset(expected)
