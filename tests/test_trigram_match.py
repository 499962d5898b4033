"""Tests that candidate name pairs are pruned early without dropping true matches."""

import random
from string import ascii_lowercase

import numpy as np
from pyspark.sql.functions import xxhash64

from scrubwell.operators import trigram_match
from scrubwell.operators.lookup import KEY
from tests.support import to_multiset, collect_column
from tests.test_similarity import compute_expected_matches


def test_numpy_xxhash64_matches_spark(spark):
    expected = collect_column(
        spark.range(-3, 3).select(xxhash64("id").alias("hash")), "hash"
    )
    assert trigram_match._xxhash64(np.arange(-3, 3)).tolist() == expected


def test_bitmasks_prune_pairs_that_share_only_one_word(spark):
    rng = random.Random(3)
    existing_names = [
        "".join(rng.choices(ascii_lowercase, k=8)) + " technologies" for _ in range(600)
    ]
    incoming_names = ["0" + name[1:] for name in existing_names[:200]]
    names = [*incoming_names, *existing_names, "ab", None]
    rows = [(key, name, key < len(incoming_names)) for key, name in enumerate(names)]
    names_df = spark.createDataFrame(rows, f"{KEY} long, name string, is_new boolean")
    expected_pairs = {
        match[:2] for match in compute_expected_matches(incoming_names, existing_names)
    }
    for size_threshold in (0, len(incoming_names)):
        candidates = to_multiset(
            trigram_match.find_candidates(names_df, 0.7, 0.01, size_threshold)
        )
        assert expected_pairs <= {
            (names[new_key], names[known_key]) for new_key, known_key in candidates
        }
        assert len(candidates) < 2 * len(expected_pairs)
