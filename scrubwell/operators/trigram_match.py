"""Fuzzy matching of new names against known names by trigram similarity.

Candidate pairs are names that share a MinHash LSH bucket. Names with a long common substring can
skew a bucket without reaching the similarity threshold, so oversized buckets are split by prefix
filtering, which loses no qualifying pair. Within a bucket, a small trigram bitmask prunes most
pairs that cannot qualify. The remaining candidates are then verified against the full strings.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bool_and,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    transform,
    try_divide,
    xxhash64,
)

from scrubwell.functions.text import plain_name, trigrams
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.operators.similarity import with_names
from scrubwell.session import get_shuffle_partitions
from scrubwell.sources.scratch import materialize
from scrubwell.sources.shipping import distribute_library

_HASHES_PER_BAND = 6
# Each name explodes to one row per band, so each task joins one to two million rows.
_NAMES_PER_TASK = 40_000
# A name's trigram count and the two halves of a 128-bit mask in which each trigram sets one bit.
_SKETCH_COLUMNS = ("size", "low", "high")
# Comparing masks is cheap, so splitting only pays off for buckets with hundreds of new names.
_MAX_BUCKET_SIZE = 512
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def match_new_names(
    incoming_df: DataFrame,
    known_df: DataFrame,
    column: str,
    threshold: float = 0.7,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Match names found only in ``incoming_df`` to similar names in ``known_df``.

    ``similarity`` is the exact Jaccard similarity of the two trigram sets and is at least
    ``threshold``. A pair exactly at the threshold is missed with probability ``miss_rate``; more
    similar pairs are missed far less often.
    """
    name = plain_name(col(column)).alias("name")
    name_lookup = Lookup(
        incoming_df.select(name, lit(True).alias("is_new"))
        .unionByName(known_df.select(name, lit(False).alias("is_new")))
        .groupBy("name")
        .agg(bool_and("is_new").alias("is_new"))
        .withColumn(KEY, monotonically_increasing_id())
    )
    new_trigrams = trigrams(col("id_name"))
    known_trigrams = trigrams(col("other_name"))
    similarity = try_divide(
        size(array_intersect(new_trigrams, known_trigrams)),
        size(array_union(new_trigrams, known_trigrams)),
    )
    return (
        with_names(
            find_candidates(
                name_lookup.entries, threshold, miss_rate, _MAX_BUCKET_SIZE
            ),
            name_lookup,
            "name",
        )
        .select(
            col("id_name").alias("new_name"),
            col("other_name").alias("known_name"),
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def find_candidates(
    names_df: DataFrame, threshold: float, miss_rate: float, max_bucket_size: int = 16
) -> DataFrame:
    """Return candidate pairs as the keys of a new name (``id``) and a known name (``other``).

    ``names_df`` must have the columns ``KEY``, ``name`` and ``is_new``. Buckets with more than
    ``max_bucket_size`` new names are split; in any other bucket, a known name's mask is compared
    with at most that many masks.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    # Halve the hashes so that adding a hash function's index cannot overflow.
    trigram_hashes = transform(
        trigrams(col("name")), lambda trigram: shiftright(xxhash64(trigram), 1)
    )
    num_partitions = max(
        get_shuffle_partitions(names_df.sparkSession),
        names_df.count() // _NAMES_PER_TASK,
    )
    trigram_sets = names_df.repartition(num_partitions, KEY).select(
        col(KEY).alias("id"), "is_new", trigram_hashes.alias("trigrams")
    )
    bands = math.ceil(math.log(miss_rate) / math.log(1 - threshold**_HASHES_PER_BAND))
    bucket, is_new = col(KEY), col("is_new")
    new_df = _explode_buckets(
        materialize(_minhash_buckets(trigram_sets.filter(is_new), bands))
    )
    known_df = _explode_buckets(_minhash_buckets(trigram_sets.filter(~is_new), bands))
    skewed_buckets = Lookup(
        new_df.groupBy(bucket).count().filter(col("count") > max_bucket_size),
        selective=True,
    )
    if not skewed_buckets.is_empty:
        skewed_df = materialize(
            skewed_buckets.matching(new_df.unionByName(known_df), bucket)
        )
        split_df = materialize(
            _split_by_rare_trigrams(skewed_df, trigram_sets, threshold)
        )
        new_df = skewed_buckets.not_matching(new_df, bucket).unionByName(
            split_df.filter(is_new)
        )
        known_df = skewed_buckets.not_matching(known_df, bucket).unionByName(
            split_df.filter(~is_new)
        )
    return _find_candidate_pairs(new_df, known_df, threshold, num_partitions)


def _minhash_buckets(trigram_sets: DataFrame, bands: int) -> DataFrame:
    """Compute each name's ``_SKETCH_COLUMNS`` and ``buckets`` (one per band) without a shuffle."""
    distribute_library(trigram_sets.sparkSession)
    schema = (
        "id long, is_new boolean, size int, low long, high long, buckets array<long>"
    )
    return trigram_sets.mapInArrow(partial(_sketch_batches, bands=bands), schema)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], bands: int
) -> Iterator[pa.RecordBatch]:
    """Compute trigram bitmasks and MinHash buckets for each Arrow batch.

    Most trigrams repeat across names, so each hash function runs only on a batch's distinct ones.
    """
    for input_batch in batches:
        batch = input_batch.filter(
            pc.greater(input_batch["trigrams"].value_lengths(), 0)
        )
        if not batch.num_rows:
            continue
        sizes = batch["trigrams"].value_lengths()
        flat_trigrams = batch["trigrams"].flatten().to_numpy()
        starts = np.cumsum(sizes.to_numpy()) - sizes.to_numpy()
        bits, is_high = np.int64(1) << (flat_trigrams & 63), flat_trigrams & 64 > 0
        masks = [
            np.bitwise_or.reduceat(bits * in_half, starts)
            for in_half in (~is_high, is_high)
        ]
        unique_trigrams, inverse = np.unique(flat_trigrams, return_inverse=True)
        buckets = np.zeros((bands, batch.num_rows), np.int64)
        for band, index in np.ndindex(bands, _HASHES_PER_BAND):
            hashes = _xxhash64(unique_trigrams + (band + 1) * _HASHES_PER_BAND + index)
            buckets[band] = _xxhash64(
                buckets[band] ^ np.minimum.reduceat(hashes[inverse], starts)
            )
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * bands
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets.T.ravel())
        columns = [batch["id"], batch["is_new"], sizes, *masks, bucket_lists]
        yield pa.record_batch(
            columns, names=["id", "is_new", *_SKETCH_COLUMNS, "buckets"]
        )


def _xxhash64(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """Return the XXH64 hash of each 64-bit integer."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _XXH64_PRIMES)
    acc = values.view(np.uint64) * prime2
    acc = (acc << 31 | acc >> 33) * prime1 ^ (prime5 + np.uint64(seed + 8))
    acc = (acc << 27 | acc >> 37) * prime1 + prime4
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return (acc ^ acc >> 32).view(np.int64)


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select("id", "is_new", *_SKETCH_COLUMNS, explode("buckets").alias(KEY))


def _find_candidate_pairs(
    new_df: DataFrame, known_df: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """Return the pairs that share a bucket and whose masks do not rule out reaching ``threshold``.

    Each bit set in only one of the two masks implies at least one trigram that the names do not
    share. The upper 32 bits of the bucket key suffice as the join key, since a collision only
    adds a false positive to filter out.
    """
    bucket = shiftright(KEY, 32).cast("int").alias("bucket")
    other_columns = [col(name).alias(f"other_{name}") for name in _SKETCH_COLUMNS]
    new_df = new_df.select(bucket, "id", *_SKETCH_COLUMNS).repartition(
        num_partitions, "bucket"
    )
    known_df = known_df.select(
        bucket, col("id").alias("other"), *other_columns
    ).repartition(num_partitions, "bucket")
    hamming_distance = expr("bit_count(low ^ other_low) + bit_count(high ^ other_high)")
    max_distance = (col("size") + col("other_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + 1e-9
    pairs_df = known_df.join(new_df.hint("shuffle_hash"), "bucket")
    return (
        pairs_df.filter(hamming_distance <= max_distance)
        .select("id", "other")
        .distinct()
    )


def _split_by_rare_trigrams(
    skewed_df: DataFrame, trigram_sets: DataFrame, threshold: float
) -> DataFrame:
    """Split each of a name's buckets into one sub-bucket per rare trigram (prefix filtering).

    With trigrams sorted by ascending frequency, two similar sets must share a trigram within a
    short prefix of each, and the prefix is shorter still for the smaller set. Either the new or
    the known name may be the smaller one, so a sub-bucket is created for each case.
    """
    trigram = col("trigram")
    skewed_sets = trigram_sets.join(skewed_df, "id", "left_semi")
    exploded_df = materialize(
        skewed_sets.select("id", explode("trigrams").alias("trigram"))
    )
    frequencies = Lookup(exploded_df.groupBy(trigram.alias(KEY)).count())
    frequency_window = Window.partitionBy("id").orderBy("count", "trigram")
    ranked_df = frequencies.attach(exploded_df, trigram).withColumn(
        "rank", row_number().over(frequency_window)
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("size") - col("rank") + 1 >= col("size") * min_overlap_ratio - 1e-9

    is_smaller = col("is_new") == col("new_is_smaller")
    return (
        skewed_df.join(ranked_df, "id")
        .filter(is_in_prefix(threshold))
        .withColumn("new_is_smaller", explode(lit([True, False])))
        .filter(~is_smaller | is_in_prefix(2 * threshold / (1 + threshold)))
        .select(
            "id",
            "is_new",
            *_SKETCH_COLUMNS,
            xxhash64(KEY, "trigram", "new_is_smaller").alias(KEY),
        )
    )
