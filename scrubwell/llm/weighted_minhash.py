"""Near-duplicate document detection using weighted Jaccard similarity of TF-IDF shingles.

Signatures use improved consistent weighted sampling (Ioffe, 2010). Documents that share an LSH
band become candidate pairs, and are linked only after their exact similarity is verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    mode,
    sha2,
    struct,
    when,
    xxhash64,
)

from scrubwell.llm.arrays import mix64
from scrubwell.llm.steps import min_reachable_node, staged
from scrubwell.llm.tasks import Columns, map_slices
from scrubwell.llm.tfidf import build_shingle_vectors
from scrubwell.operators.lookup import KEY, Lookup, salted_join
from scrubwell.sources.scratch import materialize

Vector = tuple[np.ndarray, np.ndarray]
Weight = Column | float

_FEATURES_PER_BATCH = 128
# Weights are stored as float32; rounding must not exclude a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def compute_weighted_minhash(vector: Vector, num_samples: int) -> np.ndarray:
    """Compute a weighted MinHash signature.

    The probability that two vectors agree on a sample equals their weighted Jaccard similarity.
    """
    seeds = mix64(np.arange(1, 3 * num_samples + 1))
    min_cost = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    sample_indices = np.arange(num_samples)
    for offset in range(0, len(vector[0]), _FEATURES_PER_BATCH):
        features, weights = (
            values[offset : offset + _FEATURES_PER_BATCH] for values in vector
        )
        bits = (
            mix64(features[:, None] + seeds).view(np.uint32).reshape(-1, 6, num_samples)
        )
        uniform = ((bits[:, :5] >> 9).view(np.int32).astype(np.float32) + 0.5) / 2**23
        rate = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        shift = uniform[:, 4]
        step = np.floor(np.log(weights)[:, None] / rate + shift)
        cost = np.log(scale) - rate * (step - shift + 1)
        best = cost.argmin(axis=0), sample_indices
        sample = features[best[0]] + mix64(step[best].astype(np.int64))
        signature = np.where(cost[best] < min_cost, sample, signature)
        min_cost = np.minimum(cost[best], min_cost)
    return signature


def overlap(first: Vector, second: Vector) -> np.ndarray:
    """For each feature of ``first``, return the smaller of its two weights (0 if not shared)."""
    _, first_idx, second_idx = np.intersect1d(
        first[0], second[0], assume_unique=True, return_indices=True
    )
    min_weights = np.zeros(len(first[1]))
    min_weights[first_idx] = np.minimum(first[1][first_idx], second[1][second_idx])
    return min_weights


def weighted_jaccard(
    intersection: Weight, first_total: Weight, second_total: Weight
) -> Weight:
    """Divide the sum of per-feature minimum weights (``intersection``) by the sum of maximums."""
    return intersection / (first_total + second_total - intersection)


@staged
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_samples: int = 5,
    idf_power: float = 0.5,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id``.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true for that document.

    Documents are linked transitively when their similarity is at least ``threshold``. The default
    bands miss one in 20,000 pairs at similarity 0.8, and fewer above that. Similarity does not
    depend on cluster size for clusters of up to 1% of the documents. More frequent text is
    down-weighted as boilerplate; the default ``idf_power`` dampens this effect, since such text
    may also be a heavily duplicated document.

    A document with null text or no words forms its own cluster. Rows with a null id are dropped,
    and rows that share an id are treated as copies of the same document.
    """
    threshold -= _ROUNDING_TOLERANCE
    # Similarity is bounded by the fraction of a document's weight shared with other documents.
    vectors = build_shingle_vectors(
        docs, shingle_words, idf_power, min_shared=threshold
    )
    digest = sha2(concat("features", "weights"), 256)
    vectors = materialize(vectors.withColumn("digest", digest))
    vector = struct(col("doc_id").alias(KEY), "total", "shared", "features", "weights")
    representatives = vectors.groupBy("digest").agg(F.min(vector).alias("vector"))
    unique_vectors = Lookup(representatives.select("digest", "vector.*"))

    members = materialize(
        _assign_lsh_buckets(unique_vectors.entries, bands, band_samples)
    )
    leader_pairs = materialize(
        _compare_pairs(_find_leader_pairs(members), unique_vectors, threshold)
    )
    remaining_pairs = _compare_pairs(
        _find_remaining_pairs(members, leader_pairs, threshold),
        unique_vectors,
        threshold,
    )
    edges = leader_pairs.union(remaining_pairs).filter("is_link").select("a", "b")

    components = unique_vectors.entries.join(min_reachable_node(edges), KEY, "left")
    classes = components.select(
        col("digest").alias(KEY), coalesce("least", KEY).alias("class_id")
    )
    assignments = Lookup(classes).attach(
        vectors.select("doc_id", "digest"), col("digest"), "inner"
    )
    ids = docs.select(col("doc_id").cast("long")).dropna()
    return (
        assignments.select("doc_id", "class_id")
        .union(ids.select("doc_id", "doc_id"))
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
        .withColumn("kept", col("doc_id") == col("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``near_duplicate_classes`` marks as not ``kept``."""
    duplicates = near_duplicate_classes(docs, **options).filter("NOT kept")
    duplicate_ids = Lookup(duplicates.select(col("doc_id").alias(KEY)), selective=True)
    wrapped = docs.select(struct("*").alias("row"))
    return duplicate_ids.not_matching(wrapped, col("row.doc_id").cast("long")).select(
        "row.*"
    )


def _assign_lsh_buckets(vectors: DataFrame, bands: int, band_samples: int) -> DataFrame:
    """Assign each ``member`` to one LSH ``bucket`` per band.

    Members with a larger fraction of shared weight sort first.
    """

    def compute_buckets(batch: pa.RecordBatch) -> Columns:
        signatures = [
            compute_weighted_minhash(vector, bands * band_samples)
            for vector in _decode_vectors(batch)
        ]
        positional_hashes = mix64(
            np.array(signatures) + np.arange(bands * band_samples, dtype=np.uint64)
        )
        buckets = (
            positional_hashes.reshape(-1, bands, band_samples)
            .sum(axis=2)
            .view(np.int64)
        )
        return {name: batch[name] for name in (KEY, "total", "shared")} | {
            "buckets": list(buckets)
        }

    schema = f"{KEY} long, total double, shared double, buckets array<long>"
    unique_fraction = (1 - col("shared") / col("total")).alias("own_share")
    member = struct(unique_fraction, "total", "shared", col(KEY).alias("id"))
    bucketed = map_slices(vectors, compute_buckets, schema, by="features").withColumn(
        "member", member
    )
    return bucketed.select(explode("buckets").alias("bucket"), "member")


def _find_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each document ``a`` with ``b``, the most frequent leader of its buckets.

    A bucket's leader is its first member in sort order. This resolves a cluster of near-duplicates
    of any size with one comparison per document.
    """
    leaders = (
        members.groupBy(col("bucket").alias(KEY))
        .agg(F.min("member").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        Lookup(leaders.select(KEY, col("leader.id").alias("b")))
        .attach(
            members.select("bucket", col("member.id").alias("a")),
            col("bucket"),
            "inner",
        )
        .groupBy("a")
        .agg(mode("b", deterministic=True).alias("b"))
        .filter("a != b")
    )


def _find_remaining_pairs(
    members: DataFrame, leader_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Find the remaining candidate pairs in each bucket that could still merge two clusters.

    Documents linked to the same leader already form a ``group``, so pairs are generated only for
    those outside a bucket's largest group, and only if their similarity upper bound reaches the
    threshold. Two documents compared with the same leader cannot overlap more with each other
    than with the leader, unless they share a feature the leader lacks. Such pairs are found
    through an additional bucket for that feature.
    """
    leader_columns = {
        "leader": coalesce("b", "id"),
        "group": when(col("is_link"), col("b")).otherwise(col("id")),
        "common": coalesce("common", "shared"),
    }
    columns = ["bucket", "id", "total", "shared", *leader_columns]
    leader_results = leader_pairs.withColumnRenamed("a", "id")
    members = materialize(
        members.select("bucket", "member.*")
        .join(leader_results.select("id", "b", "is_link", "common"), "id", "left")
        .withColumns(leader_columns)
        .select(*columns)
    )
    extra_members = (
        leader_results.withColumns(leader_columns | {"common": col("shared")})
        .withColumn("extra", explode("extras"))
        .withColumn("bucket", xxhash64("leader", "extra"))
    )
    probes = _find_minority_members(members, threshold).union(
        extra_members.filter("NOT is_link").select(*columns)
    )
    candidates = salted_join(
        members.union(extra_members.select(*columns)),
        probes.select("bucket", struct(*columns[1:]).alias("other")),
        "bucket",
    )
    max_overlap = when(
        col("leader") == col("other.leader"), least("common", "other.common")
    ).otherwise(least("shared", "other.shared"))
    return materialize(
        candidates.filter(col("group") != col("other.group"))
        .filter(
            weighted_jaccard(max_overlap, col("total"), col("other.total")) >= threshold
        )
        .select(
            least("id", "other.id").alias("a"), greatest("id", "other.id").alias("b")
        )
        .distinct()
    )


def _find_minority_members(members: DataFrame, threshold: float) -> DataFrame:
    """Find members outside their bucket's largest group that could still reach the threshold.

    The similarity upper bound uses the smallest total weight in the bucket.
    """
    mixed_buckets = (
        members.groupBy(col("bucket").alias(KEY), "leader", "group")
        .agg(count("*").alias("size"), F.min("total").alias("lightest"))
        .groupBy(KEY)
        .agg(
            F.max(struct("size", "leader", "group")).alias("main"),
            F.min("lightest").alias("lightest"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    has_main_leader = col("leader") == col("main.leader")
    max_overlap = when(has_main_leader, col("common")).otherwise(col("shared"))
    return materialize(
        Lookup(mixed_buckets)
        .attach(members, col("bucket"), "inner")
        .filter(~has_main_leader | (col("group") != col("main.group")))
        .filter(
            weighted_jaccard(max_overlap, col("total"), col("lightest")) >= threshold
        )
        .select(*members.columns)
    )


def _compare_pairs(pairs: DataFrame, vectors: Lookup, threshold: float) -> DataFrame:
    """Verify candidate pairs by computing their exact weighted Jaccard similarity.

    Adds ``is_link`` (the threshold is met), ``common`` (the overlapping weight) and ``extras``
    (the features with more weight in ``a`` than in ``b``).
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        left_vectors = _decode_vectors(batch)
        overlaps = list(map(overlap, left_vectors, _decode_vectors(batch, "other_")))
        return {name: batch[name] for name in batch.column_names} | {
            "common": [weights.sum() for weights in overlaps],
            "extras": [
                vector[0][vector[1] > common].view(np.int64)
                for vector, common in zip(left_vectors, overlaps)
            ],
        }

    vector_columns = ("total", "features", "weights")
    left_lookup = vectors.select(
        shared="shared", **{name: name for name in vector_columns}
    )
    right_lookup = vectors.select(**{f"other_{name}": name for name in vector_columns})
    pairs_with_left = materialize(left_lookup.attach(pairs, col("a"), "inner"))
    weight_fields = "total double, shared double, other_total double, common double"
    compared = map_slices(
        right_lookup.attach(pairs_with_left, col("b"), "inner"),
        compare_batch,
        f"a long, b long, {weight_fields}, extras array<long>",
        by="features",
    )
    similarity = weighted_jaccard(col("common"), col("total"), col("other_total"))
    return compared.withColumn("is_link", similarity >= threshold)


def _decode_vectors(batch: pa.RecordBatch, prefix: str = "") -> list[Vector]:
    packed = zip(
        batch[f"{prefix}features"].to_pylist(), batch[f"{prefix}weights"].to_pylist()
    )
    return [
        (np.frombuffer(f, np.uint64), np.frombuffer(w, np.float32)) for f, w in packed
    ]
