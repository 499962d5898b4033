"""Find near-duplicate embeddings with cross-polytope LSH, verified by cosine similarity.

Candidate pairs are never materialized as rows. Exact duplicates are collapsed to one point, large
buckets are split into tiles of bounded size, and each tile returns only link counts and local
connected components. Duplicates and candidates are found from ids and hashes, so vectors with
neither are mostly kept out of shuffles.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scrubwell.llm.arrays import counts_to_offsets, flatten_lists, mix64
from scrubwell.llm.cross_polytope import NUM_PROBES, tuned_hasher, unit_rows
from scrubwell.llm.steps import min_reachable_node, staged
from scrubwell.llm.tasks import Columns, add_columns, map_slices
from scrubwell.operators.graph import find_local_roots
from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.sources.scratch import materialize, store


@staged
def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-5,
    tile_side: int = 256,
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding``, in double precision, is at least ``threshold``. The false negative rate is about
    ``miss_rate`` at the threshold and lower above it. ``component_id`` is the smallest id in the
    connected component, and the row with that id is kept.

    Rows are never linked if the label is null or the vector is null, all zeros or contains a null
    or non-finite value. Vectors of different lengths are not linked to each other. Rows with a
    null id are dropped, and for duplicate ids the smallest valid vector is used.
    """
    vector = col("embedding")
    is_valid = (
        isnotnull("label")
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    point = struct(
        vector.alias("vector"), xxhash64("label", F.size(vector)).alias("scope")
    )
    hashes = [xxhash64(lit(half), "point").alias(half) for half in ("low", "high")]
    inputs = embeddings.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("long"), when(is_valid, point).alias("point")
    )
    stored = store(
        _deduplicate_ids(inputs).withColumn(
            "digest", when(isnotnull("point"), struct(*hashes))
        ),
        usable=count("point"),
    )
    df = stored.rows

    distinct_points = _deduplicate_points(df.dropna())
    tuning = {
        "vectors": stored.figures["usable"],
        "cosine": threshold,
        "miss_rate": miss_rate,
    }
    probe_fn = functools.partial(_compute_probe_buckets, **tuning)
    points = materialize(
        add_columns(distinct_points, probe_fn, "probes array<long>", source="point")
    )
    tile_links = materialize(
        map_slices(
            _build_tiles(points, tile_side),
            functools.partial(_link_tiles, threshold=threshold),
            f"{KEY} long, links long, root long",
            by="members",
        )
    )

    components = (
        points.join(
            tile_links.groupBy(KEY).agg(F.sum("links").alias("links")), KEY, "left"
        )
        .join(min_reachable_node(tile_links.select(KEY, "root")), KEY, "left")
        .select(
            col("digest").alias(KEY),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("least", KEY).alias("component_id"),
        )
        .filter("n_links > 0")
    )
    with_components = Lookup(components, selective=True).attach(
        df.drop("point"), col("digest")
    )
    component_id = coalesce("component_id", "vec_id")
    return with_components.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _deduplicate_ids(df: DataFrame) -> DataFrame:
    """Keep the smallest ``point`` per ``vec_id``. Only rows with duplicate ids are regrouped."""
    id_counts = df.groupBy(col("vec_id").alias(KEY)).count()
    duplicate_ids = Lookup(id_counts.filter("count > 1").select(KEY), selective=True)
    if duplicate_ids.is_empty:
        return df
    min_points = (
        duplicate_ids.matching(df, col("vec_id")).groupBy("vec_id").agg(F.min("point"))
    )
    return duplicate_ids.not_matching(df, col("vec_id")).union(min_points)


def _deduplicate_points(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest id (``KEY``) per ``digest``, and count its ``copies``."""
    duplicates = (
        df.groupBy(col("digest").alias(KEY))
        .agg(F.min("vec_id").alias("least"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        Lookup(duplicates, selective=True)
        .attach(df, col("digest"))
        .filter(isnull("least") | (col("least") == col("vec_id")))
        .select("digest", col("vec_id").alias(KEY), "copies", "point")
        .fillna({"copies": 1})
    )


def _compute_probe_buckets(points: pa.StructArray, **tuning) -> Columns:
    """Compute each point's probe buckets in table order. Different scopes share no buckets."""
    vectors = points.field("vector")
    scopes = mix64(points.field("scope").to_numpy())
    lengths = vectors.value_lengths().to_numpy()
    probes = [None] * len(points)
    for dimension in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == dimension)
        unit_vectors = unit_rows(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dimension)
        )
        buckets = (
            tuned_hasher(dimension, **tuning)
            .buckets(unit_vectors)
            .reshape(len(indices), -1)
        )
        for i, scoped_buckets in zip(
            indices, (buckets + scopes[indices, None]).view(np.int64)
        ):
            probes[i] = scoped_buckets
    return {"probes": probes}


def _build_tiles(points: DataFrame, tile_side: int) -> DataFrame:
    """Group points into tiles of ``members`` to compare.

    The points probing a bucket are hash-partitioned into blocks, with one tile per pair of blocks.
    """
    probes = points.select(
        col(KEY).alias("id"), posexplode("probes").alias("slot", "bucket")
    )
    is_primary = col("slot") % NUM_PROBES == 0
    candidate_buckets = (
        probes.groupBy(col("bucket").alias(KEY))
        .agg(count("*").alias("visitors"), bool_or(is_primary).alias("is_home"))
        .filter("is_home AND visitors > 1")
        .select(KEY, ceil(col("visitors") / tile_side).alias("blocks"))
    )
    candidate_probes = (
        Lookup(candidate_buckets, selective=True)
        .attach(probes, col("bucket"), "inner")
        .groupBy(col("id").alias(KEY))
        .agg(collect_list(struct("bucket", "slot", "blocks")).alias("visits"))
    )
    candidates = (
        Lookup(candidate_probes, selective=True)
        .attach(points.withColumnRenamed(KEY, "id").drop("digest"), col("id"), "inner")
        .select("id", "copies", "point.vector", "probes", inline("visits"))
    )
    replicated = candidates.select(
        "*",
        pmod(xxhash64("id"), "blocks").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("facing"),
    )
    earlier_probes = F.slice("probes", 1, col("slot") - col("slot") % NUM_PROBES).alias(
        "earlier_probes"
    )
    member = struct("id", "slot", "block", "facing", "copies", "vector", earlier_probes)
    return (
        replicated.groupBy(
            "bucket", least("block", "facing"), greatest("block", "facing")
        )
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _link_tiles(tiles: pa.RecordBatch, threshold: float) -> Columns:
    """Return each linked member's link count and component root within its tile."""
    members, sizes = flatten_lists(tiles["members"])
    ids, slots, blocks, paired_blocks, copies = (
        members.field(name).to_numpy()
        for name in ("id", "slot", "block", "facing", "copies")
    )
    links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for start, size in zip(counts_to_offsets(sizes).tolist(), sizes.tolist()):
        tile = slice(start, start + size)
        vectors, probes = (
            members.field(name)[tile].flatten().to_numpy().reshape(size, -1)
            for name in ("vector", "earlier_probes")
        )
        normalized = unit_rows(vectors)
        # A pair collides when the point with the lower id probes the other's primary bucket.
        is_candidate = (ids[tile, None] < ids[tile]) & (
            paired_blocks[tile, None] == blocks[tile]
        )
        a, b = np.nonzero(
            is_candidate
            & (slots[tile] % NUM_PROBES == 0)
            & (normalized @ normalized.T >= threshold)
        )
        # Count each pair only in the first table where it collides.
        for slot in range(0, probes.shape[1], NUM_PROBES):
            if len(a):
                is_new = (
                    probes[a, slot : slot + NUM_PROBES] != probes[b, slot, None]
                ).all(axis=1)
                a, b = a[is_new], b[is_new]
        links[tile] = np.bincount(a, copies[tile][b], size) + np.bincount(
            b, copies[tile][a], size
        )
        roots[tile] = start + find_local_roots(size, a, b)
    is_linked = links > 0
    return {
        KEY: ids[is_linked],
        "links": links[is_linked],
        "root": ids[roots[is_linked]],
    }
