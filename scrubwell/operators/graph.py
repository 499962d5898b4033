"""Iterative graph algorithms: connected components and chain resolution.

Both take a logarithmic number of iterations and checkpoint each one to shared storage, so losing
an executor recomputes at most part of one iteration.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scrubwell.operators.lookup import KEY, Lookup
from scrubwell.sources.scratch import store
from scrubwell.sources.shipping import distribute_library

_MIN_EDGES_PER_TASK = 20_000


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, identified by a member node.

    ``edges`` has two string or integer columns; direction, duplicates, nulls and self-loops are
    ignored. Each iteration range-partitions the adjacency lists evenly, so a high-degree node
    spans many tasks. Each task contracts its local components into single nodes. Contracted
    nodes that share a member form the next, much smaller graph.
    """
    distribute_library(edges.sparkSession)
    src, dst = (col(name) for name in edges.columns)
    edges = edges.where(src != dst).distinct().toDF("a", "b")
    stored = store(edges, edges=count("*"))
    edges, edge_count = stored.rows, stored.figures["edges"]
    label_history = []
    for seed in itertools.count():
        roots = _merge_within_partitions(edges, edge_count, links_per_task, seed)
        # A node has at most one row per partition, so high-degree nodes do not skew this window.
        min_root = F.min("root").over(Window.partitionBy("node"))
        is_split = col("root") != col("component")
        merged = store(
            roots.withColumn("component", min_root), edges=count_if(is_split)
        )
        label_history.append(merged.rows.select("node", "component").distinct())
        edge_count = merged.figures["edges"]
        if edge_count == 0:
            break
        edges = (
            merged.rows.where(is_split)
            .select("root", "component")
            .distinct()
            .toDF("a", "b")
        )

    labels = label_history.pop()
    while label_history:
        final_labels = Lookup(labels.toDF(KEY, "_final"))
        labels = final_labels.attach(label_history.pop(), col("component")).select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_within_partitions(
    edges: DataFrame, edge_count: int, links_per_task: int, seed: int
) -> DataFrame:
    """Return every ``node`` in each partition with the ``root`` of its local component.

    The root is the member with the smallest hash. Reseeding the hash on every iteration shrinks
    the graph by a constant factor, regardless of the node IDs.
    """

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        edges_pdf = pd.concat(frames)
        endpoints = np.concatenate([edges_pdf["a"], edges_pdf["b"]])
        hash_order = np.argsort(
            np.concatenate([edges_pdf["hash_a"], edges_pdf["hash_b"]])
        )
        nodes = pd.Index(pd.unique(endpoints[hash_order]))
        root = find_local_roots(len(nodes), *np.split(nodes.get_indexer(endpoints), 2))
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    directed_edge_count = 2 * edge_count
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(directed_edge_count / links_per_task),
        min(math.ceil(directed_edge_count / _MIN_EDGES_PER_TASK), parallelism),
        1,
    )
    edge_pair = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    hashes = {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    directed = edges.select(inline(edge_pair)).withColumns(hashes)
    # A few thousand remaining edges need no range partitioning: one task finishes them now.
    partitioned = (
        directed.repartitionByRange(num_tasks, *hashes)
        if num_tasks > 1
        else directed.repartition(1)
    )
    return partitioned.mapInPandas(merge_partition, edges.toDF("node", "root").schema)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain using pointer jumping.

    ``edges`` has one row per ``node``, with its ``successor`` and the edge's ``label``.
    The result has, per node, the label of the last edge and the number of ``hops``; both are
    null if the path enters a cycle. Other columns pass through.

    Each iteration doubles the distance covered and completes at least one path while any acyclic
    path is unresolved. If an iteration completes none, all remaining paths lead into cycles.
    """
    is_active = isnotnull("successor")
    paths = Lookup(
        edges.withColumnRenamed("node", KEY).withColumn("hops", lit(1).cast("long"))
    )
    while True:
        next_paths = Lookup(
            _jump_pointers(paths),
            arrived=count_if("_arrived"),
            moving=count_if(is_active),
        )
        paths.discard()
        paths = next_paths
        if paths.figures["arrived"] == 0 or paths.figures["moving"] == 0:
            break
    resolved = paths.entries.withColumns(
        {n: when(~is_active, col(n)) for n in ("label", "hops")}
    )
    return resolved.withColumnRenamed(KEY, "node").drop("successor", "_arrived")


def _jump_pointers(paths: Lookup) -> DataFrame:
    """Extend each path with its successor's path. Completed paths have a null successor."""
    is_active = isnotnull("successor")
    successors = paths.select(_successor="successor", _label="label", _hops="hops")
    updates = {
        "_arrived": is_active & isnull("_successor"),
        "successor": col("_successor"),
        "label": nvl2("_hops", "_label", "label"),
        "hops": col("hops") + zeroifnull("_hops"),
    }
    return (
        successors.attach(paths.entries, col("successor"), only=is_active)
        .withColumns(updates)
        .drop("_successor", "_label", "_hops")
    )
