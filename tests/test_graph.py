"""Tests for connected components and chain resolution against brute-force references."""

import random

import pytest

from scrubwell.operators.graph import connected_components, resolve_chains
from tests.support import to_multiset, reference_connected_components


def group_into_components(labels_df):
    components = {}
    for node, component_id in labels_df.collect():
        components.setdefault(component_id, []).append(node)
    assert all(
        root in nodes and len(nodes) == len(set(nodes))
        for root, nodes in components.items()
    )
    return set(map(frozenset, components.values()))


@pytest.mark.parametrize(
    ("data_type", "as_node"), [("string", str), ("long", lambda n: n + 2**60)]
)
def test_connected_components_across_multiple_partitions(spark, data_type, as_node):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    cycle = [(2000 + n, 2000 + (n + 1) % 40) for n in range(40)]
    random_edges = [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    edges = [
        (as_node(a), as_node(b)) for a, b in chain + star + cycle + cycle + random_edges
    ]
    ignored_edges = [
        (as_node(9000), as_node(9000)),
        (as_node(1), None),
        (None, as_node(1000)),
    ]
    df = spark.createDataFrame(edges + ignored_edges, f"a {data_type}, b {data_type}")
    assert group_into_components(
        connected_components(df, links_per_task=150)
    ) == reference_connected_components(edges)


def test_resolve_chains_handles_terminal_nodes_and_cycles(spark, either_join):
    successors = {n: n + 1 for n in range(20)} | {n: 7 for n in range(100, 140)}
    successors |= {50: 51, 51: 52, 52: 50, 53: 50, 54: 53, 60: 60}

    def follow_chain(node):
        for hops in range(1, len(successors) + 1):
            if successors[node] not in successors:
                return f"from {node}", hops
            node = successors[node]
        return None, None

    edges = [
        (node, successor, f"from {node}") for node, successor in successors.items()
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(edges, "node int, successor int, label string")
    )
    assert to_multiset(resolved_df.select("node", "label", "hops")) == to_multiset(
        (n, *follow_chain(n)) for n in successors
    )
