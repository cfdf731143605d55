"""Tests for chain origin resolution and connected components."""

import random

import pytest

from millrace.operators.graphs import connected_components, resolve_chain_origins
from tests.builders import frame, collect_sorted_rows

LINK_SCHEMA = "node long, parent long, origin string"


def reference_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(800, 1200)]
    edges += [(-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)]
    actual = connected_components(frame(spark, edges, "a long, b long"))
    assert collect_sorted_rows(
        actual, "node", "component", "size"
    ) == reference_components(edges)


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(frame(spark, [(1, 1)], "a long, b long")).isEmpty()


def test_resolve_chain_origins_returns_origin_and_depth_per_node(spark):
    links = [
        (node, node - 1 if node % 70 else None, f"from {node}") for node in range(141)
    ]
    expected = [
        (node, f"from {node - node % 70}", node % 70 + 1) for node in range(141)
    ]
    assert (
        collect_sorted_rows(
            resolve_chain_origins(frame(spark, links, LINK_SCHEMA)),
            "node",
            "origin",
            "depth",
        )
        == expected
    )


def test_resolve_chain_origins_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chain_origins(frame(spark, [(1, 2, "a"), (2, 1, "b")], LINK_SCHEMA))
