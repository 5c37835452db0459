from collections import defaultdict
from itertools import pairwise

import pytest

from rollmatch.operators import graph
from tests.helpers import frame


@pytest.mark.parametrize("few_edges", [0, graph.FEW_EDGES])
def test_connected_components_converges_quickly_on_long_chain_and_large_star(
    spark, monkeypatch, few_edges
):
    monkeypatch.setattr(graph, "FEW_EDGES", few_edges)
    chain = [f"c{n:04d}" for n in range(2000)]
    star = [f"s{n}" for n in range(3000)]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in star),
        ("a", "b"),
        ("b", "a"),
        ("b", "b"),
    ]
    materialize_calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )

    nodes_by_component = defaultdict(list)
    for node, component in graph.connected_components(
        frame(spark, "src string, dst string", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["a", "b"],
        chain,
        sorted([*star, "hub"]),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(materialize_calls) < 50


def test_find_roots_maps_forest_nodes_to_their_roots(spark):
    edges = [*pairwise("abcdefg"), ("x", "c"), ("y", "z")]
    roots_df = graph.find_roots(frame(spark, "src string, dst string", edges))
    assert dict(roots_df.collect()) == dict.fromkeys("abcdefx", "g") | {"y": "z"}
