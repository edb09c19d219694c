"""Tests that compare the graph operators with pure Python reference implementations."""

import random
from unittest.mock import patch

import pytest

from chandlery.operators import graph
from tests.build import table
from tests.compare import assert_rows_equal

EDGE_SCHEMA = "source string, target string, factor double"


def group_nodes_by_component(components_df):
    groups = {}
    for node, label in components_df.collect():
        groups.setdefault(label, set()).add(node)
    return sorted(map(sorted, groups.values()))


def find_routes_bfs(edges, destination):
    routes, hops = {destination: (0, None, 1.0)}, 0
    while any(distance == hops for distance, *_ in routes.values()):
        for source, target, factor in sorted(edges):
            if source not in routes and routes.get(target, [None])[0] == hops:
                routes[source] = (hops + 1, target, factor * routes[target][2])
        hops += 1
    return [(node, *route) for node, route in routes.items() if node != destination]


def test_connected_components_on_random_graph_with_hub(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(0, node) for node in range(300, 400)] + [(500, 500), (1, 2), (1, 2)]
    groups = []
    for endpoints in map(set, edges):
        merged = endpoints.union(*[group for group in groups if group & endpoints])
        groups = [group for group in groups if not group & endpoints] + [merged]
    components_df = graph.connected_components(table(spark, "a int, b int", edges))
    assert group_nodes_by_component(components_df) == sorted(
        sorted(group) for group in groups if len(group) > 1
    )


def test_connected_components_converges_in_few_iterations_on_long_chain(spark):
    chain_df = table(spark, "a int, b int", [(node, node + 1) for node in range(2000)])
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        assert group_nodes_by_component(graph.connected_components(chain_df)) == [
            list(range(2001))
        ]
    assert (
        0
        < sum(call.args[1] == "edges" for call in materialize_spy.call_args_list)
        <= 16
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_shortest_paths_handles_ties_cycles_and_unreachable_nodes(spark, seed):
    rng = random.Random(seed)
    pairs = {(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(95)}
    pairs |= {
        ("1", "0"),
        ("2", "0"),
        ("0", "1"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "x"),
    }
    edges = [(*pair, rng.uniform(0.5, 2)) for pair in sorted(pairs)]
    assert_rows_equal(
        graph.shortest_paths(table(spark, EDGE_SCHEMA, edges), "0"),
        find_routes_bfs(edges, "0"),
    )


def test_shortest_paths_converges_in_few_iterations_on_long_chain(spark):
    edges = [(str(node + 1), str(node), 1.001) for node in range(500)]
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        routes_df = graph.shortest_paths(table(spark, EDGE_SCHEMA, edges), "0")
    assert_rows_equal(routes_df, find_routes_bfs(edges, "0"))
    assert materialize_spy.call_count <= 12


def test_graphs_without_edges(spark):
    assert_rows_equal(graph.connected_components(table(spark, "a int, b int", [])), [])
    assert_rows_equal(graph.shortest_paths(table(spark, EDGE_SCHEMA, []), "0"), [])
