"""Tests for graph algorithms on long chains, hubs and disconnected components.

Expected results come from dense linear algebra and direct counting.
"""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from poolflow.operators import graph_algorithms as graphs
from poolflow.plans.expected_sql import load_expected_sql
from poolflow.plans.routes import token_centrality
from poolflow.sources.tables import create_local_df
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows


def create_edges_df(spark, weights: dict):
    rows = [
        (*pair, weight)
        for edge, weight in weights.items()
        for pair in (edge, edge[::-1])
    ]
    return create_local_df(spark, rows, "source int, target int, weight bigint")


def compute_exact_page_rank(weights: dict) -> dict:
    """Return each node's degree, weighted degree and PageRank by solving the linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] += weight
        adjacency[node_index[target], node_index[source]] += weight
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return {
        n: ((adjacency[i] > 0).sum(), adjacency[i].sum(), scores[i])
        for n, i in node_index.items()
    }


def assert_page_rank(scores_df, weights: dict) -> None:
    expected = compute_exact_page_rank(weights)
    actual = collect_rows(scores_df)
    assert sorted(row[0] for row in actual) == sorted(expected)
    for node, degree, weighted_degree, score in actual:
        assert (degree, weighted_degree) == expected[node][:2]
        assert score == pytest.approx(expected[node][2], rel=1e-3)


def test_long_chain_is_one_connected_component(spark):
    chain = Random(1).sample(range(300), 300)
    cycle = [500, 501, 502, 500]
    edges_df = create_edges_df(
        spark, dict.fromkeys([*pairwise(chain), *pairwise(cycle), (901, 900)], 1)
    )
    expected = [(node, 0, 300) for node in chain] + [
        (node, 500, 3) for node in cycle[1:]
    ]
    assert_rows_equal(
        graphs.connected_components(edges_df), [*expected, (900, 900, 2), (901, 900, 2)]
    )


@pytest.mark.parametrize(
    "length", [graphs.CHECKPOINT_INTERVAL, 3 * graphs.CHECKPOINT_INTERVAL + 1]
)
def test_shortest_paths_has_no_depth_limit(spark, length):
    layers = [(2 * level - 1, 2 * level) for level in range(1, length + 1)]
    cross_edges = [
        (a, b)
        for layer, next_layer in pairwise([(0,), *layers])
        for a in layer
        for b in next_layer
    ]
    edges_df = create_edges_df(
        spark, dict.fromkeys([*layers, *cross_edges, (900, 901)], 1)
    )
    root_df = create_local_df(spark, [(0, None)], "node int, via int")
    paths_df = graphs.shortest_paths(
        edges_df, root_df, [-col("source")], {"via": col("source")}
    )
    expected = [
        (node, hops, 2 * hops - 2)
        for hops, layer in enumerate(layers, 1)
        for node in layer
    ]
    assert_rows_equal(paths_df, [(0, 0, None), *expected])


def test_page_rank_is_accurate_for_hubs_chains_and_disconnected_components(spark):
    weights = {(0, leaf): 10 ** (leaf % 7) for leaf in range(1, 200)}
    weights |= dict.fromkeys(
        [*pairwise([199, *range(300, 340)]), (900, 901), (901, 902)], 1
    )
    assert_page_rank(graphs.page_rank(create_edges_df(spark, weights)), weights)


def test_token_centrality_weights_edges_by_route_line_count(spark, odd_dir):
    with connect_duckdb(odd_dir) as conn:
        lines = conn.sql(load_expected_sql("parse_route_lines")).filter(
            "contract <> ''"
        )
        pairs = lines.select("lower(input_token), lower(output_token)").fetchall()
    weights = Counter(pair for pair in pairs if "" not in pair and pair[0] != pair[1])
    assert_page_rank(token_centrality(spark, odd_dir), weights)
