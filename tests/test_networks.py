"""Tests for graph operators and cell ranking against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from skytally.networks.queries import cell_flow_rank
from skytally.operators.components import connected_components
from skytally.operators.walks import pagerank, all_pairs_shortest_paths
from tests.comparing import assert_same_rows, get_reference_rows


def compute_reference_components(edges):
    components = []
    for a, b in edges:
        if a != b and None not in (a, b):
            overlapping = [
                component
                for component in components
                if a in component or b in component
            ]
            components = [
                component for component in components if component not in overlapping
            ] + [{a, b}.union(*overlapping)]
    return [(node, min(component)) for component in components for node in component]


def compute_reference_pagerank(weights, iterations=20, damping=0.85):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in weights.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


def compute_reference_shortest_paths(edges):
    results = []
    for source in {source for source, _ in edges}:
        paths, visited = [[source]], {source}
        while paths:
            paths = [
                [*path, b]
                for path in paths
                for a, b in set(edges)
                if a == path[-1] and b not in visited
            ]
            paths_by_target = defaultdict(list)
            for path in paths:
                paths_by_target[path[-1]].append(path)
            results += [
                (
                    source,
                    target,
                    len(target_paths[0]) - 1,
                    len(target_paths),
                    min(target_paths)[1],
                )
                for target, target_paths in paths_by_target.items()
            ]
            visited |= set(paths_by_target)
    return results


def test_connected_components_merge_across_small_edge_chunks(spark):
    rng = random.Random(3)
    chain = list(pairwise(rng.sample(range(1000), 120)))
    star = [(2500, leaf) for leaf in range(2000, 2060)]
    edges = [*chain, *star, *star, (-1, -2), (-2, -1), (-7, -7), (-8, None)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_chunk=16
    )
    assert_same_rows(components_df.collect(), compute_reference_components(edges))


def test_component_ids_for_string_nodes_use_code_point_order(spark):
    edges = [("b", "Z"), ("é", "b"), ("", " "), ("x", "x")]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert_same_rows(components_df.collect(), compute_reference_components(edges))


@pytest.mark.parametrize("iterations", [1, 7])
def test_pagerank_handles_dangling_and_source_nodes(spark, iterations):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (3, 2): 2, (3, 4): 5, (9, 8): 1}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    assert_same_rows(
        pagerank(edges_df, iterations).collect(),
        compute_reference_pagerank(weights, iterations).items(),
    )


def test_shortest_paths_are_counted_through_diamonds_and_cycles(spark):
    layered_edges = [
        (2 * layer + a, 2 * layer + 2 + b)
        for layer in range(6)
        for a in (0, 1)
        for b in (0, 1)
    ]
    edges = [*layered_edges, (13, 0), (2, 7), (2, 7), (5, 5), (20, 21)]
    paths_df = all_pairs_shortest_paths(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(paths_df.collect(), compute_reference_shortest_paths(edges))


def test_cell_flow_rank_matches_reference_pagerank(spark, awkward_dir):
    edges = get_reference_rows("cell_moves", awkward_dir)
    move_counts = {
        (tuple(edge["source"]), tuple(edge["target"])): edge["moves"] for edge in edges
    }

    def count_moves(cell, endpoint_index):
        return sum(
            count for edge, count in move_counts.items() if edge[endpoint_index] == cell
        )

    expected = [
        (*cell, count_moves(cell, 1), count_moves(cell, 0), score)
        for cell, score in compute_reference_pagerank(move_counts).items()
    ]
    assert_same_rows(cell_flow_rank(spark, awkward_dir).collect(), expected)
