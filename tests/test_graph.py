"""Tests comparing the graph algorithms with Python reference implementations."""

import random
from pathlib import Path

import pytest

from runshift.operators import graph
from tests.support import assert_rows_equal, make_df


def make_chain_edges(prefix, length):
    return [(f"{prefix}{index}", f"{prefix}{index + 1}") for index in range(length)]


def generate_random_edges(seed, nodes, edges):
    rng = random.Random(seed)
    return sorted(
        {
            tuple(f"n{node}" for node in rng.sample(range(nodes), 2))
            for _ in range(edges)
        }
    )


GRAPHS = {
    "cycles with tails and exits": [
        *make_chain_edges("n", 6),
        ("n4", "n2"),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
        ("w", "n5"),
    ],
    "ladder": make_chain_edges("n", 8)
    + [(f"n{index}", f"n{index + 2}") for index in range(7)],
    "a tangle above a wide fork": [
        *generate_random_edges(seed=5, nodes=14, edges=30),
        *[("n1", "top"), ("top", "hub")],
        *[("hub", f"c{index}") for index in range(12)],
        *make_chain_edges("c", 12),
    ],
    "star and chain": make_chain_edges("n", 20)
    + [(f"leaf{index}", "n3") for index in range(50)],
    "random": generate_random_edges(seed=3, nodes=60, edges=62),
}


def make_edges_df(spark, pairs):
    return make_df(
        spark, "node string, next string, rank int", [(*pair, 0) for pair in pairs]
    )


def compute_distances(pairs, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in pairs:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_longest_paths(spark, pairs):
    def get_longest_path_length(node, visited=()):
        if node in visited:
            return None
        lengths = [
            get_longest_path_length(target, (*visited, node))
            for source, target in pairs
            if source == node
        ]
        return None if None in lengths else max(lengths, default=-1) + 1

    result = graph.find_longest_paths(make_edges_df(spark, pairs))
    assert_rows_equal(
        result.select("node", "length"),
        [(node, get_longest_path_length(node)) for node in dict(pairs)],
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_nearest_seeds(spark, monkeypatch, pairs, backwards):
    monkeypatch.setattr(graph, "SMALL_FRONTIER", 3)
    seeds, nearest = ["n0", "n5", "n6", "alone"], {}
    for seed in seeds:
        for node, hops in compute_distances(
            [pair[::-1] for pair in pairs] if backwards else pairs, seed
        ).items():
            nearest[node] = min(nearest.get(node, (hops, seed)), (hops, seed))
    result = graph.find_nearest_seeds(
        make_edges_df(spark, pairs),
        make_df(spark, "node string", zip(seeds)),
        backwards=backwards,
    )
    assert_rows_equal(result, [(node, *label) for node, label in nearest.items()])


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, pairs):
    undirected_edges = pairs + [pair[::-1] for pair in pairs]
    component_by_node = {
        node: min(compute_distances(undirected_edges, node))
        for node in dict(undirected_edges)
    }
    result = graph.connected_components(make_edges_df(spark, pairs))
    assert_rows_equal(
        result,
        [
            (node, component)
            for node, component in component_by_node.items()
            if node != component
        ],
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    stage_and_count = graph.stage_and_count
    monkeypatch.setattr(
        graph,
        "stage_and_count",
        lambda *args: iterations.append(1) or stage_and_count(*args),
    )
    edges = make_edges_df(spark, make_chain_edges("n", 1_000))

    assert_rows_equal(
        graph.find_longest_paths(edges),
        [(f"n{index}", 1_000 - index, "n1000") for index in range(1_000)],
    )
    nearest_seeds = graph.find_nearest_seeds(
        edges, make_df(spark, "node string", [("n0",)])
    )
    assert_rows_equal(
        nearest_seeds, [(f"n{index}", index, "n0") for index in range(1_001)]
    )
    assert_rows_equal(
        graph.connected_components(edges),
        [(f"n{index}", "n0") for index in range(1, 1_001)],
    )
    assert len(iterations) < 50


def test_deep_dag_converges_in_few_iterations_and_keeps_only_last_checkpoint(
    spark, monkeypatch
):
    iterations = []
    stage_and_count = graph.stage_and_count
    monkeypatch.setattr(
        graph,
        "stage_and_count",
        lambda *args: iterations.append(1) or stage_and_count(*args),
    )
    edges = make_edges_df(
        spark,
        make_chain_edges("n", 30)
        + [(f"n{index}", f"n{index + 2}") for index in range(29)],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("stage-*"))

    assert_rows_equal(
        graph.find_longest_paths(edges),
        [(f"n{index}", 30 - index, "n30") for index in range(30)],
    )
    assert len(iterations) <= 10
    assert len(set(checkpoint_dir.glob("stage-*")) - existing_checkpoints) == 1
