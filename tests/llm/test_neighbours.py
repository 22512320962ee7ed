"""Tests for nearest-neighbour graph construction and search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import graph_search, neighbour_graph
from tallyhouse.llm.graph_search import search_graph
from tallyhouse.llm.neighbour_graph import build_graph
from tallyhouse.llm.queries import nearest_neighbours
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values


def vectors(*rows):
    return make_df("vec_id long, embedding array<float>", *rows)


def nearest(points, query_id, k):
    distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
    return [
        (neighbour, distances[neighbour])
        for neighbour in np.argsort(distances, kind="stable")
        if neighbour != query_id
    ][:k]


def compute_recall(neighbours_df, points, query_ids, k):
    expected_pairs = {
        (query_id, neighbour)
        for query_id in query_ids
        for neighbour, _ in nearest(points, query_id, k)
    }
    return len(expected_pairs & set(values(neighbours_df, "query_id", "vec_id"))) / len(
        expected_pairs
    )


@pytest.fixture(scope="module")
def clusters(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(0, 6, (8, 12))[rng.integers(8, size=4000)]
        + rng.normal(size=(4000, 12))
    ).astype("f4")
    return points, build_graph(vectors(*enumerate(points.tolist())), degree=12)


def test_nn_descent_finds_most_true_neighbours(clusters):
    points, graph = clusters
    vec_id_by_node = dict(values(graph.rows, "node", "vec_id"))
    adjacency = {
        vec_id_by_node[node]: {vec_id_by_node[link] for link in links}
        for node, links in values(graph.nodes, "node", "links")
    }
    assert (
        len(adjacency) == len(points)
        and max(map(len, adjacency.values())) <= 2 * 12 + 4
    )
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in range(200)
                for neighbour, _ in nearest(points, node, 5)
            ]
        )
        >= 0.9
    )


def test_single_iteration_finds_most_true_neighbours_of_unclustered_points(spark):
    points = np.random.default_rng(2).normal(size=(6000, 24)).astype("f4")
    graph = build_graph(
        vectors(*enumerate(points.tolist())), degree=12, max_iterations=1
    )
    vec_id_by_node = dict(values(graph.rows, "node", "vec_id"))
    adjacency = {
        vec_id_by_node[node]: {vec_id_by_node[link] for link in links}
        for node, links in values(graph.nodes, "node", "links")
    }
    assert len(adjacency) == len(points)
    assert (
        np.mean(
            [
                neighbour in adjacency[node]
                for node in range(200)
                for neighbour, _ in nearest(points, node, 5)
            ]
        )
        >= 0.9
    )


def test_oversized_cells_and_multiple_query_batches_drop_no_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "NODES_PER_PART", 20)
    monkeypatch.setattr(neighbour_graph, "WORTHWHILE_NODES", 200)
    monkeypatch.setattr(graph_search, "QUERIES_PER_BLOCK", 2)
    points = (np.random.default_rng(3).normal(5, 1, size=(600, 6)) * 1e30).astype("f4")
    vectors_df = vectors(*enumerate(points.tolist()))
    neighbours_df = search_graph(
        build_graph(vectors_df, degree=12),
        vectors_df.filter("vec_id % 50 = 0"),
        beam_width=32,
        min_recall=1.0,
    )
    assert compute_recall(neighbours_df, points, range(0, len(points), 50), 10) == 1


def test_beam_widens_until_min_recall_is_reached(clusters):
    points, graph = clusters
    query_ids = range(0, len(points), 50)
    neighbours_df = search_graph(
        graph,
        vectors(*((n, points[n].tolist()) for n in query_ids)),
        k=20,
        beam_width=1,
        min_recall=1.0,
    )
    assert compute_recall(neighbours_df, points, query_ids, 20) == 1


def test_unindexed_queries_find_their_cluster(clusters):
    points, graph = clusters
    queries_df = vectors(*((n, (points[n] + 0.01).tolist()) for n in range(40)))
    neighbours_df = search_graph(
        graph, queries_df, k=1, beam_width=16, skip_own_id=False
    )
    assert (
        np.mean(
            [
                query_id == vec_id
                for query_id, vec_id in values(neighbours_df, "query_id", "vec_id")
            ]
        )
        >= 0.95
    )


def test_report_has_exact_scores_and_high_recall(spark, medium_data):
    rows = values(read_table(spark, medium_data, "embeddings"), "vec_id", "embedding")
    points = np.array([vector for _, vector in rows])
    neighbours_df = nearest_neighbours(spark, medium_data)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(neighbours_df, points, range(0, len(points), 100), 10) >= 0.95
    for query_id, _, vec_id, score in values(neighbours_df):
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), rel=1e-12
        )


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(100, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = vectors(
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (50, [1.0, 2.0]),
        (60, [1.0, 3.0]),
        *duplicates,
        *duplicates[:3]
    )
    vectors_df = vectors_df.withColumns(
        {"node": F.lit(1), "vector": F.lit("x"), "score": F.lit(0)}
    )
    neighbours_df = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id <= 50 OR vec_id = 101"), k=3
    )
    assert values(neighbours_df) == [
        *[(50, 1, 60, 1), (50, 2, 100, 1), (50, 3, 101, 1)],
        *[(101, 1, 100, 0), (101, 2, 102, 0), (101, 3, 103, 0)],
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_handles_tables_with_fewer_than_k_rows(spark, count, expected):
    vectors_df = vectors(*((vec_id, [1.0, float(vec_id)]) for vec_id in range(count)))
    assert values(search_graph(build_graph(vectors_df), vectors_df)) == expected
