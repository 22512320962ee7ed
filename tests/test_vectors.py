"""Tests for vector search and reranking, using brute-force search as a baseline."""

import math

import numpy as np
import pytest

from tallyhouse.operators.ranking import rerank
from tallyhouse.operators.vector_index import approximate_top_matches
from tallyhouse.operators.vectors import search_tiles, top_matches
from tallyhouse.plans.matching.adgroups import (
    adgroup_embedding_matching,
    match_embeddings,
    rerank_matches,
    shortlist_embeddings,
)
from tests.builders import make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def table(vectors):
    return make_df(
        "id long, vector array<double>",
        *enumerate(None if v is None else list(v) for v in vectors),
    )


def brute_force(queries, items, k):
    matches = []
    for query_id, query in enumerate(queries):
        scores = [
            (-math.fsum(query * item), item_id) for item_id, item in enumerate(items)
        ]
        matches += [
            (query_id, rank, item_id)
            for rank, (_, item_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


@pytest.mark.parametrize("tile_rows", [40, 50_000])
def test_exact_search_handles_duplicate_and_zero_vectors(tile_rows):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(90, 8))
    items = rng.normal(size=(300, 8))
    items[::3], queries[0], queries[1] = items[0], 0, items[0]
    matches_df = top_matches(table(queries), table(items), 5, tile_rows)
    assert values(matches_df, "query_id", "match_rank", "item_id") == brute_force(
        queries, items, 5
    )


def test_exact_search_supports_self_join():
    vectors_df = table([[1, 0], [0, 1]])
    assert values(top_matches(vectors_df, vectors_df, 1), "query_id", "item_id") == [
        (0, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("spread", [0.2, 10])
def test_approximate_search_meets_recall_target_on_clustered_and_unclustered_data(
    spread,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 16))
    queries, items = (
        rng.choice(centroids, size) + spread * rng.normal(size=(size, 16))
        for size in (900, 400)
    )
    matches = values(
        approximate_top_matches(table(queries), table(items), 5, tile_rows=150),
        "query_id",
        "item_id",
        "score",
    )
    exact_pairs = {(query, item) for query, _, item in brute_force(queries, items, 5)}
    assert len(
        exact_pairs & {(query, item) for query, item, _ in matches}
    ) >= 0.85 * len(exact_pairs)
    assert {query for query, _, _ in matches} == set(range(900)) and len(
        set(matches)
    ) == len(matches)
    assert [score for *_, score in matches] == pytest.approx(
        [queries[query] @ items[item] for query, item, _ in matches]
    )


def test_invalid_vectors_and_low_scoring_queries_have_no_matches():
    queries_df = table(
        [[1, 0], [-1, 0], None, [1], [1, None], [1, math.nan], [1, -math.inf]]
    )
    categories_df = table([[1, 0], [0.96, 5], [0.95, 0], [math.inf, 0]])
    matches_df = match_embeddings(queries_df, categories_df, 2)
    assert values(matches_df, "query_id", "category_id", "weight") == [
        (0, 0, 1 / 1.96),
        (0, 1, 0.96 / 1.96),
    ]
    reranked_df = rerank_matches(
        matches_df,
        queries_df,
        categories_df,
        lambda query, category: category["vector"][1],
    )
    assert values(reranked_df) == [(0, 1, 5, 1)]
    assert set(
        values(shortlist_embeddings(queries_df, categories_df, 2), "query_id")
    ) == {0, 1}
    assert shortlist_embeddings(queries_df, table([]), 2).collect() == []


def test_adgroup_matching_job_reads_both_embedding_tables(spark, tmp_path):
    table([[0, 1]]).write.parquet(f"{tmp_path}/adgroup_embeddings.parquet")
    table([[1, 0], [0, 2]]).write.parquet(f"{tmp_path}/category_embeddings.parquet")
    assert values(adgroup_embedding_matching(spark, str(tmp_path), dimensions=2)) == [
        (0, 1, 1, 2, 1)
    ]


def test_reranking_shifts_negative_scores():
    candidates_df = make_df(
        "query string, item int, weight double, pair_score double",
        ("alone", 1, 1.0, -4.0),
        *(
            ("shifted", item, 0.25, score)
            for item, score in enumerate((-2.0, 6.9, 7.0, 8.0))
        ),
        *(("tied", item, 0.5, -1.0) for item in range(2)),
    )
    weights = values(
        rerank(candidates_df, ["query"], 0.9), "query", "item", "final_weight"
    )
    assert weights == [
        ("alone", 1, 1),
        ("shifted", 2, 9 / 19),
        ("shifted", 3, 10 / 19),
        ("tied", 0, 0.5),
        ("tied", 1, 0.5),
    ]


def test_low_norm_tiles_are_pruned_without_changing_results(monkeypatch):
    rng, routed_counts = np.random.default_rng(3), []
    queries = rng.normal(size=(30, 4))
    items = rng.normal(size=(400, 4)) * rng.lognormal(0, 1.5, (400, 1))

    def spy_search_tiles(routed_df, *args):
        routed_counts.append(routed_df.count())
        return search_tiles(routed_df, *args)

    monkeypatch.setattr("tallyhouse.operators.vectors.search_tiles", spy_search_tiles)
    matches_df = top_matches(table(queries), table(items), 5, tile_rows=20)
    assert values(matches_df, "query_id", "match_rank", "item_id") == brute_force(
        queries, items, 5
    )
    assert sum(routed_counts) < 0.25 * 30 * 20
