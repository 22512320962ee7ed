"""Tests for similarity sketches, connected components and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tallyhouse.llm.queries import near_duplicate_groups, sql_definition
from tallyhouse.llm.sketches import EMPTY_BIN, similarity_sketches
from tests.builders import make_df, values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
    words,
)


def reference_connected_components(nodes, edges):
    component_by_node = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((component_by_node[a], component_by_node[b]))
        component_by_node = {
            node: low if label == high else label
            for node, label in component_by_node.items()
        }
    return component_by_node


def brute_force_groups(texts, shingle_length, threshold_percent):
    shingle_sets = [
        {
            tuple(tokens[pos : pos + shingle_length])
            for pos in range(max(len(tokens) - shingle_length + 1, 1))
        }
        - {()}
        for tokens in map(words, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def test_sketch_fills_all_bins_and_union_is_elementwise_minimum():
    elements = np.random.default_rng(1).integers(2**63, size=3000).astype(np.uint64)
    singleton, subset, complement, union, empty = similarity_sketches(
        [elements[:1], elements[:7], elements[7:], elements, elements[:0]], 128
    )
    assert max(singleton.max(), subset.max()) < EMPTY_BIN == empty.min()
    assert (np.minimum(subset, complement) == union).all()


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketch_estimates_jaccard_at_least_as_precisely_as_independent_hashes(size):
    samples = (
        np.random.default_rng(size).integers(2**63, size=(300, size)).astype(np.uint64)
    )
    first, second = (
        similarity_sketches(list(subsets), 128)
        for subsets in (samples[:, size // 5 :], samples[:, : -size // 5])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(0.6 * 0.4 / 128)


def test_components_match_reference_on_long_shuffled_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)),
    ]
    expected = {
        node: label
        for node, label in reference_connected_components(range(500), edges).items()
        if node != label
    }
    assert (
        dict(values(connected_components(make_df("a long, b long", *edges))))
        == expected
    )


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_groups_of_edited_copies_match_brute_force(spark, length, percent):
    rng = random.Random(length)
    texts = [generate_random_words(rng, count) for count in (2, 30, 100, 150)]
    for _ in range(300):
        copy = list(rng.choice(texts[: rng.choice([4, len(texts)])]))
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        texts.append(copy[: len(copy) - rng.choice([0, 0, len(copy) // 10])])
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]
    groups_df = group_near_duplicates(
        documents(*texts).repartition(4), SimilarityConfig(length, percent / 100)
    )
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(texts, length, percent)


def test_finds_pair_when_every_bucket_starts_with_a_dissimilar_document(spark):
    shared_words = [f"c{i}" for i in range(100)]
    dissimilar_texts = [
        [*shared_words, *(f"s{doc_id}-{i}" for i in range(20))] for doc_id in range(40)
    ]
    texts = [
        " ".join(text)
        for text in [*dissimilar_texts, [*shared_words, "a"], [*shared_words, "b"]]
    ]
    groups_df = group_near_duplicates(documents(*texts), SimilarityConfig(1, 0.85))
    assert values(groups_df.filter("NOT kept"), "doc_id", "component_id") == [(41, 40)]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    tokens = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(tokens),
        " ".join(tokens[:17]).upper(),
        " ".join(tokens[4:]),
        "É",
        "é",
    ]
    groups_df = group_near_duplicates(documents(*texts), SimilarityConfig(1, 0.85))
    assert [
        component_id for _, component_id in values(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 200_000))
    rows = [
        (None, "a  B"),
        (None, "alone"),
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, " "),
        (4, long_text),
        (5, f"new {long_text}"),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(*rows))
    assert values(group_near_duplicates(docs), "doc_id", "component_id", "kept") == [
        *[(None, None, True), (None, 1, False), (1, 1, True), (1, 1, True)],
        *[(2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        None,
        1,
        2,
        3,
        4,
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert group_near_duplicates(documents()).collect() == []


def test_report_matches_sql_definition(spark, medium_data):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_data),
        sql_definition("near_duplicate_groups"),
        medium_data,
    )
