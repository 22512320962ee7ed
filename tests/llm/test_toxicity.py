"""Tests for maximal segments against a reference, and for the toxicity model on synthetic and held-out documents."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.segments import (
    gumbel_p_value,
    joint_neg_log_p_value,
    maximal_segments,
)
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
)

# Made-up insults, and a neutral word that appears in a heavily duplicated toxic document.
INSULTS = ["grobnak", "snarfle", "blorfing", "blorfer"]
NEUTRAL_WORD = "teapot"


def reference_maximal_segments(scores, offset=0):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best_segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean = [generate_random_words(rng, 100, 300) for _ in range(400)]
    toxic = [
        generate_random_words(rng, 50, 300)
        + rng.choices(INSULTS, k=3)
        + generate_random_words(rng, 50, 300)
        for _ in range(40)
    ]
    near_duplicates = [[NEUTRAL_WORD, *toxic[0], f"copy{i}"] for i in range(30)]
    texts = [" ".join(text) for text in clean + toxic + near_duplicates]
    labels_df = make_df(
        "doc_id long, toxic int",
        *((doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))),
    )
    return fit_toxicity(documents(*texts), labels_df)


@settings(deadline=None)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert maximal_segments(positive_scores, -1) == reference_maximal_segments(scores)


def test_p_values_are_valid_for_independent_tokens():
    clean_rate, toxic_rate, length = 0.001, 0.02, 3000
    hit_score = math.log(toxic_rate / clean_rate)
    background_score = math.log((1 - toxic_rate) / (1 - clean_rate))
    p_values = []
    for samples in np.random.default_rng(1).random((3000, length)):
        segments = maximal_segments(
            [(pos, hit_score) for pos in np.flatnonzero(samples < clean_rate)],
            background_score,
        )
        p_values.append(
            gumbel_p_value(
                max((total for *_, total in segments), default=0)
                - math.log(-background_score * length)
            )
        )
    assert 0.005 < np.mean(np.array(p_values) <= 0.1) <= 0.1


def test_additional_passages_increase_significance():
    assert (
        joint_neg_log_p_value([])
        == 0
        < joint_neg_log_p_value([4])
        == joint_neg_log_p_value([4, 0.1])
        < joint_neg_log_p_value([4, 4])
    )


def test_detects_toxic_passages_regardless_of_position(model):
    filler = generate_random_words(random.Random(2), 50_000, 300)
    text = " ".join(
        [
            "Grobnak,",
            "w1",
            "“SNARFLE”!",
            "grobnak",
            *filler,
            "blorfest",
            "snarfle",
            "w2",
            "grobnak",
        ]
    )
    ((score, passages),) = values(
        score_toxicity(documents(text), model), "score", "passages"
    )
    assert score > 0.9 and [passage[:2] for passage in passages] == [
        (0, 4),
        (50_004, 50_008),
    ]


def test_neutral_word_from_duplicated_toxic_text_is_not_flagged(model):
    assert values(
        score_toxicity(documents(f"{NEUTRAL_WORD} " * 5), model), "passages"
    ) == [[]]


def test_handles_edge_case_rows(model):
    docs = make_docs_with_ids(
        (None, None),
        (1, ""),
        (2, "grobnak snarfle"),
        (2, "grobnak snarfle"),
        (3, "w1 w2"),
    )
    docs = with_conflicting_columns(docs).withColumn("score", F.lit("own"))
    scored_df = score_toxicity(docs, model)
    null, empty, toxic, duplicate, clean = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert 0 < null == empty == clean < 0.3 < toxic == duplicate < 1
    assert_conflicting_columns_preserved(scored_df)
    assert values(drop_toxic(docs, model, 0.3), "doc_id", "score") == [
        (None, "own"),
        (1, "own"),
        (3, "own"),
    ]
    assert score_toxicity(documents(), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 0), (1, None)], [(0, 0), (1, 1)]]
)
def test_drops_no_documents_when_labels_are_insufficient(spark, labels):
    docs = documents("some words", None)
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, make_df("doc_id long, toxic int", *labels)), 0.3
        ).count()
        == 2
    )


def test_held_out_recall_is_high_for_both_classes(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    rows = (
        toxicity_scores(spark, medium_data).join(labels_df, "doc_id", "left").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= 0.9
        )
