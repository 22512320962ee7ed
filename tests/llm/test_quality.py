"""Tests for the convolutional quality classifier: gradients, input coverage and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.convnet import (
    CHUNK_BYTES,
    FILTER_BYTES,
    Network,
    cut_chunks,
    init_network,
)
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.queries import quality_scores
from tallyhouse.llm.training import sample_labelled_documents
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    with_conflicting_columns,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return Network(
        *(rng.normal(0, 0.2, weights.shape) for weights in init_network(rng))
    )


def labels(*rows):
    return make_df("doc_id long, quality int", *rows)


@pytest.mark.parametrize("length", [CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 1000])
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.astype(np.uint8).tobytes() for chunk in cut_chunks(text)]
    assert all(
        any(text[pos : pos + FILTER_BYTES] in chunk for chunk in chunks)
        for pos in range(length)
    )


def test_gradients_match_finite_differences(network):
    texts = [np.random.default_rng(size).bytes(size) for size in (300, 128, 700)]
    targets = np.array([1, 0, 1])

    def compute_loss():
        probabilities = network.probabilities(texts)
        return -np.log(np.where(targets == 1, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(
        [cut_chunks(text) for text in texts], np.array([len(t) for t in texts]), targets
    )
    for weights, gradient in zip(network, gradients, strict=True):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_end_of_long_text_affects_score(network):
    baseline_score, modified_score = network.probabilities(
        [b"word " * 20_000, b"word " * 19_990 + b"$#|!%" * 10]
    )
    assert baseline_score != modified_score


def test_held_out_recall_is_high_for_both_classes(spark, medium_data):
    scored_df = quality_scores(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.85
        )


def test_samples_only_known_documents_with_valid_unambiguous_labels(spark):
    labels_df = labels(
        (0, 1), (0, 1), (1, 1), (1, 0), (2, None), (3, 7), (4, 0), (None, 1), (99, 1)
    )
    docs = documents("a", "b", "c", "d", None)
    assert values(sample_labelled_documents(docs, labels_df, "quality", 10)) == [
        (0, "a", 1),
        (4, "", 0),
    ]
    assert sample_labelled_documents(docs, labels_df, "quality", 1).count() == 1


def test_edge_case_rows_are_scored_and_training_is_deterministic(spark):
    docs = make_docs_with_ids(
        (1, "good words " * 9),
        (1, "good words " * 9),
        (2, "|||" * 99_999),
        (3, None),
        (None, ""),
    )
    models = [
        fit_quality(
            docs.repartition(num_partitions), labels((1, 1), (2, 0), (3, 0)), steps=60
        )
        for num_partitions in (1, 3)
    ]
    assert all(np.array_equal(*pair) for pair in zip(*models, strict=True))
    scored_df = score_quality(
        with_conflicting_columns(docs).withColumn("score", F.lit("old")), models[0]
    )
    empty, good, duplicate, junk, null = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert good == duplicate > 0.5 > junk and 0 <= empty == null < 0.5
    assert_conflicting_columns_preserved(scored_df)


def test_handles_empty_labels_and_documents(spark):
    untrained_model = fit_quality(documents(), labels())
    assert values(score_quality(documents("text"), untrained_model), "score") == [0.5]
    assert score_quality(documents(), untrained_model).collect() == []
