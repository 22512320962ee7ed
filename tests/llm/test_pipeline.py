"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.bpe import load_tokenizer
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.sources.tables import read_table
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_random_words,
    with_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = checkpoint_table(stage(spark, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def results(spark, medium_data):
    return run_pipeline_stages(
        spark, read_table(spark, medium_data, "documents"), medium_data
    )


def test_all_stages_except_last_preserve_document_schema(spark, medium_data, results):
    input_dtypes = read_table(spark, medium_data, "documents").dtypes
    assert [stage_df.dtypes == input_dtypes for stage_df in results.values()] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_drops_toxic_documents_and_keeps_clean_ones(spark, medium_data, results):
    labels_df = read_table(spark, medium_data, "labels")
    counts_before, counts_after = (
        Counter(values(df, "toxic"))
        for df in (labels_df, labels_df.join(results["toxicity"], "doc_id"))
    )
    assert (
        counts_after[1] <= 0.1 * counts_before[1]
        and counts_after[0] >= 0.97 * counts_before[0]
    )


def test_removes_duplicate_lines(results):
    rows = values(results["line_dedup"], "text", "n_chars")
    lines = [line for text, _ in rows for line in text.split("\n") if words(line)]
    assert len(lines) == len(set(lines))
    assert all(words(text) and len(text) == length for text, length in rows)


def test_keeps_one_document_per_near_duplicate_group(spark, medium_data):
    text = " ".join(generate_random_words(random.Random(1), 200))
    docs = make_df(
        DOCUMENTS_SCHEMA,
        *(
            (doc_id, f"{prefix} {text}", "en", "a", 0)
            for doc_id, prefix in enumerate(["one", "other", "third"])
        ),
    )
    assert values(
        corpus_pipeline.without_near_duplicates(spark, docs, medium_data), "doc_id"
    ) == [0]


def test_mix_upsamples_some_documents_and_every_copy_is_encoded(results):
    mixed_rows = values(results["source_mix"], "doc_id", "text")
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    assert set(mixed_rows) < set(values(results["near_dedup"], "doc_id", "text"))
    assert 1 < max(Counter(mixed_rows).values()) <= 3
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed_rows
    ]
    assert values(results["bpe_encoding"], "doc_id", "token_ids") == expected


def test_end_to_end_run_matches_stage_by_stage_run(spark, medium_data, results):
    assert values(corpus_pipeline.run(spark, medium_data)) == values(
        results["bpe_encoding"]
    )


def test_edge_case_rows_pass_through_every_stage(spark, small_data):
    long_text = " ".join(generate_random_words(random.Random(2), 50_000))
    rows = [
        (None, None, None, None, None),
        (1, "", None, None, 0),
        *[(2, "twice", "en", None, 5)] * 2,
        (3, long_text, "en", None, 1),
    ]
    results = run_pipeline_stages(
        spark, with_conflicting_columns(make_df(DOCUMENTS_SCHEMA, *rows)), small_data
    )
    assert_conflicting_columns_preserved(results["source_mix"])
    assert values(results["bpe_encoding"], "doc_id") == [None, 1, 2, 3]


def test_empty_input_produces_empty_output(spark, small_data):
    assert all(
        stage_df.isEmpty()
        for stage_df in run_pipeline_stages(
            spark, make_df(DOCUMENTS_SCHEMA), small_data
        ).values()
    )
