"""Tests for closed syncmers: agreement with a reference implementation and their properties as anchors."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.documents import WORD_PATTERN
from tallyhouse.llm.fingerprints import (
    CHARACTER_PATTERN,
    closed_syncmers,
    likeness,
    matching_positions,
    with_fingerprints,
)
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
    words,
)


def reference_spark_hash(symbols):
    seed = 42
    for symbol in symbols:
        seed = xxhash.xxh64_intdigest(symbol.encode(), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def reference_syncmer_positions(symbols, k, s):
    smer_hashes = [
        reference_spark_hash(symbols[pos : pos + s])
        for pos in range(len(symbols) - s + 1)
    ]
    windows = {
        pos: smer_hashes[pos : pos + k - s + 1] for pos in range(len(symbols) - k + 1)
    }
    return [
        pos for pos, window in windows.items() if min(window) in (window[0], window[-1])
    ] or [0][: len(symbols)]


def compare_fingerprints(first, second, compare_fn):
    pair_df = make_df("a string, b string", (first, second))
    return values(
        pair_df.select(
            compare_fn(closed_syncmers("a"), closed_syncmers("b")).alias("result")
        ),
        "result",
    )[0]


@pytest.mark.parametrize(
    ("k", "s", "symbol"),
    [(8, 2, WORD_PATTERN), (3, 1, WORD_PATTERN), (12, 5, CHARACTER_PATTERN)],
)
def test_anchors_are_kmers_with_min_smer_at_either_end(spark, k, s, symbol):
    rng = random.Random(k)
    texts = [
        " ".join(generate_random_words(rng, count, vocab_size)) + "é\n😀"
        for count in (0, 7, 9, 200)
        for vocab_size in (2, 500)
    ]
    positions_df = with_fingerprints(documents(*texts), k, s, symbol).select(
        "doc_id", "anchors.position"
    )
    tokenize = words if symbol == WORD_PATTERN else list
    assert values(positions_df) == [
        (doc_id, reference_syncmer_positions(tokenize(text), k, s))
        for doc_id, text in enumerate(texts)
    ]


def test_shifted_passage_matches_at_constant_offset(spark):
    rng = random.Random(1)
    passage = generate_random_words(rng, 60)
    first, second = (
        " ".join(
            generate_random_words(rng, prefix_length)
            + passage
            + generate_random_words(rng, 40)
        )
        for prefix_length in (10, 35)
    )
    matches = compare_fingerprints(first, second, matching_positions)
    assert len(matches) >= 53 // 6 and {
        second_pos - first_pos for first_pos, second_pos in matches
    } == {25}


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    head, tail, other = (" ".join(generate_random_words(rng, 2000)) for _ in range(3))
    assert compare_fingerprints(
        f"{head} {tail}", f"{head} {other}", likeness
    ) == pytest.approx(1 / 3, abs=0.03)
    assert [
        compare_fingerprints(*pair, likeness)
        for pair in [(head, head), (head, tail), (None, ""), ("", head)]
    ] == [1, 0, 1, 0]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(3), 100_000))
    docs = make_docs_with_ids(
        (None, None),
        (1, " \n"),
        (2, "short"),
        (2, "short"),
        (3, "other"),
        (4, long_text),
        (5, f"{long_text} {long_text}"),
    )
    result_df = with_fingerprints(
        with_conflicting_columns(docs).withColumn("anchors", F.lit(1))
    )
    null, blank, short, duplicate, other, long, doubled = (
        fingerprint for _, fingerprint in values(result_df, "doc_id", "fingerprint")
    )
    assert null == blank == "" and short == duplicate != other and len(short) == 8
    assert doubled.startswith(long) and doubled.endswith(long)
    assert_conflicting_columns_preserved(result_df)
    assert with_fingerprints(documents()).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, small_data):
    plan = (
        with_fingerprints(spark.read.parquet(f"{small_data}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(node in plan.toString() for node in ("Python", "Arrow", "Exchange"))
