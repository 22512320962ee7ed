"""Tests for secret scanning and guess cost estimation. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.credentials import rank_words, scan_secrets
from tallyhouse.llm.guess_cost import (
    COMMON_RANKS,
    min_cost_segmentation,
    guess_cost,
    candidate_segments,
)
from tallyhouse.llm.queries import secret_spans
from tallyhouse.sources.tables import read_table
from tests.builders import values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_spans_by_pattern(text):
    spans = [
        ("assign", *match.span(2))
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_for_secrets(*texts, **options):
    rows = values(scan_secrets(documents(*texts), **options), "doc_id", "secrets")
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end, _ in secrets]
        for doc_id, secrets in rows
    ]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd1999", [("word", "P@ssw0rd"), ("date", "1999")]),
        ("zxcvbn24.12.2001", [("keyboard_walk", "zxcvbn"), ("date", "24.12.2001")]),
        ("k7#k7#k7#dragon", [("repeat", "k7#k7#k7#"), ("word", "dragon")]),
        ("Xq8zLsummer", [("brute_force", "Xq8zL"), ("word", "summer")]),
        ("", []),
    ],
)
def test_segmentation_identifies_patterns(value, expected):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in min_cost_segmentation(value, COMMON_RANKS)
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["me", "Key", "1987", "asdf", "aa", "7", "é", "t3st"]),
        max_size=5,
    ).map("".join)
)
def test_guess_cost_is_minimum_over_all_segmentations(value):
    segments = list(candidate_segments(value, COMMON_RANKS))

    def enumerate_costs(start):
        if start == len(value):
            return [0]
        return [
            segment.cost + suffix_cost
            for segment in segments
            if segment.start == start
            for suffix_cost in enumerate_costs(segment.end)
        ]

    assert guess_cost(value, COMMON_RANKS) == pytest.approx(min(enumerate_costs(0)))


@pytest.mark.parametrize(
    "value",
    [
        random.Random(1).randbytes(5_000).hex(),
        "0" * 10_000,
        "as" * 5_000,
        "12122012" * 1_250,
    ],
    ids=["random", "repeat", "keyboard_walk", "dates"],
)
def test_guess_cost_peak_memory_is_bounded_for_long_values(value):
    expected = sum(
        segment.cost for segment in min_cost_segmentation(value, COMMON_RANKS)
    )
    tracemalloc.start()
    try:
        cost = guess_cost(value, COMMON_RANKS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert cost == pytest.approx(expected)
    assert peak_bytes < 10 * len(value)


def test_pattern_spans_match_reference_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "ApiKey",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "AKIA",
        "A1B2C3D4",
        "0123abcdef45",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows = values(scan_secrets(documents(*texts)), "doc_id", "secrets")
    pattern_spans = [
        [secret[:3] for secret in secrets if secret[0] != "credential"]
        for _, secrets in rows
    ]
    assert pattern_spans == [find_spans_by_pattern(text) for text in texts]
    assert {kind for spans in pattern_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_contextual_detection_flags_only_hard_to_guess_values(spark):
    assert scan_for_secrets(
        "my password is hG7$kq!2Vx.",
        "the password is required, pwd: changeme2024 or pwd = 'xxxxxxxxxxxx'",
        "db://app:r8Tq2mZp4w@host and Bearer qwertyuiop",
        "password=ab3Xq9!k#2z",
        "password=password",
    ) == [
        [("credential", "hG7$kq!2Vx")],
        [],
        [("credential", "r8Tq2mZp4w")],
        [("assign", "ab3Xq9"), ("credential", "ab3Xq9!k#2z")],
        [("assign", "password")],
    ]


def test_corpus_word_ranks_suppress_false_positives(spark):
    texts = ("the token was zurückgezogen", "es wurde zurückgezogen")
    assert scan_for_secrets(*texts) == [[("credential", "zurückgezogen")], []]
    assert scan_for_secrets(*texts, word_ranks=rank_words(documents(*texts))) == [
        [],
        [],
    ]


def test_scan_handles_edge_case_rows(spark):
    long_text = "word " * 200_000 + "secret: " + "a1" * 20_000
    docs_df = with_conflicting_columns(
        make_docs_with_ids((None, None), (1, ""), (2, long_text), (2, long_text))
    ).withColumn("secrets", F.lit(1))
    result_df = scan_secrets(docs_df, rank_words(docs_df))
    assert values(result_df.select("doc_id", "secrets.start")) == [
        (None, []),
        (1, []),
        *[(2, [1_000_008] * 2)] * 2,
    ]
    assert_conflicting_columns_preserved(result_df)
    assert scan_secrets(documents(), rank_words(documents())).collect() == []


def test_every_document_in_large_batch_is_fully_scanned(spark):
    text = F.concat(F.repeat(F.lit("word "), 20_000), F.lit("token=abcdef"))
    docs_df = spark.range(200, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    result_df = scan_secrets(docs_df).select(
        "doc_id", "secrets.kind", "secrets.start", "secrets.end"
    )
    assert values(result_df) == [
        (doc_id, ["assign"], [100_006], [100_012]) for doc_id in range(200)
    ]


def test_large_batch_is_not_split_inside_multibyte_character(spark):
    text = F.when(F.col("id") == 0, "x").otherwise(
        F.concat(F.lit("token=abcdef "), F.repeat(F.lit("語"), 3_000_000))
    )
    docs_df = spark.range(2, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert values(
        scan_secrets(docs_df).select("doc_id", "secrets.start", "secrets.end")
    ) == [(0, [], []), (1, [6], [12])]


def test_report_counts_and_hashes_pattern_spans(spark, medium_data):
    def compute_expected_summary(text):
        spans = find_spans_by_pattern(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    docs = values(read_table(spark, medium_data, "documents"), "doc_id", "text")
    report = values(
        secret_spans(spark, medium_data),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert report == [
        (doc_id, *compute_expected_summary(text)) for doc_id, text in docs
    ]
