"""Tests for substring deduplication against a brute-force scan of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.lempel_ziv import find_long_factors
from tallyhouse.llm.queries import repeated_spans, sql_definition
from tallyhouse.llm.substrings import remove_repeated_spans
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
    words,
)


def reference_deduplicate_substrings(texts, window):
    seen_ngrams, results = set(), []
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        results.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=3, max_size=12), min_size=1, max_size=6
    )
)
def test_factors_match_their_source_and_cover_every_repeated_window(passages):
    symbols = np.concatenate(passages)
    covered_starts = set()
    for start, source, length in zip(
        *find_long_factors(symbols, np.array([len(p) for p in passages]), 3),
        strict=True,
    ):
        assert (
            source < start
            and (
                symbols[start : start + length] == symbols[source : source + length]
            ).all()
        )
        covered_starts.update(range(start, start + length - 2))
    boundaries = np.cumsum([0, *map(len, passages)])
    starts = [
        pos
        for first, end in zip(boundaries, boundaries[1:], strict=False)
        for pos in range(first, end - 2)
    ]
    ngrams = [tuple(symbols[pos : pos + 3]) for pos in starts]
    assert covered_starts == {
        pos for i, pos in enumerate(starts) if ngrams[i] in ngrams[:i]
    }


@pytest.mark.parametrize(
    ("window", "anchor_words", "crowd"),
    [(20, 6, 200), (20, 6, 3), (5, 2, 10), (1, 1, 200)],
)
def test_substring_deduplication_matches_brute_force(
    spark, window, anchor_words, crowd
):
    rng = random.Random(window + crowd)
    shared_words = generate_random_words(rng, 90)
    texts = ["a b c " * 40, "x " * 21, " ".join(shared_words[:19])]
    for _ in range(60):
        start = rng.randrange(60)
        tokens = (
            generate_random_words(rng, rng.randrange(30), 2)
            + shared_words[start : start + rng.randrange(45)]
            + generate_random_words(rng, 9)
        )
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in tokens))
    texts += rng.sample(texts, 10)
    deduped_df = remove_repeated_spans(
        documents(*texts).repartition(5), window, anchor_words, crowd
    )
    actual = [
        (words(text), n_words, n_removed)
        for _, text, n_words, n_removed in values(
            deduped_df, "doc_id", "text", "n_words", "n_removed"
        )
    ]
    expected = zip(
        reference_deduplicate_substrings(texts, window), map(words, texts), strict=True
    )
    assert actual == [
        (retained, len(original), len(original) - len(retained))
        for retained, original in expected
    ]


def test_removes_duplicate_spanning_two_factors_and_preserves_whitespace(spark):
    deduped_df = remove_repeated_spans(
        documents("a b c d", "c d e", " x\ta b c d e\n\ny\nb c d"),
        window=3,
        anchor_words=1,
    )
    assert values(deduped_df, "doc_id", "text", "spans")[2] == (
        2,
        " x\ty\n",
        [(1, 6), (7, 10)],
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_text = " ".join(generate_random_words(rng, 200_000))
    short_text = " ".join(generate_random_words(rng, 25))
    docs = make_docs_with_ids(
        (None, short_text),
        (1, short_text),
        (1, short_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (4, "other"),
        (5, f"new {long_text}"),
    )
    deduped_df = remove_repeated_spans(with_conflicting_columns(docs))
    assert values(deduped_df, "doc_id", "n_removed", "text") == [
        *[
            (None, 25, ""),
            (1, 0, short_text),
            (1, 0, short_text),
            (2, 0, None),
            (3, 0, ""),
        ],
        *[(4, 0, "other"), (4, 0, long_text), (5, 200_000, "new ")],
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert remove_repeated_spans(documents()).collect() == []


def test_report_matches_sql_definition(spark, medium_data):
    assert_matches_sql(
        repeated_spans(spark, medium_data),
        sql_definition("repeated_spans"),
        medium_data,
    )
