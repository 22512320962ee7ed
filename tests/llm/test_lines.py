"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm.lines import deletion_variants, remove_repeated_lines
from tallyhouse.llm.queries import repeated_lines
from tests.builders import values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_docs_with_ids,
    generate_random_words,
    with_conflicting_columns,
    words,
)


def is_within_edit_distance(a, b, edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and edits):
        return max(len(a), len(b)) <= edits
    return any(
        is_within_edit_distance(*suffixes, edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force(texts, max_edits, min_length):
    seen_lines, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            near_duplicates = (
                seen
                for seen in seen_lines
                if min(len(seen), len(line)) >= min_length
                and is_within_edit_distance(seen, line, max_edits)
            )
            if not words(line) or not (line in seen_lines or any(near_duplicates)):
                retained_lines.append(line)
            seen_lines += [line] if words(line) else []
        results.append("\n".join(retained_lines))
    return results


def test_deletion_variant_hashes_match_hashes_of_shortened_lines():
    line = "abcab😀"
    hash_by_gap = {
        tuple(gap): key
        for keys, gaps in deletion_variants(line, 2)
        for key, gap in zip(keys, gaps, strict=True)
    }
    deletions = [
        positions
        for count in range(3)
        for positions in combinations(range(len(line)), count)
    ]
    assert len(hash_by_gap) == len(deletions)
    for positions in deletions:
        variant = "".join(
            character for pos, character in enumerate(line) if pos not in positions
        )
        assert (
            hash_by_gap[tuple(pos - n for n, pos in enumerate(positions))]
            == next(deletion_variants(variant, 0))[0][0]
        )


@pytest.mark.parametrize(
    ("max_edits", "min_length"), [(0, 24), (1, 24), (1, 1), (2, 10)]
)
def test_line_deduplication_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits + min_length)
    lines = [
        "",
        " ",
        *(
            "".join(rng.choices("abé😀 ", k=length))
            for length in (2, 8, 15, 16, 24, 31, 32, 33, 48)
        ),
    ]
    for _ in range(400):
        line = rng.choice(lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "a", "b", "😀"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    deduped_df = remove_repeated_lines(
        documents(*texts).repartition(3), max_edits, min_length
    )
    assert [text for _, text in values(deduped_df, "doc_id", "text")] == brute_force(
        texts, max_edits, min_length
    )


def test_transposition_counts_as_two_edits_and_does_not_mask_a_match(spark):
    deduped_df = remove_repeated_lines(
        documents("--ab--", "--ba--", "--bc--"), min_length=1
    )
    assert values(deduped_df, "doc_id", "n_removed") == [(0, 0), (1, 0), (2, 1)]


def test_handles_edge_case_rows(spark):
    long_line = " ".join(generate_random_words(random.Random(1), 40_000))
    separator = "=" * 50_000
    rows = [
        (None, "a\nb"),
        (1, "a\n\na"),
        (1, "a\n\na"),
        (2, None),
        (3, ""),
        (4, f"{long_line}\n{separator}"),
        (5, f"{separator}=\n{long_line}!\nc"),
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(make_docs_with_ids(*rows))
    )
    assert values(deduped_df, "doc_id", "n_lines", "n_removed", "text") == [
        *[
            (None, 2, 1, "b"),
            (1, 2, 1, "a\n"),
            (1, 2, 1, "a\n"),
            (2, 0, 0, None),
            (3, 0, 0, ""),
        ],
        *[(4, 2, 0, f"{long_line}\n{separator}"), (5, 3, 2, "c")],
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert remove_repeated_lines(documents()).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, small_data):
    texts = [
        text
        for _, text in values(
            spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert [
        text for _, text in values(repeated_lines(spark, small_data), "doc_id", "text")
    ] == brute_force(texts, 1, 24)
