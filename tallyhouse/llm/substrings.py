"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus is parsed against itself. Comparing every document with every reference block would take quadratic time, so
blocks are partitioned by content, and each passage is compared only with the one block that can contain its matches:

1. A window's *anchor* is the minimum hash of its word n-grams. Consecutive windows with the same anchor form a
   *passage*. Identical windows have identical anchors, so a passage with a unique anchor cannot contain duplicates.
2. The remaining passages are extracted and deduplicated, keeping the earliest. Each later copy is a single factor.
3. Passages are hash-partitioned into reference blocks by anchor. Skewed anchors are partitioned by window instead.
4. Each block is indexed and its passages are factorized. Windows not covered by a long factor are *literal*.
5. The words of every shared window that is not literal are removed from the documents.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_sizes,
    sizes_to_parent_indices,
    ranges,
    records,
    to_list_array,
    to_string_array,
)
from tallyhouse.llm.checkpoints import checkpoint_table
from tallyhouse.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    sanitize_text,
    unpack_rows,
    join_findings,
    extract_words,
)
from tallyhouse.llm.lempel_ziv import find_long_factors
from tallyhouse.llm.words import Words, ngram_hashes, split_words, text_udf
from tallyhouse.operators.joins import join_lookup

PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
PASSAGES_PER_BLOCK = 20_000
DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, anchor_words: int = 6, skew_threshold: int = 200
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also starts earlier in the corpus.

    Earlier means in an earlier document or at an earlier position in the same one, and spans are matched against the
    original input. Adds ``n_words``, ``n_removed`` and the removed ``spans`` as zero-based, end-exclusive word offsets.
    Each word is removed with its trailing whitespace. ``anchor_words`` and ``skew_threshold``, the passage count at
    which an anchor is split, affect only performance.

    Null texts and texts of fewer than ``window`` words are unchanged. Duplicate rows count as one document, so
    neither is earlier than the other. Null ids, ties and other columns follow :mod:`tallyhouse.llm.documents`.
    """
    if not 0 < anchor_words <= window:
        raise ValueError(
            f"anchor_words must lie between 1 and the window of {window}, not {anchor_words}"
        )
    texts = select_key_and_text(docs)
    shared = checkpoint_table(_find_shared_passages(texts, window, anchor_words))
    passages = checkpoint_table(_distinct_passages(texts, shared, window))
    literals = checkpoint_table(
        _literal_windows(
            checkpoint_table(_split_skewed_anchors(passages, window, skew_threshold)),
            window,
        )
    )

    dedup_result = text_udf(
        partial(_remove_repeats, window=window), DEDUP_RESULT_SCHEMA
    )(sanitize_text("row.text"), "shared", "literals")
    rows = (
        join_findings(docs, shared)
        .join(literals, DOCUMENT_KEY, "left")
        .select("row", dedup_result.alias("cut"))
    )
    result_cols = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "spans")
    }
    return unpack_rows(
        rows,
        text=F.when(F.col("row.text").isNotNull(), F.col("cut.text")),
        **result_cols,
    )


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return, per document, the passages whose anchor occurs more than once in the corpus."""
    locate = partial(_locate_passages, window=window, anchor_words=anchor_words)
    passages_col = text_udf(
        locate, "array<struct<start: int, windows: int, anchor: long>>"
    )("text")
    passages = checkpoint_table(texts.select(*DOCUMENT_KEY, F.inline(passages_col)))
    repeated_anchors = (
        passages.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    shared = join_lookup(passages, repeated_anchors, ["anchor"], "left_semi")
    return shared.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("shared")
    )


def _distinct_passages(texts: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    tokenized = texts.join(shared, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "shared", extract_words("text").alias("words")
    )
    words = F.slice("words", F.col("start") + 1, F.col("windows") + window - 1)
    exploded = tokenized.select(*DOCUMENT_KEY, "words", F.inline("shared"))
    return _keep_first_occurrences(
        exploded.withColumn("passage", F.array_join(words, " "))
    )


def _keep_first_occurrences(passages: DataFrame) -> DataFrame:
    first_occurrences = passages.groupBy("anchor", "passage").agg(
        F.min(F.struct(*PASSAGE_KEY)).alias("place")
    )
    return first_occurrences.select("anchor", "passage", "place.*")


def _split_skewed_anchors(
    passages: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Replace the passages of skewed anchors with their distinct windows, using each window's hash as its anchor."""
    skewed_anchors = checkpoint_table(
        passages.groupBy("anchor")
        .count()
        .filter(F.col("count") >= skew_threshold)
        .select("anchor")
    )
    words = passages.join(skewed_anchors, "anchor", "left_semi").select(
        *PASSAGE_KEY, F.split("passage", " ").alias("words")
    )
    windows = words.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - window))
    ).select(
        *DOCUMENT_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        F.array_join(F.slice("words", F.col("offset") + 1, window), " ").alias(
            "passage"
        ),
    )
    distinct_windows = _keep_first_occurrences(
        windows.withColumn("anchor", F.xxhash64("passage"))
    )
    return passages.join(skewed_anchors, "anchor", "left_anti").unionByName(
        distinct_windows
    )


def _literal_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start offsets of the shared windows not covered by any factor."""

    def parse_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in PASSAGE_KEY])
        words = pc.split_pattern(block["passage"].combine_chunks(), " ")
        sizes = list_sizes(words)
        symbols = words.flatten().dictionary_encode().indices.to_numpy()
        factors = find_long_factors(symbols, sizes, window)
        passage_idx = sizes_to_parent_indices(sizes)
        offset = ranges(0, sizes)
        is_literal = offset + window <= sizes[passage_idx]
        is_literal[ranges(factors.starts, factors.lengths - window + 1)] = False
        starts = (block["start"].to_numpy()[passage_idx] + offset)[is_literal].astype(
            np.int32
        )
        counts = np.bincount(passage_idx[is_literal], minlength=len(sizes))
        return (
            block.select(DOCUMENT_KEY)
            .append_column("literals", to_list_array(starts, counts))
            .filter(counts > 0)
        )

    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(4 * n_partitions, math.ceil(passages.count() / PASSAGES_PER_BLOCK))
    partitioned = passages.select(
        F.pmod(F.xxhash64("anchor"), F.lit(n_blocks)).alias("block"),
        *PASSAGE_KEY,
        "passage",
    )
    parsed = partitioned.groupBy("block").applyInArrow(
        parse_block, "id long, version long, literals array<int>"
    )
    return parsed.groupBy(DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("literals")).alias("literals")
    )


def _locate_passages(texts: pa.Array, window: int, anchor_words: int) -> pa.Array:
    words = split_words(texts)
    min_hashes = hashes = ngram_hashes(words.hashes(), anchor_words).view(np.int64)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    window_starts, window_counts = words.ngram_starts(window)
    anchors = min_hashes[window_starts]
    starts = ranges(0, window_counts)
    # Also end a passage when its anchor leaves the window and an equal hash replaces it, to avoid internal duplicates.
    anchor_expired = np.roll(hashes[window_starts] == anchors, 1)
    first_windows = np.flatnonzero(
        (starts == 0) | (anchors != np.roll(anchors, 1)) | anchor_expired
    )
    passages = records(
        start=starts[first_windows].astype(np.int32),
        windows=np.diff(first_windows, append=len(starts)).astype(np.int32),
        anchor=anchors[first_windows],
    )
    return to_list_array(
        passages,
        np.diff(np.searchsorted(first_windows, sizes_to_offsets(window_counts))),
    )


def _remove_repeats(
    texts: pa.Array, shared: pa.Array, literals: pa.Array, window: int
) -> pa.Array:
    words = split_words(texts)
    word_offsets = sizes_to_offsets(words.counts)
    passages = shared.flatten()
    is_duplicate = np.zeros(len(words.starts), bool)
    shared_starts = (
        word_offsets[sizes_to_parent_indices(list_sizes(shared))]
        + passages.field("start").to_numpy()
    )
    is_duplicate[ranges(shared_starts, passages.field("windows").to_numpy())] = True
    is_duplicate[
        word_offsets[sizes_to_parent_indices(list_sizes(literals))]
        + flatten_lists(literals)
    ] = False

    duplicate_starts = np.flatnonzero(is_duplicate)
    text_idx = np.searchsorted(word_offsets, duplicate_starts, "right") - 1
    is_span_start = (np.diff(text_idx, prepend=-1) > 0) | (
        np.diff(duplicate_starts, prepend=0) > window
    )
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    text_idx = text_idx[is_span_start]
    spans = records(
        start=starts - word_offsets[text_idx], end=ends - word_offsets[text_idx]
    )
    return records(
        text=_remove_word_spans(words, text_idx, starts, ends),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        spans=to_list_array(spans, np.bincount(text_idx, minlength=len(texts))),
    )


def _remove_word_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text_ends = words.text_bounds[1:] - 1
    lengths = (
        np.minimum(np.append(words.starts, len(words.data))[ends], text_ends[text_idx])
        - words.starts[starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[ranges(words.starts[starts], lengths)] = False
    sizes = (
        np.diff(words.text_bounds)
        - 1
        - np.bincount(text_idx, lengths, len(text_ends)).astype(np.int64)
    )
    return to_string_array(words.data[keep_mask], sizes)
