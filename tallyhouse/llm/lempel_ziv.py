"""Greedy relative Lempel-Ziv parsing of passages against the earlier passages of a reference block."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    ranges,
)
from tallyhouse.llm.words import ngram_hashes


class Factors(NamedTuple):
    """Back-references within a block, as parallel arrays of start offsets, source offsets and match lengths."""

    starts: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


def find_long_factors(symbols: np.ndarray, sizes: np.ndarray, window: int) -> Factors:
    """Find factors of at least ``window`` symbols in passages of the given ``sizes``, concatenated in corpus order.

    The block is indexed by the first occurrence of each window. The window at each passage's cursor is looked up, and
    the match is verified and extended by comparing symbols. Standard greedy parsing would resume at the factor's end
    and miss a repeat spanning that boundary, so the cursor advances only to the first window that crosses it. Every
    window with an earlier occurrence is therefore contained in a factor. Parsing is vectorised across passages.
    """
    offsets = sizes_to_offsets(sizes)
    window_counts = sizes - window + 1
    passage_ends = np.repeat(offsets[1:], sizes)
    window_starts = ranges(offsets[:-1], window_counts)
    _, first_indices, inverse_indices = np.unique(
        ngram_hashes(mix64(symbols), window)[window_starts], True, True
    )
    first_occurrence = np.zeros(len(symbols), np.int64)
    first_occurrence[window_starts] = window_starts[first_indices][inverse_indices]

    cursors = offsets[:-1]
    factor_batches = [np.empty((3, 0), np.int64)]
    while len(cursors):
        sources = first_occurrence[cursors]
        ends = passage_ends[cursors]
        max_lengths = np.where(
            sources < cursors,
            np.minimum(ends - cursors, passage_ends[sources] - sources),
            0,
        )
        lengths = _match_lengths(symbols, cursors, sources, max_lengths)
        factor_batches.append(
            np.stack([cursors, sources, lengths])[:, lengths >= window]
        )
        cursors = cursors + np.maximum(lengths - window + 1, 1)
        cursors = cursors[cursors + window <= ends]
    return Factors(*np.concatenate(factor_batches, axis=1))


def _match_lengths(
    symbols: np.ndarray,
    starts: np.ndarray,
    sources: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length for each (start, source) pair, capped at ``max_lengths``."""
    pair_indices = sizes_to_parent_indices(max_lengths)
    offsets = ranges(0, max_lengths)
    is_mismatch = (
        symbols[starts[pair_indices] + offsets]
        != symbols[sources[pair_indices] + offsets]
    )
    lengths = max_lengths.copy()
    np.minimum.at(lengths, pair_indices[is_mismatch], offsets[is_mismatch])
    return lengths
