"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import sizes_to_offsets, mix64, sizes_to_parent_indices
from tallyhouse.llm.words import ngram_hashes, split_words

LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words. A text with no words has none.
    """
    words = split_words(texts, LOWER_CASE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_words)
    sets = []
    for offset, count in zip(
        sizes_to_offsets(words.counts).tolist(), words.counts.tolist(), strict=False
    ):
        if count >= shingle_words:
            sorted_hashes = np.sort(
                shingles[offset : offset + count - shingle_words + 1]
            )
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            sets.append(ngram_hashes(hashes[offset : offset + count], max(count, 1)))
    return sets


def similarity_sketches(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return ``n_bins`` values per set; two sets match in a bin with probability equal to their Jaccard similarity.

    Each of the first ``n_bins`` rounds hashes every element to a bin and a value, and a bin keeps the minimum value
    from the earliest round that hit it. A set is skipped once its bins are full, which takes a round or two for a
    large set. The next ``n_bins`` rounds target one bin each, so that even the smallest set fills all its bins.
    """
    sketches = np.full((len(sets), n_bins), EMPTY_BIN)
    elements = np.concatenate(sets)
    set_idx = sizes_to_parent_indices(np.array([len(members) for members in sets]))
    is_active = np.array([len(members) > 0 for members in sets])
    for round_idx, seed in enumerate(mix64(np.arange(2 * n_bins))):
        if not len(elements):
            break
        hashes = mix64(elements ^ seed)
        bin_idx = (
            ((hashes & 0xFFFFFFFF) * n_bins >> 32).astype(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_idx * n_bins + bin_idx,
            np.uint64(round_idx << 48) | hashes >> 16,
        )
        is_active[is_active] = sketches[is_active].max(axis=1) == EMPTY_BIN
        elements = elements[is_active[set_idx]]
        set_idx = set_idx[is_active[set_idx]]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each sketch, salted by position so that different bands do not share keys."""
    salted = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return salted.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
