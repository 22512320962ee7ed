"""Vectorised tokenisation and word hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets, mix64, ranges, to_string_array

SLICE_BYTES = 1 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
NGRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """A tokenised batch of texts: each word's start and end offsets in ``data``, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    text_bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sums = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_block_counts)
        offset = 8 * ranges(1, extra_block_counts)
        blocks = (
            uint64_view[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(sums, word_idx, mix64(blocks ^ mix64(offset)))
        return mix64(sums)

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        lengths = self.ends[indices] - self.starts[indices]
        return to_string_array(
            self.data[ranges(self.starts[indices], lengths)], lengths
        )

    def ngram_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``length``-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return ranges(sizes_to_offsets(self.counts)[:-1], counts), counts


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace after mapping their bytes through ``translation``. Texts must not be null.

    Each text is followed by one space in the resulting ``data`` buffer.
    """
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_bounds = sizes_to_offsets(pc.binary_length(padded_texts).to_numpy())
    content = bytes(padded_texts.buffers()[2] or b"")[: text_bounds[-1]]
    data = np.frombuffer(content.translate(translation) + b" " * 8, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2].copy()
    ends = word_bounds[1::2].copy()
    return Words(
        data, starts, ends, np.diff(np.searchsorted(starts, text_bounds)), text_bounds
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined *= NGRAM_BASE
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on slices of about ``slice_bytes`` of text.

    Kernels need many times the memory of their input, so slicing bounds memory use regardless of Spark's batch size.
    A text is never split across slices.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slice_ids = (
            sizes_to_offsets(pc.binary_length(columns[0]).to_numpy())[1:] // slice_bytes
        )
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(columns[0])]
        result = pa.concat_arrays(
            [
                kernel(*(column[start:end] for column in columns))
                for start, end in pairwise(bounds)
            ]
        )
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply_in_slices, return_type)
