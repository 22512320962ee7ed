"""A small byte-level convolutional network and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a 1D convolution, global max pooling and a hidden
layer. The hidden activations are averaged over all chunks and combined with the text length to produce one logit.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import sizes_to_offsets, sizes_to_parent_indices

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 16
PADDING = 256
INFERENCE_BATCH_CHUNKS = 32

TEXTS_PER_STEP = 32
CHUNKS_PER_STEP = 6
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.1


class Network(NamedTuple):
    """Model weights. ``filters[offset, byte]`` is the contribution of a byte at that offset to each filter's output."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunked_texts = [cut_chunks(text) for text in texts]
        chunks = np.concatenate(chunked_texts)
        batches = (
            chunks[start : start + INFERENCE_BATCH_CHUNKS]
            for start in range(0, len(chunks), INFERENCE_BATCH_CHUNKS)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._combine(
            pooled,
            np.array([len(part) for part in chunked_texts]),
            np.array([len(t) for t in texts]),
        )[2]

    def gradients(
        self, chunked_texts: list[np.ndarray], lengths: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradients of the mean cross-entropy loss for a batch of chunked texts."""
        chunks = np.concatenate(chunked_texts)
        chunk_counts = np.array([len(part) for part in chunked_texts])
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_indices = feature_maps.argmax(axis=0)
        activations, features, probabilities = self._combine(
            pooled, chunk_counts, lengths
        )

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logits / chunk_counts, self.output[:HIDDEN_UNITS])[
            sizes_to_parent_indices(chunk_counts)
        ] * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).astype(self.filters.dtype)
        grad_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_BYTES):
            np.add.at(
                grad_filters[offset],
                (
                    np.take_along_axis(chunks, max_indices + offset, 1),
                    np.arange(FILTERS),
                ),
                grad_pooled,
            )
        return Network(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            features.T @ grad_logits,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (positions, chunks, filters)."""
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
        feature_maps = self.filters[0].take(bytes_by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                bytes_by_position[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, and the features and probability per text."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        means = (
            np.add.reduceat(activations, sizes_to_offsets(chunk_counts)[:-1])
            / chunk_counts[:, None]
        )
        features = np.column_stack(
            [means, CHUNK_BYTES / (CHUNK_BYTES + lengths), np.ones(len(lengths))]
        )
        return activations, features, 0.5 + 0.5 * np.tanh(features @ self.output / 2)


def cut_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, with the last aligned to its end. Short texts are padded to one chunk."""
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    if len(data) <= CHUNK_BYTES:
        return np.concatenate(
            [data, np.full(CHUNK_BYTES - len(data), PADDING, np.int16)]
        )[None]
    windows = sliding_window_view(data, CHUNK_BYTES)
    return np.concatenate([windows[:-1:CHUNK_STRIDE], windows[-1:]])


def init_network(rng: np.random.Generator) -> Network:
    """Initialise a network with random weights and a zero output layer, so it predicts 0.5 for every text."""
    return Network(
        rng.normal(0, 0.05, (FILTER_BYTES, PADDING + 1, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS + 2),
    )


def train(
    chunked_texts: list[np.ndarray],
    lengths: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with AdamW. Each step samples a few chunks from a mini-batch of texts to limit overfitting."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not chunked_texts:
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(chunked_texts), size=TEXTS_PER_STEP)
        sampled_chunks = [
            rng.permutation(chunked_texts[i])[:CHUNKS_PER_STEP] for i in batch_indices
        ]
        gradients = network.gradients(
            sampled_chunks, lengths[batch_indices], labels[batch_indices]
        )
        learning_rate = LEARNING_RATE * (1 - step / (steps + 1))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network
