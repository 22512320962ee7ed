"""NumPy kernels for one block of a nearest-neighbour graph. All distances are squared Euclidean.

A block's neighbour lists are three matrices with one row per node: ``neighbours``, ``distances`` and ``fresh``. Rows are
sorted by distance and padded with :data:`NO_NODE`. A neighbour is fresh until its own neighbours have been explored.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import ranges
from tallyhouse.llm.blocks import Arrays, concat_messages

NO_NODE = -1
PAIRS_PER_BATCH = 1 << 18
CANDIDATES_PER_LOCAL_JOIN = 8
CANDIDATES_PER_BATCH = 1 << 20
POINTS_PER_GROUP = 8
# Squares of components up to this magnitude can be summed without overflowing float32.
MAX_VECTOR_COMPONENT = 1e15


class Pivots(NamedTuple):
    """A sample of vectors stored as float32 ``points``, centred on ``origin`` and divided by ``unit``.

    During graph construction, vectors are shuffled in quantised form: the nearest pivot, a scale and an int8 residual.
    """

    points: np.ndarray
    origin: np.ndarray
    unit: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Pivots":
        """Create pivots from the given vectors."""
        origin = np.median(vectors.astype(np.float64), axis=0)
        unit = float(
            np.median(np.abs(vectors - origin).max(axis=1)) or np.abs(origin).max()
        )
        return cls(_rescale_vectors(vectors, origin, unit), origin, unit)

    def encode(self, vectors: np.ndarray, num_pivots: int) -> Arrays:
        """Return each vector's ``num_pivots`` nearest pivots, and the scale and quantised residual from the closest."""
        points = _rescale_vectors(vectors, self.origin, self.unit)
        pivot_ids = nearest_points(points, self.points, num_pivots)[0]
        residuals = points - self.points[pivot_ids[:, 0]]
        scale = np.maximum(
            np.abs(residuals).max(axis=1, keepdims=True) / 127,
            np.finfo(np.float32).tiny,
        )
        return (
            pivot_ids.astype(np.uint16),
            scale,
            np.rint(residuals / scale).astype(np.int8),
        )

    def decode(
        self, pivot_ids: np.ndarray, scale: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Reconstruct approximate points from quantised vectors."""
        points = codes.astype(np.float32)
        points *= scale
        points += self.points.take(pivot_ids[..., 0], axis=0)
        return points


def nearest_points(points: np.ndarray, candidates: np.ndarray, k: int) -> Arrays:
    """Return the indices and distances of each point's ``k`` nearest ``candidates``, or of all if there are fewer."""
    k = min(k, len(candidates))
    batch_size = max(64, PAIRS_PER_BATCH // len(candidates))
    centre = np.median(candidates[:15], axis=0)
    points = points - centre
    candidates = candidates - centre
    left = np.column_stack(
        [points, np.ones(len(points), np.float32), np.square(points).sum(axis=1)]
    )
    right = np.vstack(
        [
            -2 * candidates.T,
            np.square(candidates).sum(axis=1),
            np.ones(len(candidates), np.float32),
        ]
    )
    num_groups = max(k, -(-len(candidates) // POINTS_PER_GROUP))
    right = np.pad(
        right, ((0, 0), (0, num_groups * POINTS_PER_GROUP - len(candidates)))
    )
    right[-2, len(candidates) :] = np.finfo(np.float32).max
    results = []
    for start in range(0, len(points), batch_size):
        distances = left[start : start + batch_size] @ right
        # The k nearest candidates all lie in the k groups with the smallest minimum distance, so rank only those.
        top_groups = _argsort_top_k(
            distances.reshape(len(distances), -1, num_groups).min(axis=1), k
        )
        indices = np.hstack(
            [top_groups + offset * num_groups for offset in range(POINTS_PER_GROUP)]
        )
        indices = np.take_along_axis(
            indices, _argsort_top_k(np.take_along_axis(distances, indices, 1), k), 1
        )
        results.append((indices, np.take_along_axis(distances, indices, 1)))
    return concat_messages(results)


def brute_force_knn(nodes: np.ndarray, points: np.ndarray, k: int) -> Arrays:
    """Return ``(node, neighbour, distance)`` arrays for each node's ``k`` nearest neighbours, excluding itself."""
    indices, distances = nearest_points(points, points, k + 1)
    row, column = np.nonzero(indices != np.arange(len(nodes))[:, None])
    return nodes[row], nodes[indices[row, column]], distances[row, column]


def local_join(
    neighbourhoods: np.ndarray, fresh: np.ndarray, members: Arrays, pivots: Pivots
) -> Iterator[Arrays]:
    """Compare members within each neighbourhood and yield each member's nearest new candidates inside its radius.

    ``members`` holds each node's id, radius (the distance a candidate must be below) and encoded vector. Each row of
    ``neighbourhoods`` holds indices into ``members``. Pairs in which neither member is ``fresh`` in that neighbourhood
    have already been compared and are skipped.
    """
    nodes, radius, *encoded = members
    batch_size = max(1, PAIRS_PER_BATCH // neighbourhoods.shape[1] ** 2)
    sizes = (neighbourhoods != NO_NODE).sum(axis=1)
    rows_by_size = np.argsort(sizes, kind="stable")
    rows_by_size = rows_by_size[fresh.any(axis=1)[rows_by_size]]
    for start in range(0, len(rows_by_size), batch_size):
        batch_rows = rows_by_size[start : start + batch_size]
        width = sizes[batch_rows[-1]]
        member_indices, is_fresh = (
            neighbourhoods[batch_rows, :width],
            fresh[batch_rows, :width].ravel(),
        )
        points = pivots.decode(
            *(column.take(member_indices, axis=0) for column in encoded)
        )
        points -= points[:, :1].copy()
        sq_norms = np.where(
            member_indices == NO_NODE, np.inf, np.einsum("csd,csd->cs", points, points)
        )
        partial_distances = points @ np.multiply(
            points.transpose(0, 2, 1), -2, order="C"
        )
        partial_distances += sq_norms[:, None, :]
        partial_distances[:, np.arange(width), np.arange(width)] = np.inf
        pair_indices = np.flatnonzero(
            partial_distances
            < (
                np.where(member_indices == NO_NODE, 0, radius[member_indices])
                - sq_norms
            )[:, :, None]
        )
        src = pair_indices // width
        dst = src // width * width + pair_indices - src * width
        is_new = is_fresh[src] | is_fresh[dst]
        src, dst, distances = (
            src[is_new],
            dst[is_new],
            partial_distances.ravel()[pair_indices[is_new]]
            + sq_norms.ravel()[src[is_new]],
        )
        top_k = _top_k_indices_per_group(src, distances, CANDIDATES_PER_LOCAL_JOIN)
        yield nodes[member_indices.ravel()[src[top_k]]], nodes[
            member_indices.ravel()[dst[top_k]]
        ], distances[top_k]


def prune_candidates(candidate_batches: Iterable[Arrays], k: int) -> Iterator[Arrays]:
    """Merge ``(node, neighbour, distance)`` candidates into large batches, each keeping the ``k`` nearest per node."""
    buffer, num_buffered = [], 0
    for batch in candidate_batches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered > CANDIDATES_PER_BATCH:
            yield _nearest_per_node(concat_messages(buffer), k)
            buffer, num_buffered = [], 0
    if buffer:
        yield _nearest_per_node(concat_messages(buffer), k)


def empty_neighbour_lists(num_nodes: int, max_neighbours: int) -> Arrays:
    """Allocate ``num_nodes`` empty neighbour lists with capacity ``max_neighbours``."""
    shape = num_nodes, max_neighbours
    return (
        np.full(shape, NO_NODE, np.int32),
        np.full(shape, np.inf, np.float32),
        np.zeros(shape, bool),
    )


def merge_neighbour_lists(
    neighbour_lists: Arrays, row_indices: np.ndarray, *entries: np.ndarray
) -> Arrays:
    """Merge ``entries`` into the neighbour lists, keeping the nearest. Existing entries take priority over duplicates."""
    occupied = np.nonzero(neighbour_lists[0] != NO_NODE)
    combined = concat_messages(
        [
            (occupied[0], *(column[occupied] for column in neighbour_lists)),
            (row_indices, *entries),
        ]
    )
    row_indices, *entries = _nearest_per_node(combined, neighbour_lists[0].shape[1])
    merged = empty_neighbour_lists(*neighbour_lists[0].shape)
    slots = (row_indices, ranges(0, np.bincount(row_indices)))
    for column, values in zip(merged, entries, strict=True):
        column[slots] = values
    return merged


def deduplicate_neighbours(nodes: np.ndarray, fresh: np.ndarray) -> Arrays:
    """Deduplicate each row's nodes and pad with :data:`NO_NODE`. A node is fresh if any occurrence in its row is."""
    packed = -np.sort(-(nodes.astype(np.int64) * 2 + fresh), axis=1)
    packed[:, 1:][packed[:, 1:] >> 1 == packed[:, :-1] >> 1] = 2 * NO_NODE
    packed = -np.sort(-packed, axis=1)
    return (packed >> 1).astype(np.int32), (packed & 1).astype(bool)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted, non-negative array."""
    starts = run_starts(values)
    return zip(
        values[starts].tolist(),
        map(slice, starts, [*starts[1:], len(values)]),
        strict=True,
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _rescale_vectors(
    vectors: np.ndarray, origin: np.ndarray, unit: float
) -> np.ndarray:
    return np.clip(
        (vectors - origin) / unit, -MAX_VECTOR_COMPONENT, MAX_VECTOR_COMPONENT
    ).astype(np.float32)


def _argsort_top_k(values: np.ndarray, k: int) -> np.ndarray:
    columns = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        columns, np.argsort(np.take_along_axis(values, columns, 1), axis=1), 1
    )


def _nearest_per_node(entries: Arrays, k: int) -> Arrays:
    """Return each node's ``k`` nearest entries, sorted by node and distance. Duplicate pairs keep their first entry."""
    nodes, neighbours, distances = entries[:3]
    pair_keys = nodes.astype(np.int64) << 32 | neighbours
    order = np.argsort(pair_keys)
    unique_indices = np.minimum.reduceat(order, run_starts(pair_keys[order]))
    top_k = unique_indices[
        _top_k_indices_per_group(nodes[unique_indices], distances[unique_indices], k)
    ]
    return tuple(column[top_k] for column in entries)


def _top_k_indices_per_group(
    group_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances in each group, sorted by group and distance."""
    # Non-negative floats sort in the same order as their bit patterns.
    order = np.argsort(
        group_ids.astype(np.int64) << 32 | np.maximum(distances.view(np.int32), 0)
    )
    return order[
        ranges(0, np.diff(run_starts(group_ids[order]), append=len(order))) < k
    ]
