"""NumPy kernels for vector search, run inside a task on one tile of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_SIZE = 1024
SCORE_GROUPS = 64
# Upper bound on the relative rounding error of a double-precision matrix product.
ROUNDING_TOLERANCE = 1e-12

MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())]
)


def to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix. The input must have at least one row."""
    vectors = table["vector"]
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (block @ centroids.T - half_sq_norms).argmax(axis=1)
            for block in _iter_blocks(vectors)
        ]
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], num_centroids: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that scoring one against ``num_centroids`` centroids uses bounded memory."""
    max_rows = max(1, 4 * BLOCK_SIZE * BLOCK_SIZE // num_centroids)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def top_k_pairs(
    queries: pa.Table, items: pa.Table, k: int, centroids: np.ndarray | None
) -> pa.Table:
    """Return each query's top ``k`` items in one tile by dot product, breaking ties by lowest ID.

    With ``centroids``, a query is compared only with items whose ``cell`` centroid scores at least its ``reach``.
    Rounding in a matrix product depends on a vector's position in the matrix, so the products only select
    candidates, which are rescored in a fixed summation order. Identical vectors therefore tie exactly.
    """
    if not len(queries) or not len(items):
        return MATCH_SCHEMA.empty_table()
    query_matrix = to_matrix(queries)
    item_matrix = to_matrix(items)
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(item_matrix, axis=1).max()
    )
    item_ids = items["id"].to_numpy()
    top_scores = np.full((len(query_matrix), k), -np.inf)
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def rescore_candidates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns, approx_scores = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        meets_cutoff = approx_scores >= top_scores[rows, 0] - tolerance[rows]
        return _exact_top_k(
            query_matrix,
            item_matrix,
            rows[meets_cutoff],
            columns[meets_cutoff],
            item_ids,
            k,
        )

    pending_count = 0
    for rows, columns in _candidate_blocks(query_matrix, queries, items, centroids):
        approx_scores = query_matrix[rows] @ item_matrix[columns].T
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], _group_max_scores(approx_scores)]), -k, axis=1
        )[:, -k:]
        candidate_idx = np.flatnonzero(
            approx_scores >= (top_scores[rows, 0] - tolerance[rows])[:, None]
        )
        row_idx, col_idx = np.divmod(candidate_idx, len(columns))
        candidates.append(
            (rows[row_idx], columns[col_idx], approx_scores[row_idx, col_idx])
        )
        pending_count += len(row_idx)
        if pending_count > 4 * BLOCK_SIZE * BLOCK_SIZE:
            candidates, pending_count = [rescore_candidates()], 0
    rows, columns, scores = rescore_candidates()
    return pa.table(
        [queries["id"].to_numpy()[rows], item_ids[columns], scores], schema=MATCH_SCHEMA
    )


def _candidate_blocks(
    query_matrix: np.ndarray,
    queries: pa.Table,
    items: pa.Table,
    centroids: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query indices and item indices to score against each other."""
    if centroids is None:
        groups = [(np.arange(len(queries)), np.arange(len(items)))]
    else:
        cells = items["cell"].to_numpy()
        cutoffs = queries["reach"].to_numpy()
        groups = (
            (
                np.flatnonzero(query_matrix @ centroids[cell] >= cutoffs),
                np.flatnonzero(cells == cell),
            )
            for cell in np.unique(cells)
        )
    for rows, columns in groups:
        for row_block in _iter_blocks(rows):
            for column_block in _iter_blocks(columns):
                yield row_block, column_block


def _group_max_scores(scores: np.ndarray) -> np.ndarray:
    """Return each row's maximum per column group. These bound the k-th best score nearly as tightly as a sort."""
    width = scores.shape[1] // SCORE_GROUPS
    return (
        scores[:, : width * SCORE_GROUPS].reshape(len(scores), width, -1).max(axis=1)
        if width
        else scores
    )


def _exact_top_k(
    query_matrix: np.ndarray,
    item_matrix: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    item_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = np.zeros(len(rows))
    for dimension in range(query_matrix.shape[1]):
        scores += query_matrix[rows, dimension] * item_matrix[columns, dimension]
    order = np.lexsort((item_ids[columns], -scores, rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    top_idx = order[rank < k]
    return rows[top_idx], columns[top_idx], scores[top_idx]


def _iter_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + BLOCK_SIZE]
        for start in range(0, len(values), BLOCK_SIZE)
    )
