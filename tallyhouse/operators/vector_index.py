"""Approximate top-k search using an inverted file (IVF) index.

Items are grouped into cells around k-means centroids, and a query probes only its highest-scoring cells.
MLlib fits the centroids on all items, and their number grows with the square root of the item count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.vector_kernels import (
    ROUNDING_TOLERANCE,
    split_batches,
    to_matrix,
    nearest_centroid,
)
from tallyhouse.operators.vectors import (
    MATCH_SCHEMA,
    TILE_ROWS,
    cell_layout,
    search_tiles,
    assign_tiles,
    limit_duplicate_vectors,
)
from tallyhouse.session import run_concurrently, compute_task_count
from tallyhouse.sinks.dataset import create_empty_df
from tallyhouse.sinks.folders import materialize

# High enough for unclustered vectors; well-clustered data needs a much smaller fraction.
DEFAULT_PROBE_FRACTION = 0.65
CANDIDATES_PER_MATCH = 4
KMEANS_ITERATIONS = 8
MIN_TASK_ITEMS = 5000


def approximate_top_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    probed_share: float = DEFAULT_PROBE_FRACTION,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Approximate :func:`top_matches` by probing only each query's best ``probed_share`` of cells. Scores are exact."""
    if not 0 < probed_share <= 1:
        raise ValueError(
            f"probed_share must lie above 0 and up to 1, not {probed_share}"
        )
    spark = queries.sparkSession
    items = materialize(limit_duplicate_vectors(items, k))
    query_count, item_count = run_concurrently(spark, [queries.count, items.count])
    if not item_count:
        return create_empty_df(
            spark, StructType.fromDDL(f"{MATCH_SCHEMA}, match_rank int")
        )
    centroids = _fit_centroids(items, item_count, tile_rows)
    indexed = materialize(_assign_cells(items, centroids))
    cells = cell_layout(indexed)
    # A small catalogue has few items per cell, so probed_share alone might yield too few candidates.
    num_probes = math.ceil(
        min(max(probed_share, CANDIDATES_PER_MATCH * k / item_count), 1) * len(cells)
    )
    routed = _route_queries(queries, centroids, cells, num_probes, tile_rows)
    return search_tiles(
        routed,
        assign_tiles(indexed, cells, tile_rows),
        k,
        query_count,
        tile_rows,
        centroids,
    )


def _fit_centroids(items: DataFrame, item_count: int, tile_rows: int) -> np.ndarray:
    """Fit k-means centroids. Items are partitioned and sorted by ID so that initialization is deterministic."""
    num_partitions = compute_task_count(
        items.sparkSession, item_count, MIN_TASK_ITEMS, tile_rows
    )
    features = array_to_vector(F.col("vector")).alias("features")
    training_df = (
        items.repartition(num_partitions, "id")
        .sortWithinPartitions("id")
        .select(features)
    )
    cell_count = math.ceil(2 * math.sqrt(item_count))
    kmeans = KMeans(k=cell_count, initMode="random", maxIter=KMEANS_ITERATIONS, seed=0)
    return np.array(kmeans.fit(training_df).clusterCenters())


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, len(centroids)):
            yield batch.append_column(
                "cell",
                pa.array(nearest_centroid(to_matrix(batch), centroids), pa.int32()),
            )

    return items.mapInArrow(assign, f"{items.schema.toDDL()}, cell int")


def _route_queries(
    queries: DataFrame,
    centroids: np.ndarray,
    cells: pa.Table,
    num_probes: int,
    tile_rows: int,
) -> DataFrame:
    """Return one row per query and tile containing any of its probed cells. ``reach`` is the centroid score cutoff."""
    queries = queries.select("id", "vector")
    cell_ids, sizes, starts = (
        cells[name].to_numpy() for name in ("cell", "size", "start")
    )
    first_tile = starts // tile_rows
    last_tile = (starts + sizes - 1) // tile_rows

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, len(centroids)):
            scores = to_matrix(batch) @ centroids[cell_ids].T
            cutoffs = np.partition(scores, -num_probes, axis=1)[
                :, -num_probes
            ] - ROUNDING_TOLERANCE * np.abs(scores).max(axis=1)
            is_probed = scores >= cutoffs[:, None]
            with_cutoffs = batch.append_column("reach", pa.array(cutoffs))
            for tile in range(last_tile.max() + 1):
                tile_queries = with_cutoffs.filter(
                    is_probed[:, (first_tile <= tile) & (tile <= last_tile)].any(axis=1)
                )
                yield tile_queries.append_column(
                    "tile", pa.array(np.full(len(tile_queries), tile, np.int64))
                )

    return queries.mapInArrow(
        route, f"{queries.schema.toDDL()}, reach double, tile long"
    )
