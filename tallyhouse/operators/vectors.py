"""Exact top-k search by dot product between two tables of (``id``, ``vector``).

Neither side is broadcast or collected. Both are partitioned into tiles of bounded size. Each task scores a
query tile against an item tile with a matrix product and emits only the top k matches per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import holds
from tallyhouse.operators import vector_kernels
from tallyhouse.operators.ranking import top_k_per_query
from tallyhouse.operators.vector_kernels import ROUNDING_TOLERANCE, top_k_pairs
from tallyhouse.session import run_concurrently, compute_task_count
from tallyhouse.sinks.folders import materialize

# Serialize the kernels with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(vector_kernels)

MATCH_SCHEMA = "query_id long, item_id long, score double"

TILE_ROWS = 50_000
MIN_TASK_QUERIES = 500
NORM_BUCKETS_PER_DOUBLING = 16


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``vector`` has the expected length and only finite values. Spark sorts NaN above infinity."""
    vector = F.col("vector")
    is_complete = (F.size(vector) == dimensions) & (
        F.size(F.array_compact(vector)) == dimensions
    )
    return df.filter(
        is_complete
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def top_matches(
    queries: DataFrame, items: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each query's top ``k`` items as ``query_id``, ``item_id``, ``score`` and ``match_rank``.

    Items are tiled by descending norm, and every query is scored against the first tile. A dot product is at
    most the product of the two norms, so tiles that cannot reach a query's k-th best score are then pruned.
    """
    query_count, item_count = run_concurrently(
        queries.sparkSession, [queries.count, items.count]
    )
    queries, items = queries.select("id", "vector"), limit_duplicate_vectors(items, k)

    def search_first_tile(tile_items: DataFrame) -> DataFrame:
        return search_tiles(
            queries.withColumn("tile", F.lit(0)), tile_items, k, query_count, tile_rows
        )

    if item_count <= tile_rows:
        return search_first_tile(items.withColumn("tile", F.lit(0)))
    norm_bucket = F.floor(
        -NORM_BUCKETS_PER_DOUBLING * F.log2(F.least(_norm() + 1e-300, F.lit(1e300)))
    )
    bucketed = materialize(items.withColumn("cell", norm_bucket))
    tiled = assign_tiles(bucketed, cell_layout(bucketed), tile_rows)
    initial_matches = materialize(search_first_tile(tiled.filter(F.col("tile") == 0)))
    remaining_items = tiled.filter(F.col("tile") > 0)
    max_norms = remaining_items.groupBy("tile").agg(F.max(_norm()).alias("longest"))
    kth_scores = initial_matches.filter(F.col("match_rank") == k).select(
        F.col("query_id").alias("id"), "score"
    )
    query_bounds = queries.join(kth_scores, "id", "left").withColumn(
        "norm", _norm() * (1 + ROUNDING_TOLERANCE)
    )
    query_bounds = query_bounds.withColumn(
        "tiles", max_norms.agg(F.collect_list(F.struct("tile", "longest"))).scalar()
    )
    routed = query_bounds.select("*", F.inline("tiles")).filter(
        ~holds(F.col("norm") * F.col("longest") < F.col("score"))
    )
    remaining_matches = search_tiles(
        routed.select("id", "vector", "tile"),
        remaining_items,
        k,
        query_count,
        tile_rows,
    )
    return top_k_per_query(
        initial_matches.unionByName(remaining_matches).drop("match_rank"),
        ["query_id"],
        "item_id",
        k,
    )


def cell_layout(items: DataFrame) -> pa.Table:
    """Return each non-empty ``cell`` with its ``size`` and cumulative ``start`` offset, in cell order."""
    cells = (
        items.groupBy("cell").agg(F.count("*").alias("size")).toArrow().sort_by("cell")
    )
    sizes = cells["size"].to_numpy()
    return cells.append_column("start", pa.array(np.cumsum(sizes) - sizes))


def assign_tiles(items: DataFrame, cells: pa.Table, tile_rows: int) -> DataFrame:
    """Assign each item a ``tile`` from the :func:`cell_layout`. Small cells share a tile; large ones span several."""
    position = F.col("start") + F.pmod(F.xxhash64("id"), "size")
    with_offsets = items.join(items.sparkSession.createDataFrame(cells), "cell")
    return with_offsets.withColumn("tile", F.floor(position / tile_rows))


def limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest IDs per distinct vector, since further duplicates can never rank in the top ``k``."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        items.withColumn("_copy", duplicate_rank)
        .filter(F.col("_copy") <= k)
        .select("id", "vector")
    )


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    query_count: int,
    tile_rows: int,
    centroids: np.ndarray | None = None,
) -> DataFrame:
    """Score each item ``tile`` against the queries routed to it, in groups of at most ``tile_rows`` queries."""
    num_groups = compute_task_count(
        queries.sparkSession, query_count, MIN_TASK_QUERIES, tile_rows
    )
    tile = F.col("tile").cast("long")
    group = F.pmod(F.xxhash64("id"), F.lit(num_groups)).cast("int")
    queries = queries.withColumns({"tile": tile, "group": group})
    # toDF assigns new expression IDs, avoiding ambiguous columns when both sides derive from the same DataFrame.
    items = (
        items.toDF(*items.columns)
        .withColumn("tile", tile)
        .withColumn("group", _explode_range(num_groups))
    )
    cogrouped = queries.groupBy("tile", "group").cogroup(items.groupBy("tile", "group"))
    scored = cogrouped.applyInArrow(
        lambda left, right: top_k_pairs(left, right, k, centroids), MATCH_SCHEMA
    )
    return top_k_per_query(scored, ["query_id"], "item_id", k)


def _norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
