"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the nearest nodes visited so far. Each step joins the best unexpanded nodes to their
neighbours, computes the distances to those and keeps the nearest, until every node in every beam has been expanded.
Distances are computed in the block that stores the node, so node ids are shuffled instead of node vectors. Each query
also buffers the next-nearest nodes beyond its beam, so the search can resume from them if the beam is widened.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.blocks import (
    Arrays,
    BlockMessages,
    partition_by_block,
    concat_messages,
    vectors_to_matrix,
    assign_blocks,
    cogroup_by_block,
    map_messages,
    rows_to_messages,
    messages_to_rows,
)
from tallyhouse.llm.checkpoints import checkpoint_table, replace_checkpoint
from tallyhouse.llm.graph_kernels import NO_NODE, run_starts, iter_runs
from tallyhouse.llm.neighbour_graph import NeighbourGraph, filter_valid_vectors
from tallyhouse.operators.joins import join_lookup

ENTRY_NODES = 32
TYPICAL_LINKS = 50
# Capacity of a beam, including buffered candidates, as a multiple of the beam width.
BEAM_CAPACITY_FACTOR = 4
# If recall is below target with at most this fraction unexpanded, widen the beams without waiting for stragglers.
NEAR_CONVERGENCE_FRACTION = 1 / 8
# These limits bound task memory. Excess queries run in further batches, and excess visits in further steps.
QUERIES_PER_BLOCK = 1024
QUERY_COMPONENTS_PER_BATCH = 1 << 23
VISITS_PER_BLOCK = 1 << 23
EXPANSIONS_PER_BATCH = 1 << 15


class Beams(NamedTuple):
    """Search state for a block of queries, one array row per query. ``own`` is the node with the query's vector."""

    queries: np.ndarray
    digests: np.ndarray
    targets: np.ndarray
    own: np.ndarray
    nodes: np.ndarray
    distances: np.ndarray
    fresh: np.ndarray

    def upcoming(self, beam_width: int, nodes_per_step: int) -> Arrays:
        """Return the row and column indices of each beam's first ``nodes_per_step`` unexpanded nodes."""
        unexpanded = self.fresh[:, :beam_width]
        return np.nonzero(unexpanded & (unexpanded.cumsum(axis=1) <= nodes_per_step))


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 256,
    min_recall: float = 0.95,
    num_probes: int = 100,
    skip_own_id: bool = True,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. ``score`` is the Euclidean distance, computed in double
    precision from the original vectors, with ties broken by the smaller id. ``skip_own_id`` excludes the row with the
    query's own id.

    Recall is measured against brute force on a sample of ``num_probes`` queries. The search continues, doubling the
    beam width, until recall reaches ``min_recall`` or a beam could hold the whole graph. Queries whose vectors are not
    valid for the index return no rows, and neither does any query against an empty graph. If a query id has several
    vectors, the first in sort order is used.
    """
    valid_df = filter_valid_vectors(queries).filter(F.size("vector") == graph.dimension)
    deduplicated_df = valid_df.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min(F.struct("vector", "digest")).alias("query")
    )
    query_df = checkpoint_table(
        deduplicated_df.select("query_id", "query.*").filter(F.lit(graph.size > 0))
    )
    distinct_vectors = query_df.select("digest", "vector").dropDuplicates(["digest"])
    targets = checkpoint_table(
        distinct_vectors.join(graph.digests, "digest", "left").fillna({"node": NO_NODE})
    )
    num_neighbours = min(k + skip_own_id, graph.size)

    batch_size = max(
        1,
        min(
            QUERIES_PER_BLOCK * graph.blocks,
            QUERY_COMPONENTS_PER_BATCH // graph.dimension,
        ),
    )
    num_batches = max(1, math.ceil(targets.count() / batch_size))
    batches = (
        targets.filter(F.pmod(F.xxhash64("digest"), F.lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
    results = [
        _find_nearest_nodes(
            graph,
            batch,
            num_neighbours,
            max(beam_width, 2 * num_neighbours),
            min_recall,
            num_probes,
        )
        for batch in batches
    ]
    return _rank_result_rows(
        graph, query_df, reduce(DataFrame.union, results), k, skip_own_id
    )


def _find_nearest_nodes(
    graph: NeighbourGraph,
    targets: DataFrame,
    k: int,
    beam_width: int,
    min_recall: float,
    num_probes: int,
) -> DataFrame:
    """Return each target's ``digest`` and the ``k`` ``nearest`` nodes found, including ties with the k-th."""
    schema = "digest long, nearest array<long>"
    num_queries = targets.count()
    if not num_queries:
        return targets.sparkSession.createDataFrame([], schema)
    kth_distances = _exact_kth_distances(
        graph, targets.orderBy("digest").limit(num_probes).toArrow(), k
    )
    max_nodes_per_step = max(
        1, VISITS_PER_BLOCK * graph.blocks // (num_queries * TYPICAL_LINKS)
    )

    def init_beams(block: pa.Table) -> Arrays:
        queries, own_nodes = (
            block[name].to_numpy().astype(np.int32) for name in ("number", "node")
        )
        beam_arrays = (
            np.empty((len(block), 0), dtype) for dtype in (np.int32, np.float64, bool)
        )
        return Beams(
            queries,
            block["digest"].to_numpy(),
            vectors_to_matrix(block["vector"]),
            own_nodes,
            *beam_arrays,
        )

    def select_nearest(_: int, *arrays: np.ndarray) -> dict:
        state = Beams(*arrays)
        in_top_k = (state.distances <= state.distances[:, k - 1, None] * (1 + 1e-9)) & (
            state.nodes != NO_NODE
        )
        return {
            "digest": state.digests,
            "nearest": to_list_array(
                state.nodes[in_top_k].astype(np.int64), in_top_k.sum(axis=1)
            ),
        }

    with ExitStack() as checkpoints:
        beams, capacity = (
            rows_to_messages(
                assign_blocks(targets, graph.blocks), graph.blocks, init_beams
            ),
            0,
        )
        while True:
            if capacity < min(beam_width, graph.size):
                capacity = min(BEAM_CAPACITY_FACTOR * beam_width, graph.size)
                beams = replace_checkpoint(checkpoints, _grow_beams(beams, capacity))
                beams = replace_checkpoint(
                    checkpoints, _seed_beams(graph, beams, max(ENTRY_NODES, beam_width))
                )
            num_unexpanded, recall = _measure_progress(
                beams, beam_width, kth_distances, k
            )
            if (
                recall < min_recall
                and beam_width < graph.size
                and num_unexpanded
                <= NEAR_CONVERGENCE_FRACTION * num_queries * beam_width
            ):
                beam_width *= 2
            elif num_unexpanded:
                beams = replace_checkpoint(
                    checkpoints,
                    _expand_frontier(
                        graph,
                        beams,
                        beam_width,
                        min(max(1, beam_width // 2), max_nodes_per_step),
                    ),
                )
            else:
                return checkpoint_table(messages_to_rows(beams, select_nearest, schema))


def _grow_beams(beams: DataFrame, capacity: int) -> DataFrame:
    """Grow the beams to ``capacity`` and mark all nodes unexpanded, to revisit neighbours that did not fit before."""

    def pad_beams(block: int, *arrays: np.ndarray) -> BlockMessages:
        state = Beams(*arrays)
        pad_width = (0, 0), (0, capacity - state.nodes.shape[1])
        nodes = np.pad(state.nodes, pad_width, constant_values=NO_NODE)
        distances = np.pad(state.distances, pad_width, constant_values=np.inf)
        yield block, state._replace(
            nodes=nodes, distances=distances, fresh=nodes != NO_NODE
        )

    return map_messages(pad_beams, beams)


def _seed_beams(
    graph: NeighbourGraph, beams: DataFrame, num_entry_nodes: int
) -> DataFrame:
    """Seed each beam with ``num_entry_nodes`` entry nodes and the query's own node, if it has one."""
    num_blocks = graph.blocks
    entry_nodes = np.int32(
        [
            row.node
            for row in graph.digests.orderBy("digest").limit(num_entry_nodes).collect()
        ]
    )

    def route_to_seeds(_: int, *arrays: np.ndarray) -> BlockMessages:
        state = Beams(*arrays)
        seed_nodes = np.column_stack(
            [np.tile(entry_nodes, (len(state.own), 1)), state.own]
        )
        return _route_queries(num_blocks, seed_nodes, state.queries)

    return _update_beams(graph, beams, map_messages(route_to_seeds, beams), 0, 0)


def _expand_frontier(
    graph: NeighbourGraph, beams: DataFrame, beam_width: int, nodes_per_step: int
) -> DataFrame:
    """Visit the neighbours of each beam's next ``nodes_per_step`` unexpanded nodes."""
    num_blocks = graph.blocks

    def emit_frontier(_: int, *arrays: np.ndarray) -> BlockMessages:
        state = Beams(*arrays)
        frontier_indices = state.upcoming(beam_width, nodes_per_step)
        return partition_by_block(
            num_blocks,
            state.nodes[frontier_indices],
            state.queries[frontier_indices[0]],
        )

    def expand_nodes(
        _: int, link_messages: Iterator[Arrays], frontier_messages: Iterator[Arrays]
    ) -> BlockMessages:
        if frontier := concat_messages(frontier_messages):
            (links,), (nodes, queries) = next(link_messages), frontier
            for start in range(0, len(nodes), EXPANSIONS_PER_BATCH):
                batch = slice(start, start + EXPANSIONS_PER_BATCH)
                yield from _route_queries(
                    num_blocks, links[nodes[batch] // num_blocks], queries[batch]
                )

    return _update_beams(
        graph,
        beams,
        cogroup_by_block(
            expand_nodes, num_blocks, graph.links, map_messages(emit_frontier, beams)
        ),
        beam_width,
        nodes_per_step,
    )


def _route_queries(
    num_blocks: int, nodes: np.ndarray, queries: np.ndarray
) -> BlockMessages:
    """Route each query to the blocks that store the nodes in its row of ``nodes``."""
    return partition_by_block(
        num_blocks,
        nodes[nodes != NO_NODE],
        np.repeat(queries, (nodes != NO_NODE).sum(axis=1)),
    )


def _update_beams(
    graph: NeighbourGraph,
    beams: DataFrame,
    visits: DataFrame,
    beam_width: int,
    nodes_per_step: int,
) -> DataFrame:
    """Compute distances to the visited nodes, mark the frontier as expanded and keep each query's nearest nodes."""
    num_blocks = graph.blocks

    def broadcast_queries(_: int, *arrays: np.ndarray) -> BlockMessages:
        state = Beams(*arrays)
        return (
            (block, (state.queries, state.targets, state.distances[:, -1]))
            for block in range(num_blocks)
        )

    def compute_distances(
        block: int,
        vector_messages: Iterator[Arrays],
        query_messages: Iterator[Arrays],
        visit_messages: Iterator[Arrays],
    ) -> BlockMessages:
        (vectors,), (queries, targets, radii) = next(vector_messages), concat_messages(
            query_messages
        )
        block_size = len(vectors)
        dtype = np.min_scalar_type((int(queries.max()) + 1) * len(vectors))
        for pair_keys in concat_messages(
            (query.astype(dtype) * block_size + (node // num_blocks).astype(dtype),)
            for node, query in visit_messages
        ):
            pair_keys.sort()
            starts, ends = (
                np.searchsorted(
                    pair_keys, (queries.astype(dtype) + offset) * block_size
                )
                for offset in (0, 1)
            )
            for query_block, query_batch in partition_by_block(
                num_blocks, queries, targets.astype(np.float64), radii, starts, ends
            ):
                candidates = []
                for query, target, radius, start, end in zip(*query_batch, strict=True):
                    if start < end:
                        local_indices = (
                            pair_keys[start:end].astype(np.int64)
                            - int(query) * block_size
                        )
                        local_indices = local_indices[run_starts(local_indices)]
                        differences = vectors.take(local_indices, axis=0).astype(
                            np.float64, copy=False
                        )
                        differences -= target
                        distances = np.einsum("nd,nd->n", differences, differences)
                        within_radius = np.flatnonzero(distances <= radius)
                        nodes = (
                            local_indices[within_radius] * num_blocks + block
                        ).astype(np.int32)
                        candidates.append(
                            (
                                np.full(len(within_radius), query),
                                nodes,
                                distances[within_radius],
                            )
                        )
                if candidates:
                    yield query_block, concat_messages(candidates)

    def merge_candidates(
        block: int,
        beam_messages: Iterator[Arrays],
        candidate_messages: Iterator[Arrays],
    ) -> BlockMessages:
        state = Beams(*next(beam_messages))
        state.fresh[state.upcoming(beam_width, nodes_per_step)] = False
        if candidates := concat_messages(candidate_messages):
            queries, nodes, distances = candidates
            order = np.argsort(queries, kind="stable")
            beam_arrays = (state.nodes, state.distances, state.fresh)
            for row, span in iter_runs(queries[order] // num_blocks):
                existing_nodes = np.sort(state.nodes[row])
                new_indices = order[span]
                new_indices = new_indices[
                    existing_nodes.take(
                        np.searchsorted(existing_nodes, nodes[new_indices]), mode="clip"
                    )
                    != nodes[new_indices]
                ]
                new_entries = (
                    nodes[new_indices],
                    distances[new_indices],
                    np.ones(len(new_indices), bool),
                )
                combined = concat_messages(
                    [tuple(column[row] for column in beam_arrays), new_entries]
                )
                top_indices = np.argsort(
                    np.where(combined[0] == NO_NODE, np.inf, np.nan_to_num(combined[1]))
                )[: len(existing_nodes)]
                for column, values in zip(beam_arrays, combined, strict=True):
                    column[row] = values[top_indices]
        yield block, state

    distances = cogroup_by_block(
        compute_distances,
        num_blocks,
        graph.vectors,
        map_messages(broadcast_queries, beams),
        visits,
    )
    return cogroup_by_block(merge_candidates, num_blocks, beams, distances)


def _exact_kth_distances(
    graph: NeighbourGraph, probes: pa.Table, k: int
) -> dict[int, float]:
    """Compute the squared distance from each probe query to its k-th nearest node by brute force."""
    if not len(probes):
        return {}
    digests = probes["digest"].to_numpy()
    targets = vectors_to_matrix(probes["vector"]).astype(np.float64)

    def compute_block_top_k(_: int, vectors: np.ndarray) -> dict:
        differences = (vectors - target for target in targets)
        top_k_distances = np.stack(
            [np.sort(np.einsum("nd,nd->n", diff, diff))[:k] for diff in differences]
        )
        return {
            "probe": np.repeat(digests, top_k_distances.shape[1]),
            "distance": top_k_distances.ravel(),
        }

    distances_df = messages_to_rows(
        graph.vectors, compute_block_top_k, "probe long, distance double"
    )
    return dict(
        _top_n_per_group(distances_df, "probe", ["distance"], k)
        .groupBy("probe")
        .max("distance")
        .collect()
    )


def _measure_progress(
    beams: DataFrame, beam_width: int, kth_distances: dict[int, float], k: int
) -> tuple[int, float]:
    """Return the number of unexpanded nodes across all beams and the current recall of the probe queries."""

    def compute_block_stats(_: int, *arrays: np.ndarray) -> dict:
        state = Beams(*arrays)
        thresholds = np.array(
            [kth_distances.get(digest, -1.0) for digest in state.digests.tolist()]
        ) * (1 + 1e-9)
        hits = state.distances[:, :k] <= thresholds[:, None]
        return {
            "fresh": [int(state.fresh[:, :beam_width].sum())],
            "hits": [int(hits.sum())],
        }

    num_unexpanded, hits = map(
        sum,
        zip(
            *messages_to_rows(
                beams, compute_block_stats, "fresh long, hits long"
            ).collect(),
            strict=True,
        ),
    )
    return num_unexpanded, hits / (k * len(kth_distances)) if kth_distances else 1.0


def _rank_result_rows(
    graph: NeighbourGraph,
    query_df: DataFrame,
    nearest: DataFrame,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Map the nearest nodes to ranked rows. Among rows sharing a vector, only the ``k + 1`` smallest ids can qualify."""
    matches_df = join_lookup(
        query_df.withColumnRenamed("vector", "target"), nearest, ["digest"]
    )
    node_rows_df = _top_n_per_group(
        graph.rows.dropDuplicates(["node", "vec_id"]), "node", ["vec_id"], k + 1
    ).drop("rank")
    pairs_df = join_lookup(
        matches_df.select("query_id", "target", F.explode("nearest").alias("node")),
        node_rows_df,
        ["node"],
        "inner",
    )
    if skip_own_id:
        pairs_df = pairs_df.filter(F.col("vec_id") != F.col("query_id"))
    scored_df = pairs_df.select(
        "query_id",
        "vec_id",
        _euclidean_distance(F.col("target"), F.col("vector")).alias("score"),
    )
    return _top_n_per_group(scored_df, "query_id", ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    differences = F.zip_with(
        left, right, lambda a, b: a.cast("double") - b.cast("double")
    )
    return F.sqrt(
        F.aggregate(differences, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )


def _top_n_per_group(df: DataFrame, group: str, order: list[str], n: int) -> DataFrame:
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))
    )
    return ranked_df.filter(F.col("rank") <= n)
