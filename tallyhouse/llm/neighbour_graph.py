"""Approximate nearest neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely a neighbour. Neighbour lists are initialised from nodes assigned to the same random
pivots. Each iteration then joins every node's *neighbourhood* (its neighbours and nearest reverse neighbours) to their
vectors, compares the members pairwise, and keeps the nearest candidates. Neighbourhood size is bounded, so the work is
linear and hubs cause no skew. Neighbourhoods are processed in blocks, and each vector a block needs is shuffled to it
once, quantized to one byte per component. Identical vectors are deduplicated into a single node.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, to_list_array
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
from tallyhouse.llm.checkpoints import (
    checkpoint_table,
    checkpointed_briefly,
    replace_checkpoint,
)
from tallyhouse.llm.graph_kernels import (
    NO_NODE,
    Pivots,
    empty_neighbour_lists,
    local_join,
    brute_force_knn,
    merge_neighbour_lists,
    run_starts,
    iter_runs,
    prune_candidates,
    deduplicate_neighbours,
)
from tallyhouse.operators.joins import join_lookup

# Upper bound on the encoded vector bytes shuffled to a block, reached when its neighbourhoods share no vectors.
BYTES_PER_BLOCK = 1 << 27
# Small graphs are split into at most this many blocks. Core count is ignored so that results do not depend on it.
SPREAD_BLOCKS = 12
WORTHWHILE_NODES = 2000
MAX_NODES = 2_000_000_000
# Nodes start in the cells of their nearest pivots. Large cells are split into buckets, which NN-descent then connects.
NODES_PER_PIVOT = 1024
MAX_PIVOTS = 1 << 14
CELLS_PER_NODE = 4
NODES_PER_PART = 8192
LONG_LINKS = 4
LONG_LINK_CANDIDATES = 128


@dataclass(frozen=True)
class NeighbourGraph:
    """A searchable index over vectors.

    Attributes:
        rows: Every indexed ``vec_id`` with its ``vector``, that vector's ``digest`` and its ``node``.
        nodes: Each ``node`` with its ``vector`` and the outgoing ``links`` that a search follows.
        size: The number of nodes.
        dimension: The length of the vectors.
        digests: Each ``node`` with the ``digest`` of its vector.
        blocks: The number of blocks that the nodes are partitioned into.
        vectors: One message per block, containing the matrix of its original vectors.
        links: One message per block, containing the matrix of its links.
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimension: int
    digests: DataFrame
    blocks: int
    vectors: DataFrame
    links: DataFrame


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``digest`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest = F.xxhash64(vector.cast("array<double>"))
    return valid_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), digest.alias("digest")
    )


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    tolerance: float = 0.1,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Build a graph of the approximate ``degree`` nearest neighbours of each vector from :func:`filter_valid_vectors`.

    The initial pivots are a sample of at most :data:`MAX_PIVOTS` vectors, those with the smallest digests. NN-descent
    stops when an iteration updates at most a ``tolerance`` fraction of all neighbours, or after ``max_iterations``.
    Only vectors of the most common dimension are indexed. Duplicate rows count once, and an empty table gives an
    empty graph. The latest iteration is checkpointed under ``spark.checkpoint.dir``.
    """
    valid_df = checkpoint_table(filter_valid_vectors(vectors))
    dimension = (
        valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    rows = valid_df.filter(F.size("vector") == dimension)
    size = rows.select("digest").distinct().count()
    if size > MAX_NODES:
        raise ValueError(
            f"A graph holds at most {MAX_NODES} distinct vectors, not {size}"
        )
    nodes_per_block = max(
        1, BYTES_PER_BLOCK // (2 * degree * max(dimension, 2 * degree))
    )
    n_blocks = max(
        1,
        math.ceil(size / nodes_per_block),
        min(SPREAD_BLOCKS, size // WORTHWHILE_NODES),
    )

    distinct_df = rows.select("digest", "vector").dropDuplicates(["digest"])
    with checkpointed_briefly(assign_blocks(distinct_df, n_blocks)) as nodes:
        digests = checkpoint_table(
            nodes.select("digest", F.col("number").alias("node"))
        )
        raw_vectors = checkpoint_table(
            rows_to_messages(
                nodes, n_blocks, lambda block: (vectors_to_matrix(block["vector"]),)
            )
        )
        pivots = _sample_pivots(nodes, size) if size else None
    stop_threshold = tolerance * size * degree
    links = (
        _run_nn_descent(
            raw_vectors, pivots, n_blocks, degree, stop_threshold, max_iterations
        )
        if size
        else raw_vectors
    )

    def to_link_lists(block: int, link_matrix: np.ndarray) -> dict:
        link_lists = to_list_array(
            link_matrix[link_matrix != NO_NODE].astype(np.int64),
            (link_matrix != NO_NODE).sum(axis=1),
        )
        return {
            "node": _block_node_ids(block, n_blocks, len(link_matrix)).astype(np.int64),
            "links": link_lists,
        }

    nodes = distinct_df.join(digests, "digest").join(
        messages_to_rows(links, to_link_lists, "node long, links array<long>"), "node"
    )
    rows = join_lookup(rows, digests, ["digest"], "inner")
    return NeighbourGraph(
        rows,
        nodes.drop("digest"),
        size,
        dimension,
        digests,
        n_blocks,
        raw_vectors,
        links,
    )


def _sample_pivots(nodes: DataFrame, size: int) -> Pivots:
    n_pivots = min(MAX_PIVOTS, max(math.isqrt(size), size // NODES_PER_PIVOT))
    max_digest = (
        nodes.select("digest")
        .orderBy("digest")
        .limit(n_pivots)
        .agg(F.max("digest"))
        .first()[0]
    )
    return Pivots.of(
        vectors_to_matrix(
            nodes.filter(F.col("digest") <= max_digest)
            .toArrow()
            .sort_by("digest")["vector"]
        )
    )


def _run_nn_descent(
    raw_vectors: DataFrame,
    pivots: Pivots,
    n_blocks: int,
    degree: int,
    stop_threshold: float,
    max_iterations: int,
) -> DataFrame:
    """Return each block's links, stopping early once an iteration updates at most ``stop_threshold`` neighbours."""

    def encode(block: int, vectors: np.ndarray) -> BlockMessages:
        yield block, pivots.encode(vectors, CELLS_PER_NODE)

    with checkpointed_briefly(
        map_messages(encode, raw_vectors)
    ) as codes, ExitStack() as checkpoints:
        knn_lists = replace_checkpoint(
            checkpoints, _init_neighbour_lists(codes, pivots, n_blocks, degree)
        )
        for _ in range(max_iterations):
            with checkpointed_briefly(
                _build_neighbourhoods(knn_lists, n_blocks)
            ) as neighbourhoods:
                knn_lists = replace_checkpoint(
                    checkpoints,
                    _refine_neighbour_lists(
                        knn_lists, neighbourhoods, codes, pivots, n_blocks, degree
                    ),
                )
            update_counts = messages_to_rows(
                knn_lists,
                lambda _, *columns: {"fresh": [int(columns[2].sum())]},
                "fresh long",
            )
            if update_counts.agg(F.sum("fresh")).first()[0] <= stop_threshold:
                break
        return checkpoint_table(
            _build_links(
                _build_neighbourhoods(knn_lists, n_blocks), codes, pivots, n_blocks
            )
        )


def _init_neighbour_lists(
    codes: DataFrame, pivots: Pivots, n_blocks: int, degree: int
) -> DataFrame:
    """Assign each node to the cells of its nearest pivots and find its initial neighbours within those cells."""

    def count_cell_nodes(_: int, cells: np.ndarray, *__: np.ndarray) -> dict:
        return dict(
            zip(
                ("cell", "seats"),
                np.unique(cells.astype(np.int64), return_counts=True),
                strict=True,
            )
        )

    bucket_counts = np.zeros(len(pivots.points), np.int64)
    for cell, n_nodes in (
        messages_to_rows(codes, count_cell_nodes, "cell long, seats long")
        .groupBy("cell")
        .sum("seats")
        .collect()
    ):
        bucket_counts[cell] = math.ceil(n_nodes / NODES_PER_PART)

    def assign_buckets(
        block: int, cells: np.ndarray, *encoded: np.ndarray
    ) -> BlockMessages:
        row_idx = np.repeat(np.arange(len(cells)), cells.shape[1])
        cell = cells.ravel()
        nodes = _block_node_ids(block, n_blocks, len(cells))[row_idx]
        salt = (mix64(nodes.astype(np.int64) << 16 | cell) >> np.uint64(1)).astype(
            np.int64
        )
        bucket = (np.cumsum(bucket_counts) - bucket_counts)[
            cell
        ] + salt % bucket_counts[cell]
        return partition_by_block(
            n_blocks,
            bucket,
            nodes,
            cells[row_idx, :1],
            *(column[row_idx] for column in encoded),
        )

    def find_bucket_neighbours(_: int, assignments: Iterator[Arrays]) -> BlockMessages:
        bucket, nodes, *encoded = concat_messages(assignments)
        order = np.argsort(bucket, kind="stable")
        groups = (order[members] for _, members in iter_runs(bucket[order]))
        bucket_edges = (
            brute_force_knn(
                nodes[idx], pivots.decode(*(column[idx] for column in encoded)), degree
            )
            for idx in groups
        )
        for candidates in prune_candidates(bucket_edges, degree):
            yield from partition_by_block(n_blocks, *candidates)

    empty_lists = map_messages(
        lambda block, cells, *_: iter(
            [(block, empty_neighbour_lists(len(cells), degree))]
        ),
        codes,
    )
    return _merge_candidates(
        empty_lists,
        cogroup_by_block(
            find_bucket_neighbours, n_blocks, map_messages(assign_buckets, codes)
        ),
        n_blocks,
    )


def _build_neighbourhoods(knn_lists: DataFrame, n_blocks: int) -> DataFrame:
    """Combine each node's k neighbours with up to k nearest reverse neighbours, flagging the new entries."""

    def reverse_edges(
        block: int, neighbours: np.ndarray, distances: np.ndarray, is_new: np.ndarray
    ) -> BlockMessages:
        edge_idx = np.nonzero(neighbours != NO_NODE)
        nodes = _block_node_ids(block, n_blocks, len(neighbours))[edge_idx[0]]
        for edges in prune_candidates(
            [(neighbours[edge_idx], nodes, distances[edge_idx], is_new[edge_idx])],
            neighbours.shape[1],
        ):
            yield from partition_by_block(n_blocks, *edges)

    def add_reverse_neighbours(
        block: int, local_lists: Iterator[Arrays], reversed_edges: Iterator[Arrays]
    ) -> BlockMessages:
        neighbours, _, is_new = next(local_lists)
        reverse_lists = empty_neighbour_lists(*neighbours.shape)
        if edges := concat_messages(reversed_edges):
            reverse_lists = merge_neighbour_lists(
                reverse_lists, edges[0] // n_blocks, *edges[1:]
            )
        yield block, deduplicate_neighbours(
            np.hstack([neighbours, reverse_lists[0]]),
            np.hstack([is_new, reverse_lists[2]]),
        )

    return cogroup_by_block(
        add_reverse_neighbours,
        n_blocks,
        knn_lists,
        map_messages(reverse_edges, knn_lists),
    )


def _refine_neighbour_lists(
    knn_lists: DataFrame,
    neighbourhoods: DataFrame,
    codes: DataFrame,
    pivots: Pivots,
    n_blocks: int,
    degree: int,
) -> DataFrame:
    """Fetch each neighbourhood's vectors, run the local join and merge the candidates into the neighbour lists."""

    def request_vectors(
        block: int, member_ids: np.ndarray, _: np.ndarray
    ) -> BlockMessages:
        sorted_ids = np.sort(member_ids[member_ids != NO_NODE])
        for owner, (nodes,) in partition_by_block(
            n_blocks, sorted_ids[run_starts(sorted_ids)]
        ):
            yield owner, (nodes, np.array(block))

    def get_max_distances(
        block: int, _: np.ndarray, distances: np.ndarray, __: np.ndarray
    ) -> BlockMessages:
        yield block, (distances[:, -1],)

    def send_vectors(
        _: int,
        local_codes: Iterator[Arrays],
        max_distances: Iterator[Arrays],
        requests: Iterator[Arrays],
    ) -> BlockMessages:
        cells, *encoded = next(local_codes)
        columns = *next(max_distances), cells[:, :1], *encoded
        for nodes, requester in requests:
            yield int(requester), (
                nodes,
                *(column.take(nodes // n_blocks, axis=0) for column in columns),
            )

    def generate_candidates(
        _: int, local_neighbourhoods: Iterator[Arrays], responses: Iterator[Arrays]
    ) -> BlockMessages:
        members, is_new = next(local_neighbourhoods)
        if member_data := concat_messages(responses):
            is_valid = members != NO_NODE
            members[is_valid] = np.argsort(member_data[0])[
                np.unique(members[is_valid], return_inverse=True)[1]
            ]
            for candidates in prune_candidates(
                local_join(members, is_new, member_data, pivots), degree
            ):
                yield from partition_by_block(n_blocks, *candidates)

    responses_df = cogroup_by_block(
        send_vectors,
        n_blocks,
        codes,
        map_messages(get_max_distances, knn_lists),
        map_messages(request_vectors, neighbourhoods),
    )
    return _merge_candidates(
        knn_lists,
        cogroup_by_block(generate_candidates, n_blocks, neighbourhoods, responses_df),
        n_blocks,
    )


def _merge_candidates(
    knn_lists: DataFrame, candidates: DataFrame, n_blocks: int
) -> DataFrame:
    """Keep the nearest of each node's current neighbours and candidates. Only added neighbours are flagged as new."""

    def merge(
        block: int, local_lists: Iterator[Arrays], local_candidates: Iterator[Arrays]
    ) -> BlockMessages:
        neighbours, distances, is_new = next(local_lists)
        merged = neighbours, distances, np.zeros_like(is_new)
        for nodes, candidate_ids, candidate_distances in prune_candidates(
            local_candidates, neighbours.shape[1]
        ):
            merged = merge_neighbour_lists(
                merged,
                nodes // n_blocks,
                candidate_ids,
                candidate_distances,
                np.ones(len(nodes), bool),
            )
        yield block, merged

    return cogroup_by_block(merge, n_blocks, knn_lists, candidates)


def _build_links(
    neighbourhoods: DataFrame, codes: DataFrame, pivots: Pivots, n_blocks: int
) -> DataFrame:
    """Link each node to its neighbourhood and to the nearest of a random sample, so searches can cross clusters."""

    def build_block_links(
        block: int,
        local_neighbourhoods: Iterator[Arrays],
        local_codes: Iterator[Arrays],
    ) -> BlockMessages:
        points = pivots.decode(*next(local_codes))
        nodes = _block_node_ids(block, n_blocks, len(points))
        groups = np.array_split(
            np.arange(len(nodes)), math.ceil(len(nodes) / LONG_LINK_CANDIDATES)
        )
        sources, *candidates = concat_messages(
            brute_force_knn(nodes[group], points[group], LONG_LINKS) for group in groups
        )
        long_links = merge_neighbour_lists(
            empty_neighbour_lists(len(nodes), LONG_LINKS),
            sources // n_blocks,
            *candidates,
            np.ones(len(sources), bool),
        )[0]
        links = np.hstack([next(local_neighbourhoods)[0], long_links])
        yield block, deduplicate_neighbours(links, np.zeros(links.shape, bool))[:1]

    return cogroup_by_block(build_block_links, n_blocks, neighbourhoods, codes)


def _block_node_ids(block: int, n_blocks: int, n_nodes: int) -> np.ndarray:
    return np.arange(n_nodes, dtype=np.int32) * n_blocks + block
