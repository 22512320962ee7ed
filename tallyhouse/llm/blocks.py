"""Block-partitioned message passing. Each DataFrame row is a *message* of numpy arrays sent to a block of items.

Item ``n`` belongs to block ``n % num_blocks``, at local index ``n // num_blocks``. Shuffling one row per pair of blocks
is much cheaper than shuffling one row per pair of items.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import sizes_to_offsets, flatten_lists

BLOCK_MESSAGE_SCHEMA = "block int, sender int, arrays binary"

Arrays = tuple[np.ndarray, ...]
BlockMessages = Iterator[tuple[int, Arrays]]


def assign_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition rows into balanced blocks, adding ``block`` and ``number``. ``digest`` hashes must be unique."""
    partitioned_df = df.withColumn(
        "block", F.pmod("digest", F.lit(num_blocks)).cast("int")
    ).repartitionById(num_blocks, "block")
    local_index = F.row_number().over(Window.partitionBy("block").orderBy("digest")) - 1
    return partitioned_df.withColumn(
        "number", local_index.cast("long") * num_blocks + F.col("block")
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of vectors to a matrix with one row per vector, preserving the dtype."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def rows_to_messages(
    df: DataFrame, num_blocks: int, to_arrays: Callable[[pa.Table], Arrays]
) -> DataFrame:
    """Pack the output of :func:`assign_blocks` into one message per block, with rows ordered by local index."""

    def pack(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return pa.Table.from_batches(
            [_serialize_message(block, block, to_arrays(table.sort_by("number")))]
        )

    return (
        df.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack, BLOCK_MESSAGE_SCHEMA)
    )


def messages_to_rows(
    messages_df: DataFrame, to_columns: Callable[..., dict], schema: str
) -> DataFrame:
    """Unpack each message into rows using ``to_columns(block, *arrays)``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, payload in _iter_rows(batches):
            yield pa.record_batch(
                to_columns(block.as_py(), *_deserialize_arrays(payload))
            )

    return messages_df.mapInArrow(unpack, schema)


def map_messages(
    kernel: Callable[..., BlockMessages], messages_df: DataFrame
) -> DataFrame:
    """Apply ``kernel(block, *arrays)`` to each message and return the messages it emits, without a shuffle."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, payload in _iter_rows(batches):
            yield from (
                _serialize_message(dest, block.as_py(), arrays)
                for dest, arrays in kernel(block.as_py(), *_deserialize_arrays(payload))
            )

    return messages_df.mapInArrow(apply_kernel, BLOCK_MESSAGE_SCHEMA)


def cogroup_by_block(
    kernel: Callable[..., BlockMessages], num_blocks: int, *dfs: DataFrame
) -> DataFrame:
    """Cogroup ``dfs`` by block and run ``kernel`` in one task per block.

    The kernel receives the block id, then one iterator of messages per input DataFrame, each ordered by sender.
    """
    num_sides = len(dfs)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, payloads_by_side = None, [[] for _ in range(num_sides)]
        for block_scalar, _, payload, side in sorted(
            _iter_rows(batches), key=lambda row: row[1].as_py()
        ):
            block = block_scalar.as_py()
            payloads_by_side[side.as_py()].append(payload)
        if block is not None:
            yield from (
                _serialize_message(dest, block, arrays)
                for dest, arrays in kernel(
                    block, *map(_drain_payloads, payloads_by_side)
                )
            )

    tagged_dfs = (df.withColumn("side", F.lit(side)) for side, df in enumerate(dfs))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .repartitionById(num_blocks, "block")
        .mapInArrow(apply_kernel, BLOCK_MESSAGE_SCHEMA)
    )


def partition_by_block(
    num_blocks: int, item_ids: np.ndarray, *columns: np.ndarray
) -> BlockMessages:
    """Partition ``item_ids`` and their aligned ``columns`` into one message per non-empty block."""
    block_ids = (item_ids % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    offsets = sizes_to_offsets(np.bincount(block_ids))
    for block in np.flatnonzero(np.diff(offsets)):
        indices = order[offsets[block] : offsets[block + 1]]
        yield int(block), tuple(column[indices] for column in (item_ids, *columns))


def concat_messages(messages: Iterable[Arrays]) -> Arrays:
    """Concatenate messages with the same layout, array by array. Return an empty tuple if there are none."""
    return tuple(np.concatenate(parts) for parts in zip(*messages, strict=True))


def _serialize_message(block: int, sender: int, arrays: Arrays) -> pa.RecordBatch:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    payload = pa.array([stream.getvalue()], pa.binary())
    return pa.record_batch(
        {"block": np.int32([block]), "sender": np.int32([sender]), "arrays": payload}
    )


def _deserialize_arrays(payload: pa.BinaryScalar) -> Arrays:
    stream, arrays = io.BytesIO(payload.as_py()), []
    while stream.tell() < payload.as_buffer().size:
        arrays.append(np.load(stream))
    return tuple(arrays)


def _drain_payloads(contents: list[pa.BinaryScalar]) -> Iterator[Arrays]:
    contents.reverse()
    while contents:
        yield _deserialize_arrays(contents.pop())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns, strict=True))
