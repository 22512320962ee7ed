"""Key-based merges into stored tables, for batches of any size."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    ROW_BYTES,
    broadcast_if_small,
    join_lookup,
    union_all,
)
from tallyhouse.sinks.dataset import Update
from tallyhouse.sinks.layout import Layout

# Merges the existing rows that match a batch's keys (None if the table does not exist yet) with that batch.
CombineFn = Callable[[DataFrame | None, DataFrame], DataFrame]


def merge_by_key(
    update: Update,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    layout: Layout,
    combine: CombineFn,
    version: Sequence[str] = (),
) -> None:
    """Merge ``batch`` into a table, rewriting only the affected partitions. The keys must determine a row's partition.

    Only existing rows with matching keys are passed to ``combine``. The rest are copied unchanged, without a shuffle
    as long as the batch's keys are small enough to broadcast.

    Args:
        version: Columns that change whenever a row changes. If given, unchanged partitions are skipped, so
            reapplying the same batch writes nothing.
    """
    if table not in update.tables:
        update.append(table, combine(None, batch), layout)
        return
    partition_col = layout.partition.label(batch.schema).cast("string").alias("label")
    key_bytes = F.sum(F.octet_length(F.concat_ws("", *keys)) + ROW_BYTES)
    key_bytes_by_partition = dict(batch.groupBy(partition_col).agg(key_bytes).collect())
    batch_keys_df = broadcast_if_small(
        batch.select(*keys), sum(key_bytes_by_partition.values())
    )

    def read_existing(partitions: list[str | None], how: str) -> DataFrame:
        return join_lookup(
            update.read(table, partitions), batch_keys_df, keys, how, match_nulls=True
        )

    partitions = list(key_bytes_by_partition)
    if partitions and version:
        old_df = read_existing(partitions, "left_semi")
        versions_df = union_all(
            df.select(partition_col, *keys, *version)
            for df in (old_df, combine(old_df, batch))
        )
        changes_df = (
            versions_df.groupBy(versions_df.columns).count().filter(F.col("count") == 1)
        )
        partitions = [
            row.label for row in changes_df.select("label").distinct().collect()
        ]
        batch = batch.filter(
            F.coalesce(
                partition_col.isin(list(filter(None, partitions))),
                F.lit(None in partitions),
            )
        )
    if partitions:
        merged_df = layout.grouped(
            combine(read_existing(partitions, "left_semi"), batch)
        )
        output_df = union_all([read_existing(partitions, "left_anti"), merged_df])
        update.replace_partitions(
            table, output_df, replace(layout, shuffle=False), partitions
        )


def append_new_rows(
    update: Update, table: str, df: DataFrame, layout: Layout
) -> DataFrame:
    """Append and return the distinct rows not already in the table. Reads only the partitions present in ``df``."""
    if table in update.tables:
        existing_df = update.read(table, layout.partitions_of(df))
        return update.append(
            table,
            join_lookup(
                df.distinct(), existing_df, df.columns, "left_anti", match_nulls=True
            ),
            layout,
        )
    return update.append(table, df.distinct(), layout)
