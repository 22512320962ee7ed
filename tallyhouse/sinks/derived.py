"""Incremental, partition-level refresh of tables derived from another dataset."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame

from tallyhouse.sinks.dataset import Dataset, Update
from tallyhouse.sinks.layout import Layout

# Builds the rows for the given partition values, or for all partitions when passed None.
Build = Callable[[Collection[str | None] | None], DataFrame]


def refresh_derived_table(
    update: Update,
    table: str,
    layout: Layout,
    source: Dataset,
    input_tables: Iterable[str],
    build: Build,
) -> DataFrame:
    """Rebuild the partitions of ``table`` that changed in any of ``input_tables``, and return the full table.

    The input tables belong to ``source`` and must be partitioned like the result. Their directories are recorded in
    the same commit as the data, so added, rewritten and removed partitions are detected from metadata alone.
    """
    progress_key = f"inputs_of_{table}"
    previous_inputs = update.progress(progress_key)
    current_inputs = {
        f"{name}/{folder}": partition
        for name in input_tables
        for partition, folders in source.partition_writes(name).items()
        for folder in folders
    }
    if previous_inputs is None:
        update.replace(table, build(None), layout)
    elif changed_partitions := {
        partition for _, partition in previous_inputs.items() ^ current_inputs.items()
    }:
        update.replace_partitions(
            table, build(changed_partitions), layout, changed_partitions
        )
    update.note_progress(progress_key, current_inputs)
    return update.read(table)
