"""Join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sinks.folders import FileSystem, materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_FILES_MEASURED = 256
# Per-row overhead in a hash table, excluding the row's values.
ROW_BYTES = 64


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has few rows per key.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not the case when
    the lookup was just grouped by the join keys. Null-safe equality forces a separate shuffle for the join.

    Null keys match nothing unless ``match_nulls`` is set. ``condition`` is an additional join predicate.
    """
    if not match_nulls:
        lookup_df = filter_not_null(lookup_df, keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def input_size_bytes(df: DataFrame) -> float:
    """Return the total size of the input files of ``df``, or infinity if there are none or too many to measure."""
    files = [unquote(uri) for uri in df.inputFiles()]
    if not files or len(files) > MAX_FILES_MEASURED:
        return float("inf")
    return sum(FileSystem(df.sparkSession, file).size(file) for file in files)


def broadcast_if_small(df: DataFrame, size_bound: float) -> DataFrame:
    """Broadcast ``df`` if it is small. If ``size_bound`` exceeds the limit, materialize and measure it first."""
    if size_bound > BROADCAST_LIMIT_BYTES:
        df = materialize(df)
        size_bound = (
            df.agg(
                F.sum(F.octet_length(F.struct("*").cast("string")) + ROW_BYTES)
            ).first()[0]
            or 0
        )
    return F.broadcast(df) if size_bound <= BROADCAST_LIMIT_BYTES else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
