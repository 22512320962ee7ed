"""Deterministic row numbering without a single-partition sort.

Rows are hashed into buckets of bounded size and numbered within each bucket. The numbers depend only on
the set of keys, so they are stable across task retries and reruns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def with_compact_id(
    df: DataFrame, keys: Sequence[str], id_col: str, per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Assign unique, nearly contiguous integer IDs to rows with distinct ``keys``."""
    num_buckets = _bucket_count(df, per_bucket)
    bucket = _bucket(keys, num_buckets)
    row_index = F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)) - 1
    return df.withColumn(
        id_col, (row_index.cast("long") * num_buckets + bucket).cast("int")
    )


def with_batch(
    df: DataFrame,
    keys: Sequence[str],
    batch_size: int,
    per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``batch_id`` and ``batch_size`` columns. The last batch of each bucket may be smaller than requested."""
    bucketed = df.withColumn("_bucket", _bucket(keys, _bucket_count(df, per_bucket)))
    row_index = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    columns = {
        "batch_id": F.format_string("%05d-%05d", "_bucket", "_batch"),
        "batch_size": F.count("*")
        .over(Window.partitionBy("_bucket", "_batch"))
        .cast("int"),
    }
    return (
        bucketed.withColumn("_batch", F.floor(row_index / batch_size))
        .withColumns(columns)
        .drop("_bucket", "_batch")
    )


def _bucket_count(df: DataFrame, per_bucket: int) -> int:
    return max(1, math.ceil(df.count() / per_bucket))


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
