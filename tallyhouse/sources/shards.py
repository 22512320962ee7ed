"""Readers for exports sharded into one Parquet directory per source and date.

Directory names end in the numeric source ID and the date, as in ``site_42/events_20250131`` or
``property_id=42/event_date=20250131``. A file outside this layout fails the job, because its source and date
cannot be determined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import blank_to_null
from tallyhouse.functions.parsing import evaluate_once
from tallyhouse.sources.files import FILE_LISTING_SCHEMA, escape_glob_paths

SHARD_PATH_PATTERN = r"\A[^/]*?((?<==)-\d+|\d+)/[^/]*(\d{8})/"


def list_shards(
    spark: SparkSession, root_dir: str, source_col: str, date_col: str
) -> DataFrame:
    """List each shard's source ID, date, ``folders`` and a ``version`` hash that changes with any of its files."""
    files_df = spark.read.load(
        root_dir, "binaryFile", FILE_LISTING_SCHEMA, recursiveFileLookup=True
    )
    shard_files_df = files_df.withColumns(
        _parse_shard_columns(F.substring_index("path", "/", -3), source_col, date_col)
    )
    return shard_files_df.groupBy(source_col, date_col).agg(
        F.collect_set(F.regexp_replace("path", "/[^/]*$", "")).alias("folders"),
        F.bit_xor(
            F.xxhash64(F.substring_index("path", "/", -1), "modificationTime", "length")
        ).alias("version"),
    )


def read_shards(
    spark: SparkSession,
    shard_dirs: Sequence[str],
    schema: str,
    source_col: str,
    date_col: str,
) -> DataFrame:
    """Read ``shard_dirs`` into one DataFrame, adding the source ID and date parsed from each file's path."""
    df = spark.read.schema(schema).parquet(
        *escape_glob_paths(shard_dirs), recursiveFileLookup=True
    )
    with_path_df = df.withColumn(
        "_shard", evaluate_once(F.substring_index("_metadata.file_path", "/", -3))
    )
    return with_path_df.withColumns(
        _parse_shard_columns(F.col("_shard"), source_col, date_col)
    ).drop("_shard")


def _parse_shard_columns(
    path_suffix: Column, source_col: str, date_col: str
) -> dict[str, Column]:
    invalid_path_error = F.raise_error(
        F.concat(F.lit("Not inside a shard: "), path_suffix)
    )
    source_id, shard_date = (
        F.coalesce(
            blank_to_null(F.regexp_extract(path_suffix, SHARD_PATH_PATTERN, n)),
            invalid_path_error,
        )
        for n in (1, 2)
    )
    return {source_col: source_id.cast("long"), date_col: shard_date}
