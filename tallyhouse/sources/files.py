"""Incremental ingestion of CSV files from a landing directory into a raw table, loading each file version once."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.sinks.dataset import Dataset, Snapshot, Update, create_empty_df
from tallyhouse.sinks.folders import materialize
from tallyhouse.sources.delimited import match_headers, split_records
from tallyhouse.sources.feeds import CsvFeed

LOG = logging.getLogger(__name__)

RAW_TABLE = "raw"
FILES_TABLE = "files"

MAX_FILES_PER_LOAD = 10_000
FILE_VERSION_KEY = ["file_name", "modified_at", "bytes"]
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
FILE_METADATA_FIELDS = (
    "file_name: string, modified_at: timestamp, line_no: struct<block: long, row: long>"
)
GLOB_ESCAPE_TABLE = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """List non-empty files matching ``pattern`` without reading their contents. See :data:`FILE_LISTING_SCHEMA`."""
    reader = (
        spark.read.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", pattern)
    )
    return reader.load(path).drop("content")


def iter_pending_file_batches(
    snapshot: Snapshot, listing_df: DataFrame, per_load: int = MAX_FILES_PER_LOAD
) -> Iterator[list[str]]:
    """Yield the paths of files that are new or modified since ingestion, in batches of at most ``per_load``.

    The caller must ingest each batch into ``snapshot`` before requesting the next.
    """
    last_path = ""
    while True:
        pending_df = _select_file_versions(listing_df).filter(F.col("path") > last_path)
        if FILES_TABLE in snapshot.tables:
            pending_df = pending_df.join(
                snapshot.read(FILES_TABLE), FILE_VERSION_KEY, "left_anti"
            )
        paths = [
            path
            for (path,) in pending_df.select("path")
            .orderBy("path")
            .limit(per_load)
            .collect()
        ]
        if paths:
            yield paths
        if len(paths) < per_load:
            return
        last_path = paths[-1]


def land_files(update: Update, paths: Sequence[str], feed: CsvFeed) -> DataFrame:
    """Append records from plain or compressed files to the raw table as strings, and return them.

    Every file is tracked in the ``files`` table. A file missing a mapped column is rejected: its entry lists the
    missing columns and none of its records are loaded. ``line_no`` is only a sort key within a file. Files are read
    once and materialized, so parsing can run in parallel even for a single gzip file.
    """
    spark = update.spark
    metrics = Observation()
    now = F.current_timestamp()
    versions_df = _select_file_versions(
        spark.read.load(escape_glob_paths(paths), "binaryFile", FILE_LISTING_SCHEMA)
    ).select(FILE_VERSION_KEY)
    lines_df = materialize(
        _with_file_metadata(
            spark.read.schema("line string").text(escape_glob_paths(paths))
        )
    )
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line")).alias("first")
    )
    headers_df = versions_df.join(first_lines_df, "file_name", "left").select(
        *FILE_VERSION_KEY,
        F.col("first.line_no").alias("header_no"),
        fill_null("first.line", "").alias("header"),
    )
    headers_df = match_headers(headers_df, feed.fields).withColumn("loaded_at", now)
    files_df = update.append(
        FILES_TABLE,
        headers_df.observe(metrics, F.count_if(F.size("missing") > 0).alias("refused")),
    )
    if count := metrics.get["refused"]:
        LOG.warning(
            "Refused %d %s file(s); the files table of %s says what they lack",
            count,
            feed.name,
            update.path,
        )
    joined_df = lines_df.join(files_df.select("file_name", "header_no"), "file_name")
    data_lines_df = joined_df.filter(F.col("line_no") != F.col("header_no")).drop(
        "header_no"
    )
    return update.append(
        RAW_TABLE,
        split_records(data_lines_df, files_df, feed.fields).withColumn(
            "loaded_at", now
        ),
    )


def land_folder(dataset: Dataset, landing_dir: str, feed: CsvFeed) -> None:
    """Ingest all new and modified files in ``landing_dir``, committing once per batch."""
    for paths in iter_pending_file_batches(
        dataset, list_files(dataset.spark, landing_dir, feed.file_pattern)
    ):
        with dataset.update() as update:
            land_files(update, paths, feed)


def read_raw_records(dataset: Dataset, feed: CsvFeed) -> DataFrame:
    """Read all raw records, or return an empty DataFrame if no files have been ingested yet."""
    fields_ddl = ", ".join(f"{field.target}: string" for field in feed.fields)
    return dataset.find(RAW_TABLE) or create_empty_df(
        dataset.spark,
        f"struct<{FILE_METADATA_FIELDS}, {fields_ddl}, loaded_at: timestamp>",
    )


def read_current_records(dataset: Dataset, feed: CsvFeed) -> DataFrame:
    """Read the typed records from the most recently ingested version of each file."""
    records_df = read_raw_records(dataset, feed)
    if FILES_TABLE in dataset.tables:
        records_df = records_df.join(
            _get_latest_files(dataset), ["file_name", "modified_at"], "left_semi"
        )
    return feed.typed(records_df)


def get_rejected_files(dataset: Dataset) -> DataFrame:
    """Return the files whose latest version was rejected, along with their missing columns."""
    return (
        _get_latest_files(dataset)
        .filter(F.size("missing") > 0)
        .drop("header_no", "positions")
    )


def _get_latest_files(dataset: Dataset) -> DataFrame:
    return get_latest_records(dataset.read(FILES_TABLE), ["file_name"], ["loaded_at"])


def _select_file_versions(listing_df: DataFrame) -> DataFrame:
    return listing_df.select(
        "path", F.substring_index("path", "/", -1), "modificationTime", "length"
    ).toDF("path", *FILE_VERSION_KEY)


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [path.translate(GLOB_ESCAPE_TABLE) for path in paths]


def _with_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add each line's file name, file modification time and position. Spark reports file names URL-encoded."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    line_position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return lines_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        line_position.alias("line_no"),
        "line",
    )
