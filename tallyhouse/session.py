"""Spark session setup and parallelism helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; none of these options affect results.
STARTUP_OPTIONS = {
    # Jobs share much of their generated code; these two options let them reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LOCAL_OPTIONS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # The v2 committer is safe here: datasets commit through their manifest and local tasks are never retried.
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark underestimates the size of nested arrays, so keep the static threshold low and let AQE use runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Small shuffles often feed a fan-out to periods or ancestors, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with ``local_cores`` threads, or use the ``spark-submit`` configuration if omitted.

    :data:`QUERY_DEFAULTS` apply only to keys that are not set by ``options`` or the cluster configuration.
    """
    config = dict(STARTUP_OPTIONS)
    if local_cores:
        config |= LOCAL_OPTIONS | {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": local_cores,
        }
    spark = (
        SparkSession.builder.appName("tallyhouse")
        .config(map=config | dict(options or {}))
        .getOrCreate()
    )
    for option in QUERY_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(option, QUERY_DEFAULTS[option])
    return spark


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def compute_task_count(
    spark: SparkSession, rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return enough tasks to cap each at ``max_task_rows``, using up to one per core if each gets ``min_task_rows``."""
    return max(
        1,
        math.ceil(rows / max_task_rows),
        min(spark.sparkContext.defaultParallelism, rows // min_task_rows),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve core utilization.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
