"""Checkpointing helpers that let long jobs survive executor loss while limiting disk usage."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from tallyhouse.sinks.folders import FileSystem, make_unique_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a table under ``spark.checkpoint.dir`` and read them back. It lasts as long as the application.

    Nothing needs the step's shuffle files once the table is there, so Spark is told to drop them at once.
    """
    return _write_and_reload(rows, make_unique_path(rows.sparkSession, "step"))


@contextmanager
def checkpointed_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_table`, but delete the files after the ``with`` block. Use for large temporary tables."""
    spark = rows.sparkSession
    checkpoint_dir = make_unique_path(spark, "step")
    yield _write_and_reload(rows, checkpoint_dir)
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def replace_checkpoint(stack: ExitStack, rows: DataFrame) -> DataFrame:
    """Checkpoint a loop iteration until ``stack`` is closed, and delete the previous iteration's checkpoint."""
    with stack.pop_all():
        return stack.enter_context(checkpointed_briefly(rows))


def _write_and_reload(rows: DataFrame, checkpoint_dir: str) -> DataFrame:
    spark = rows.sparkSession
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(checkpoint_dir, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    FileSystem(spark, checkpoint_dir).delete_on_exit(checkpoint_dir)
    return spark.read.schema(rows.schema).parquet(checkpoint_dir)
