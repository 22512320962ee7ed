"""File access through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A minimal wrapper around the Hadoop file system for ``location``, used to publish datasets."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent_dir}/_{name}.{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def delete_on_exit(self, path: str) -> None:
        """Mark a directory for deletion when the Spark application exits."""
        self._hadoop.deleteOnExit(self._path(path))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory that is deleted when the application exits."""
    temp_dir = make_unique_path(spark, "output")
    fs = FileSystem(spark, temp_dir)
    fs.make_folder(temp_dir)
    fs.delete_on_exit(temp_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the shared directory and read them back.

    Unlike a cache, the result survives executor loss, and Spark plans downstream queries using its actual size. The
    files go to a new directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = make_unique_path(spark, "intermediate")
    rows.write.parquet(temp_dir)
    FileSystem(spark, temp_dir).delete_on_exit(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)
