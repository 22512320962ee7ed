"""A directory of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a Parquet directory atomically or while reading from it. Each write therefore goes to a
new directory, and a small versioned manifest lists the directories that make up each table::

    <dataset>/_manifests/00000007.json
    <dataset>/<table>/write_id=<id>/[<partition>=<value>/]part-*.parquet

Writing the next manifest commits the changes. A job that fails before then leaves only unreferenced directories,
and readers keep the snapshot they opened. Files are never deleted. Only one writer at a time is supported.
"""

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tallyhouse.functions.dates import utc_date
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.folders import FileSystem
from tallyhouse.sinks.layout import UNPARTITIONED, Layout

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Progress = str | int | list | dict


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Snapshot:
    """A view of the tables described by a single manifest."""

    def __init__(
        self, spark: SparkSession, path: str, fs: FileSystem, manifest: dict
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = fs
        self._manifest = manifest

    @property
    def tables(self) -> list[str]:
        """The sorted names of the stored tables."""
        return sorted(self._manifest["tables"])

    def progress(self, name: str) -> Progress | None:
        """Return a progress marker saved with the data, such as the last batch a job applied."""
        return self._manifest["progress"].get(name)

    def folders(self, table: str) -> list[str]:
        """Return a table's data directories relative to its root, or an empty list if it does not exist."""
        return self._manifest["tables"].get(table, {}).get("folders", [])

    def partitions(self, table: str) -> set[str | None]:
        """Return the partition values of a partitioned table."""
        return set(map(_label, self.folders(table)))

    def read(
        self, table: str, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partition values."""
        if table not in self.tables:
            raise KeyError(f"{self.path} has no table {table!r}")
        selected_partitions = (
            self.partitions(table) if partitions is None else set(partitions)
        )
        folders = [
            folder
            for folder in self.folders(table)
            if _label(folder) in selected_partitions
        ]
        return self._scan(
            table,
            folders,
            StructType.fromJson(self._manifest["tables"][table]["schema"]),
        )

    def read_days(self, table: str, column: str, start: date, end: date) -> DataFrame:
        """Read an inclusive date range with partition pruning. The table must be partitioned by ``column``."""
        partitions = filter(None, self.partitions(table))
        df = self.read(
            table,
            [
                value
                for value in partitions
                if str(start)[: len(value)] <= value[:10] <= str(end)
            ],
        )
        date_col = (
            utc_date(column)
            if isinstance(df.schema[column].dataType, TimestampType)
            else F.to_date(column)
        )
        return df.filter(date_col.between(start, end))

    def partition_writes(self, table: str) -> dict[str | None, list[str]]:
        """Map each partition to its directories, which differ between versions if and only if it was written."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders(table):
            folders_by_partition[_label(folder)].append(folder)
        return dict(folders_by_partition)

    def find(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(table) if table in self.tables else None

    def _scan(self, table: str, folders: list[str], schema: StructType) -> DataFrame:
        """Read ``folders`` with ``schema``. Columns added after a directory was written are read as null."""
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.path}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(
            *("`" + name.replace("`", "``") + "`" for name in schema.names)
        )


class Dataset(Snapshot):
    """The tables under ``path`` as of the latest manifest. A missing directory is treated as an empty dataset."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path.rstrip("/"),
            FileSystem(spark, path),
            {"tables": {}, "progress": {}},
        )
        manifests = [
            name
            for name in self._files.names(f"{self.path}/_manifests")
            if name.endswith(".json")
        ]
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if manifests:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Open a transaction that commits when the block exits. An exception discards all changes."""
        manifest = copy.deepcopy(self._manifest)
        yield Update(self.spark, self.path, self._files, manifest)
        if manifest != self._manifest:
            self._files.create_text(
                self._manifest_path(self.version + 1), json.dumps(manifest)
            )
            self._manifest = manifest
            self.version += 1

    def publish(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a table in a single commit and return the stored result."""
        with self.update() as update:
            return update.replace(table, df, layout)

    def superseded_folders(self) -> list[str]:
        """List the write directories not referenced by the current version, for a retention policy to clean up."""
        superseded = []
        for table in (
            name for name in self._files.names(self.path) if not name.startswith("_")
        ):
            active, base_path = {
                folder.partition("/")[0] for folder in self.folders(table)
            }, f"{self.path}/{table}"
            superseded += [
                f"{base_path}/{name}"
                for name in self._files.names(base_path)
                if name not in active
            ]
        return superseded

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"


class Update(Snapshot):
    """An open transaction on a dataset. Different tables may be written from different threads."""

    def note_progress(self, name: str, value: Progress) -> None:
        """Record a progress marker in the same commit as the data."""
        self._manifest["progress"][name] = value

    def drop(self, table: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self._manifest["tables"].pop(table, None)

    def replace(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.drop(table)
        return self.append(table, df, layout)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several unpartitioned tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, name, df) for name, df in tables.items())
        )

    def append(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Append ``df`` and return the written rows, creating the table or adding new columns as needed."""
        return self._scan(table, self._add(table, df, layout), df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        layout: Layout,
        partitions: Collection[str | None],
    ) -> None:
        """Drop the given partitions of an existing table, then append ``df``."""
        dropped_partitions = set(partitions)
        retained_folders = [
            folder
            for folder in self.folders(table)
            if _label(folder) not in dropped_partitions
        ]
        self._manifest["tables"][table]["folders"] = retained_folders
        self._add(table, df, layout)

    def restate(self, table: str, df: DataFrame, layout: Layout, since: date) -> None:
        """Replace a date-partitioned table's rows on or after ``since`` with the same date range from ``df``."""
        is_restated = F.col(layout.partition.column) >= F.lit(since)
        partitions = [
            value
            for value in self.partitions(table)
            if value and value >= str(since)[: len(value)]
        ]
        retained_df = self.read(table, partitions).filter(~is_restated)
        self.replace_partitions(
            table, retained_df.unionByName(df.filter(is_restated)), layout, partitions
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        layout: Layout,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``combine(existing_df, df)``.

        Other partitions are neither read nor written. If the table does not exist yet, ``existing_df`` is None.
        """
        if table not in self.tables:
            self._add(table, combine(None, df), layout)
        elif partitions := layout.partitions_of(df):
            self.replace_partitions(
                table, combine(self.read(table, partitions), df), layout, partitions
            )

    def _add(self, table: str, df: DataFrame, layout: Layout) -> list[str]:
        partitioning = repr(layout.partition)
        default_entry = {
            "schema": StructType().jsonValue(),
            "partitioning": partitioning,
            "folders": [],
        }
        entry = self._manifest["tables"].setdefault(table, default_entry)
        if entry["partitioning"] != partitioning:
            raise ValueError(
                f"{table} is partitioned as {entry['partitioning']}, not as {partitioning}"
            )
        schema = _merge_schemas(
            StructType.fromJson(entry["schema"]), df.schema.toNullable(), table
        )

        subdir = f"write_id=w{uuid.uuid4().hex}"
        layout.write(df, f"{self.path}/{table}/{subdir}")
        folders = [subdir]
        if layout.partition:
            folders = [
                f"{subdir}/{name}"
                for name in self._files.names(f"{self.path}/{table}/{subdir}")
                if "=" in name
            ]
        entry.update(schema=schema.jsonValue(), folders=entry["folders"] + folders)
        return folders


def _label(folder: str) -> str | None:
    partition_value = unquote(folder.rpartition("=")[2])
    return None if partition_value == NULL_PARTITION else partition_value


def _merge_schemas(
    existing: StructType, incoming: StructType, table: str
) -> StructType:
    existing_types = {field.name.lower(): field.dataType for field in existing}
    for field in incoming:
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise ValueError(
                f"Column {field.name!r} of {table} cannot become {field.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )
