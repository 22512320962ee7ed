"""Partitioning strategies and file sort order for stored tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Length of the "yyyy-MM-dd HH" prefix used as the partition value for each grain.
TIME_GRAINS = {"year": 4, "month": 7, "day": 10, "hour": 13}


def _require_column_type(
    schema: StructType, column: str, types: tuple[type[DataType], ...], operation: str
) -> None:
    if column not in schema.names:
        raise ValueError(f"Cannot {operation} by {column!r}: there is no such column")
    if not isinstance(schema[column].dataType, types):
        raise ValueError(
            f"Cannot {operation} by {column!r} of type {schema[column].dataType.simpleString()}"
        )


class Partitioning(Protocol):
    """A strategy for assigning rows to partitions."""

    @property
    def name(self) -> str:
        """The name of the partition column."""

    def label(self, schema: StructType) -> Column:
        """Return the partition value expression. Raises ``ValueError`` if ``schema`` is incompatible."""


@dataclass(frozen=True)
class ByValue:
    """Partition by the value of a date, integer or string column. Filters on the column prune partitions."""

    column: str

    @property
    def name(self) -> str:
        return self.column

    def label(self, schema: StructType) -> Column:
        _require_column_type(
            schema, self.column, (DateType, IntegralType, StringType), "partition"
        )
        return F.col(self.column)


@dataclass(frozen=True)
class ByTime:
    """Partition by the hour, day, month or year (in UTC) of a date or timestamp column."""

    column: str
    grain: str

    @property
    def name(self) -> str:
        return f"{self.column}_{self.grain}"

    def label(self, schema: StructType) -> Column:
        if self.grain not in TIME_GRAINS:
            raise ValueError(
                f"The grain must be one of {list(TIME_GRAINS)}, not {self.grain!r}"
            )
        timestamp_types = (TimestampType, TimestampNTZType)
        allowed_types = (
            timestamp_types if self.grain == "hour" else (DateType, *timestamp_types)
        )
        _require_column_type(
            schema, self.column, allowed_types, f"partition per {self.grain}"
        )
        time_col = F.col(self.column)
        if isinstance(schema[self.column].dataType, TimestampType):
            time_col = F.convert_timezone(
                None, F.lit("UTC"), time_col.cast("timestamp_ntz")
            )
        return F.translate(
            time_col.cast("string").substr(1, TIME_GRAINS[self.grain]), " ", "T"
        )


@dataclass(frozen=True)
class ByRange:
    """Partition integers in ``[start, stop)`` into ranges of width ``step``. Other values go to the null partition."""

    column: str
    start: int
    stop: int
    step: int

    @property
    def name(self) -> str:
        return f"{self.column}_range"

    def label(self, schema: StructType) -> Column:
        if self.step < 1 or self.start >= self.stop:
            raise ValueError(f"{self} needs start < stop and a positive step")
        _require_column_type(
            schema, self.column, (IntegralType,), "partition into ranges"
        )
        value = F.col(self.column).cast("long")
        return F.when(
            (value >= self.start) & (value < self.stop),
            value - (value - self.start) % self.step,
        )


@dataclass(frozen=True)
class ByPrefix:
    """Partition by an integer or string key with its last ``digits`` characters removed.

    Document numbers are sequential and most updates affect recent documents, so a merge touches few partitions.
    """

    column: str
    digits: int

    @property
    def name(self) -> str:
        return f"{self.column}_prefix"

    def label(self, schema: StructType) -> Column:
        _require_column_type(
            schema, self.column, (IntegralType, StringType), "partition into ranges"
        )
        key = F.col(self.column).cast("string")
        return F.concat(F.left(key, F.length(key) - self.digits), F.lit("_"))


@dataclass(frozen=True)
class ByHash:
    """Partition into a fixed number of buckets by the hash of the table's merge key.

    Uses the same hash as Spark's shuffle. If either of ``buckets`` and ``spark.sql.shuffle.partitions`` divides
    the other, merge tasks align with the buckets and write them without a second shuffle.
    """

    columns: tuple[str, ...]
    buckets: int

    @property
    def name(self) -> str:
        return "key_bucket"

    def label(self, schema: StructType) -> Column:
        for column in self.columns:
            _require_column_type(schema, column, (AtomicType,), "hash")
        return F.pmod(F.hash(*self.columns), F.lit(self.buckets))


@dataclass(frozen=True)
class Layout:
    """An optional partitioning strategy, plus clustering columns that rows are sorted by for data skipping.

    Disable ``shuffle`` when the input is already grouped by partition, such as rows read from the same table.
    """

    partition: Partitioning | None = None
    cluster: tuple[str, ...] = ()
    shuffle: bool = True

    def write(self, df: DataFrame, path: str) -> None:
        """Validate the layout against the schema of ``df``, then write it to ``path``, which must not exist yet.

        Rows are rebalanced by partition first: small partitions get one file each, and skewed partitions
        are split across multiple tasks.
        """
        schema = df.schema
        for column in self.cluster:
            _require_column_type(schema, column, (AtomicType,), "cluster")
        partition_by = []
        if self.partition:
            partition_col = self.partition.name
            if partition_col in schema.names and not isinstance(
                self.partition, ByValue
            ):
                raise ValueError(
                    f"The partition column {partition_col!r} would hide a column of the table"
                )
            df = df.withColumn(partition_col, self.partition.label(schema))
            df = self.grouped(df) if self.shuffle else df
            partition_by = [partition_col]
        if self.cluster:
            df = df.sortWithinPartitions(*partition_by, *self.cluster)
        df.write.partitionBy(partition_by).parquet(path)

    def grouped(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each task handles only a few table partitions."""
        if isinstance(self.partition, ByHash):
            return df.repartition(*self.partition.columns)
        return (
            df.withColumn("_label", self.partition.label(df.schema))
            .hint("rebalance", "_label")
            .drop("_label")
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(
            self.partition.label(df.schema).cast("string")
        ).distinct()
        return [value or None for (value,) in partitions_df.collect()]


UNPARTITIONED = Layout()
