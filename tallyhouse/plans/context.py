"""Shared job context: source tables, ERP configuration lookups and the output location."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import Settings
from tallyhouse.sinks.dataset import Dataset, Update
from tallyhouse.sinks.folders import create_temp_folder
from tallyhouse.sinks.layout import UNPARTITIONED, Layout
from tallyhouse.sources.tables import (
    ARRIVAL_TIME_COLUMNS,
    infer_evolved_schema,
    read_table,
)


class Context:
    """Context for one job run. Reads from ``data_dir`` and writes one dataset per job under the output directory."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self._arrived(read_table(self.spark, self.data_dir, name), name)

    def whole_table(self, name: str) -> DataFrame:
        """Read a source table with every column found in its files, for replication jobs."""
        path = f"{self.data_dir}/{name}.parquet"
        return self._arrived(
            self.spark.read.schema(
                infer_evolved_schema(self.spark, path, name)
            ).parquet(path),
            name,
        )

    @cached_property
    def lookups(self) -> Lookups:
        """Lookups for currency decimals, exchange rates and fiscal periods."""
        return Lookups(self.table("config_entries"), self.settings)

    @cached_property
    def output_dir(self) -> str:
        """The configured output directory, or a new temporary directory for this run."""
        return self.settings.output_dir or create_temp_folder(self.spark)

    def dataset(self, name: str) -> Dataset:
        """Return the dataset that stores a job's tables."""
        return Dataset(self.spark, f"{self.output_dir}/{name}")

    def publish(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite the table ``name`` in the dataset of the same name, and return the stored table."""
        return self.dataset(name).publish(name, df, layout)

    def _arrived(self, df: DataFrame, name: str) -> DataFrame:
        cutoff = self.settings.arrived_before
        return (
            df.filter(F.col(ARRIVAL_TIME_COLUMNS[name]) < F.lit(cutoff))
            if cutoff and name in ARRIVAL_TIME_COLUMNS
            else df
        )


def restatement_start(dataset: Dataset, default_start: date) -> date:
    """Return the start date of a rolling refresh: ``default_start``, or the last run's watermark if that is earlier."""
    return min(default_start, date.fromisoformat(dataset.progress("through")))


def record_watermark(update: Update, watermark: date) -> None:
    """Record the date through which the tables are complete, as part of the commit."""
    update.note_progress("through", watermark.isoformat())
