"""Helpers for applying streaming micro-batches to a dataset exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sinks.dataset import Dataset, Update
from tallyhouse.sources.tables import SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: How often to poll for new files, such as "1 minute". If set, the job runs until it is stopped;
            otherwise it ends after processing all available files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def create_file_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of ignoring files a week older than the newest seen."""
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, using the source table's declared schema."""
    return (
        create_file_stream_reader(spark, trigger_config)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir, recursiveFileLookup=True)
    )


def process_micro_batches(
    stream_df: DataFrame,
    dataset: Dataset,
    process_batch: Callable[[Update, DataFrame], None],
    trigger_config: TriggerConfig,
) -> None:
    """Run ``process_batch`` on every micro-batch of a stateless stream, resuming from the dataset's checkpoint.

    Spark replays the last batch if it stopped before checkpointing it as complete. The batch ID is committed
    together with its rows, so a replayed batch is detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = dataset.progress("batch")
        if last_batch_id is None or batch_id > last_batch_id:
            with dataset.update() as update:
                process_batch(update, batch_df)
                update.note_progress("batch", batch_id)

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{dataset.path}/_checkpoint"
    )
    writer.trigger(**trigger_options).foreachBatch(
        process_batch_once
    ).start().awaitTermination()
