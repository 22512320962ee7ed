"""Current-state tables built from ERP change data capture (CDC) logs, computed on read or merged incrementally."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    ChangeLog,
    current_state,
    high_water_mark,
    keys_from_dictionary,
    merge_changes,
)
from tallyhouse.operators.joins import union_all, filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.layout import ByHash, ByPrefix, Layout
from tallyhouse.sinks.merge import merge_by_key

SALES_LOG = ChangeLog(keys=("vbeln", "posnr"), numbered_by="vbeln")
CHANGE_LOGS = {"sales_doc_log": SALES_LOG}

REPLICA = "erp_cdc_merge"
STATE_TABLE = "current_state"


def erp_cdc_current_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current state of the sales items directly from their change log, without materializing it."""
    items = current_state(
        Context(spark, data_dir, settings).table("sales_doc_log"), SALES_LOG
    )
    return items.select(
        *SALES_LOG.keys, "vbtyp", "kunnr", "matnr", "erdat", "menge", "netpr", "waerk"
    )


def get_replica_layout(log: ChangeLog, settings: Settings) -> Layout:
    """Partition by document number range if available, so recent changes touch few partitions; otherwise by key hash."""
    if log.numbered_by:
        return Layout(ByPrefix(log.numbered_by, settings.merge_key_digits))
    return Layout(ByHash(log.keys, settings.merge_buckets))


def merge_landed_changes(
    dataset: Dataset, raw_changes: DataFrame, log: ChangeLog, settings: Settings
) -> None:
    """Run one batch CDC merge, applying the changes at or after the stored table's high-water mark.

    Filtering on the table's latest timestamp lets the scan skip the log's history. The trade-off is that a
    late-arriving change older than that timestamp is never applied; the streaming merge has no such limitation.
    """
    if watermark := high_water_mark(dataset.find(STATE_TABLE), log.stamp):
        raw_changes = raw_changes.filter(F.col(log.stamp) >= F.lit(watermark))
    changes = filter_not_null(raw_changes, log.keys)
    version_columns = []
    batch_watermark = str(high_water_mark(changes, log.stamp))
    if batch_watermark == dataset.progress("newest_change"):
        # The previous run may have applied all of these changes, so compare them with the stored rows first.
        payload_columns = changes.drop(*log.keys, *log.control_columns).columns
        version_columns = (
            [log.stamp, log.sequence] if log.sequence else [log.stamp, *payload_columns]
        )
    layout = get_replica_layout(log, settings)
    merge_fn = partial(merge_changes, log=log)
    with dataset.update() as update:
        merge_by_key(
            update, STATE_TABLE, changes, log.keys, layout, merge_fn, version_columns
        )
        update.note_progress("newest_change", batch_watermark)


def erp_cdc_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge newly landed inserts, updates and deletes into the sales items replica, keeping all change log columns."""
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(REPLICA)
    merge_landed_changes(
        dataset, context.whole_table("sales_doc_log"), SALES_LOG, settings
    )
    return dataset.read(STATE_TABLE).select(
        *SALES_LOG.keys, "log_id", "vbtyp", "menge", "netpr", "recordstamp"
    )


def erp_replicate_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    logs: Mapping[str, ChangeLog | None] = CHANGE_LOGS,
) -> DataFrame:
    """Merge each replicated table's change log into its own current-state table, and report each table's freshness.

    If a ``logs`` entry is None, the default control columns are used and the key is looked up in ``field_dictionary``.
    """
    context = Context(spark, data_dir, settings)

    def replicate_table(table: str, dataset: Dataset) -> DataFrame:
        log = logs[table] or ChangeLog(
            keys_from_dictionary(context.table("field_dictionary"), table)
        )
        merge_landed_changes(dataset, context.whole_table(table), log, settings)
        freshness_metrics = [
            F.count("*").alias("row_count"),
            F.max(log.stamp).alias("last_change"),
        ]
        return dataset.read(STATE_TABLE).agg(
            F.lit(table).alias("table_name"), *freshness_metrics
        )

    merge_tasks = [
        partial(replicate_table, table, context.dataset(f"replica/{table}"))
        for table in logs
    ]
    return union_all(run_concurrently(spark, merge_tasks))
