"""Streaming jobs that incrementally update tables from files arriving in a directory.

None of these jobs sets a watermark, because a late row is a correction that must not be dropped. State must therefore
be retained indefinitely, so it is kept in persisted tables instead of Spark's state store. These tables are committed
with the results and partitioned by date, and each batch reads only the partitions it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import QUANTITY_TYPE
from tallyhouse.operators.changes import merge_keeping_tombstones
from tallyhouse.operators.joins import union_all, filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.inventory.availability import (
    add_to_balances,
    on_hand,
    unrestricted_movements,
)
from tallyhouse.plans.inventory.movements import MOVEMENT_KEY
from tallyhouse.plans.marketing.email import EMAIL_FILES
from tallyhouse.plans.marketing.web import DATE_LAYOUT, USER_COLUMN, parse_events
from tallyhouse.plans.replication.erp import SALES_LOG, get_replica_layout
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset, Update, create_empty_df
from tallyhouse.sinks.layout import ByHash, ByTime, Layout
from tallyhouse.sinks.merge import append_new_rows, merge_by_key
from tallyhouse.sources.files import (
    FILE_LISTING_SCHEMA,
    land_files,
    read_raw_records,
    iter_pending_file_batches,
)
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.updates import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    process_micro_batches,
    create_file_stream_reader,
    read_table_stream,
)

BALANCES_SCHEMA = f"struct<matnr: string, werks: string, budat: date, quantity: {QUANTITY_TYPE}, movements: long>"
DAILY_EVENT_KEY = ("property_id", "report_date", "event_name")
DAILY_SUM_COLUMNS = ("event_count", "users", "revenue")
DAILY_EVENTS_SCHEMA = """struct<
    property_id: long, report_date: date, event_name: string, event_count: long, users: long, revenue: double,
    last_event: timestamp
>"""


def read_streamed_items(dataset: Dataset) -> DataFrame:
    """Read the sales items committed by :func:`erp_cdc_stream_merge`. Can be called while the stream is running."""
    items_df = dataset.find("items") or create_empty_df(
        dataset.spark, StructType.fromDDL(SCHEMAS["sales_doc_log"])
    )
    active_df = items_df.filter(~SALES_LOG.is_delete)
    return active_df.select(
        *SALES_LOG.keys, "log_id", "vbtyp", "menge", "netpr", "recordstamp"
    )


def erp_cdc_stream_merge(
    spark: SparkSession,
    log_folder: str,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Merge sales CDC records into a persisted current-state table, regardless of arrival order."""
    dataset = Context(spark, log_folder, settings).dataset("erp_cdc_stream_merge")
    layout = get_replica_layout(SALES_LOG, settings)
    merge_fn = partial(merge_keeping_tombstones, log=SALES_LOG)

    def merge_changes(update: Update, changes_df: DataFrame) -> None:
        merge_by_key(
            update,
            "items",
            filter_not_null(changes_df, SALES_LOG.keys),
            SALES_LOG.keys,
            layout,
            merge_fn,
        )

    process_micro_batches(
        read_table_stream(spark, log_folder, "sales_doc_log", pace),
        dataset,
        merge_changes,
        pace,
    )
    return read_streamed_items(dataset)


def feed_stream_ingest(
    spark: SparkSession,
    drop_folder: str,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each incoming e-mail export file to a raw table exactly once and return per-file counts."""
    dataset = Context(spark, drop_folder, settings).dataset("feed_stream_ingest")
    reader = create_file_stream_reader(spark, pace).option(
        "pathGlobFilter", EMAIL_FILES.file_pattern
    )

    def ingest_files(update: Update, files_df: DataFrame) -> None:
        for paths in iter_pending_file_batches(update, files_df, pace.files_per_batch):
            land_files(update, paths, EMAIL_FILES)

    process_micro_batches(
        reader.load(drop_folder, "binaryFile", FILE_LISTING_SCHEMA).drop("content"),
        dataset,
        ingest_files,
        pace,
    )
    is_complete = F.concat(*(field.target for field in EMAIL_FILES.fields)).isNotNull()
    return (
        read_raw_records(dataset, EMAIL_FILES)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_complete).alias("complete_count"),
            F.count_distinct("subscriber_key").alias("subscribers"),
        )
    )


def read_streamed_stock(dataset: Dataset, settings: Settings = DEFAULTS) -> DataFrame:
    """Read the stock committed by :func:`stock_on_hand_stream`, as of the job's key date or any later date."""
    return on_hand(
        dataset.find("balances") or create_empty_df(dataset.spark, BALANCES_SCHEMA),
        settings.key_date,
    )


def stock_on_hand_stream(
    spark: SparkSession,
    movement_folder: str,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Apply incoming goods movements to the persisted stock balances, deduplicating redelivered movements."""
    dataset = Context(spark, movement_folder, settings).dataset("stock_on_hand_stream")
    movements_layout = Layout(ByTime("budat", "month"))
    balances_layout = Layout(ByHash(("matnr", "werks"), settings.merge_buckets))

    def update_balances(update: Update, movements_df: DataFrame) -> None:
        new_movements_df = append_new_rows(
            update, "movements", unrestricted_movements(movements_df), movements_layout
        ).drop(*MOVEMENT_KEY)
        update.merge(
            "balances",
            new_movements_df,
            balances_layout,
            partial(add_to_balances, key_date=settings.key_date),
        )

    process_micro_batches(
        read_table_stream(spark, movement_folder, "stock_movements", pace),
        dataset,
        update_balances,
        pace,
    )
    return read_streamed_stock(dataset, settings)


def add_event_totals(stored: DataFrame | None, figures: DataFrame) -> DataFrame:
    """Aggregate per-event metrics and first-seen user counts into the stored daily totals."""
    return (
        (figures if stored is None else stored.unionByName(figures))
        .groupBy(*DAILY_EVENT_KEY)
        .agg(
            *(sum_or_zero(name).alias(name) for name in DAILY_SUM_COLUMNS),
            F.max("last_event").alias("last_event"),
        )
    )


def web_daily_stream(
    spark: SparkSession,
    event_folder: str,
    settings: Settings = DEFAULTS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain daily event metrics per site, upserting every date a batch affects, including past dates.

    Distinct user counts are exact: a user is counted once per site, date and event name, on first occurrence.
    """
    dataset = Context(spark, event_folder, settings).dataset("web_daily_stream")
    totals_layout = Layout(ByTime("report_date", "month"), cluster=("report_date",))

    def upsert_daily_totals(update: Update, batch_df: DataFrame) -> None:
        events_df = parse_events(batch_df)
        user_events_df = filter_not_null(events_df, [USER_COLUMN]).select(
            *DAILY_EVENT_KEY, USER_COLUMN
        )
        new_users_df = append_new_rows(
            update, "sightings", user_events_df, DATE_LAYOUT
        ).select(*DAILY_EVENT_KEY, F.lit(1).alias("users"))
        event_metrics_df = events_df.select(
            *DAILY_EVENT_KEY,
            F.lit(1).alias("event_count"),
            F.col("ecommerce.purchase_revenue").alias("revenue"),
            F.col("event_time").alias("last_event"),
        )
        update.merge(
            "days",
            union_all([event_metrics_df, new_users_df]),
            totals_layout,
            add_event_totals,
        )

    process_micro_batches(
        read_table_stream(spark, event_folder, "web_events", pace),
        dataset,
        upsert_daily_totals,
        pace,
    )
    return dataset.find("days") or create_empty_df(spark, DAILY_EVENTS_SCHEMA)
