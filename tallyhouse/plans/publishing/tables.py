"""Table publishing with atomic full refreshes and a uniqueness check that blocks tables with duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import sum_cents
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.quality import duplicate_keys
from tallyhouse.plans.context import Context
from tallyhouse.plans.finance.journal import CUSTOMER, VENDOR, is_open
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.layout import ByTime, Layout

JOURNAL_LAYOUT = Layout(ByTime("budat", "month"), cluster=("bukrs", "racct"))

UNIQUE_KEYS = {
    "stock_movements": ("mblnr", "zeile"),
    "journal_lines": ("belnr", "bukrs", "buzei", "rldnr"),
    "web_events": ("property_id", "user_pseudo_id", "event_timestamp", "event_name"),
}


def reporting_table_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    layout: Layout = JOURNAL_LAYOUT,
) -> DataFrame:
    """Overwrite the journal extract with open items from the key date's year, and return monthly control totals.

    The extract is initialized with the full journal. Months with no rows after a refresh are dropped.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("journal_extract")
    journal = context.table("journal_lines")
    if not dataset.tables:
        dataset.publish("journal_extract", journal, layout)
    is_current_open_item = (
        F.col("koart").isin(CUSTOMER, VENDOR)
        & is_open()
        & (F.year("budat") == settings.key_date.year)
    )
    return (
        dataset.publish("journal_extract", journal.filter(is_current_open_item), layout)
        .groupBy(month_start("budat").alias("month_start"))
        .agg(F.count("*").alias("row_count"), sum_cents("dmbtr").alias("stored_total"))
    )


def publish_unique_tables(
    dataset: Dataset, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Publish the tables whose keys are unique, and store and return a duplicate key report for the rest.

    A table that fails the check keeps its last published version.
    """

    def find_duplicates(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        string_keys = (
            F.col(key).cast("string").alias(f"key{index}")
            for index, key in enumerate(keys, start=1)
        )
        return duplicate_keys(df, keys).select(
            F.lit(name).alias("table_name"), *string_keys, "copies"
        )

    duplicates = union_all(
        find_duplicates(name, *table) for name, table in tables.items()
    )
    with dataset.update() as update:
        report = update.replace(
            "duplicate_keys",
            duplicates.select(*duplicates.drop("copies").columns, "copies"),
        )
        failed_tables = {
            name for (name,) in report.select("table_name").distinct().collect()
        }
        update.replace_all(
            {name: df for name, (df, _) in tables.items() if name not in failed_tables}
        )
    return report


def duplicate_key_check(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    keys: Mapping[str, Sequence[str]] = UNIQUE_KEYS,
) -> DataFrame:
    """Report duplicate keys in each source table, and publish only the tables without duplicates."""
    context = Context(spark, data_dir, settings)
    tables = {
        name: (context.table(name), key_columns) for name, key_columns in keys.items()
    }
    return publish_unique_tables(context.dataset("checked_tables"), tables)
