"""Scheduled marketing pipeline that ingests feed files, event shards and ad API records, then publishes reports.

The input folder contains a landing folder per feed (``ad_log``, ``ad_campaign``, ``email`` and ``email_job``), the
export shards under ``web_events``, and the ``ad_api_records`` table. Reports read only the tables written by the
load steps, and only their changed partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.context import Context
from tallyhouse.plans.marketing.ad_insights import nest_breakdowns
from tallyhouse.plans.marketing.ad_records import (
    RAW_TABLE,
    latest_ads_from_raw,
    load_ad_records,
)
from tallyhouse.plans.marketing.ad_server import (
    AD_EVENTS,
    CAMPAIGNS,
    daily_ad_events,
    join_campaign_names,
)
from tallyhouse.plans.marketing.email import (
    EMAIL_EVENTS,
    JOB_FILES,
    count_job_events,
    compute_email_job_rates,
)
from tallyhouse.plans.marketing.event_files import EventFeed
from tallyhouse.plans.marketing.web import (
    DATE_LAYOUT,
    EVENTS,
    daily_funnel,
    load_shards,
)
from tallyhouse.plans.publishing.runs import Load, Model, publish_enabled_sources
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Update
from tallyhouse.sinks.derived import refresh_derived_table
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.files import read_current_records, land_folder


def _make_event_load(name: str, event_feed: EventFeed) -> Load:
    return Load(
        name,
        lambda context, dataset: event_feed.load(
            dataset, f"{context.data_dir}/{event_feed.feed.name}"
        ),
    )


def _make_file_load(feed: CsvFeed) -> Load:
    return Load(
        feed.name,
        lambda context, dataset: land_folder(
            dataset, f"{context.data_dir}/{feed.name}", feed
        ),
    )


def _write_ad_log_daily(context: Context, update: Update) -> None:
    campaigns = read_current_records(context.dataset(CAMPAIGNS.name), CAMPAIGNS)
    totals = AD_EVENTS.refresh_totals(
        update, "totals", context.dataset("ad_log"), daily_ad_events
    )
    update.replace("ad_log_daily", join_campaign_names(totals, campaigns), DATE_LAYOUT)


def _write_email_performance(context: Context, update: Update) -> None:
    jobs = read_current_records(context.dataset(JOB_FILES.name), JOB_FILES)
    totals = EMAIL_EVENTS.refresh_totals(
        update, "totals", context.dataset("email_events"), count_job_events
    )
    update.replace("email_performance", compute_email_job_rates(jobs, totals))


def _make_incremental_daily_model(
    name: str,
    control_total: str,
    dataset_name: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Model:
    """Create a model that recomputes only changed days. Each day must depend only on the same day of ``table``."""

    def write(context: Context, update: Update) -> None:
        source = context.dataset(dataset_name)
        refresh_derived_table(
            update,
            name,
            DATE_LAYOUT,
            source,
            [table],
            lambda partitions: transform(source.read(table, partitions)),
        )

    return Model(name, write, (control_total,), needs=(dataset_name,))


def _build_nested_insights(pulls: DataFrame) -> DataFrame:
    return nest_breakdowns(latest_ads_from_raw(pulls))


LOADS = {
    "ad_server": [_make_event_load("ad_log", AD_EVENTS), _make_file_load(CAMPAIGNS)],
    "email": [
        _make_event_load("email_events", EMAIL_EVENTS),
        _make_file_load(JOB_FILES),
    ],
    "web": [
        Load(
            EVENTS,
            lambda context, dataset: load_shards(
                dataset, f"{context.data_dir}/{EVENTS}"
            ),
        )
    ],
    "ad_platforms": [
        Load(
            "ad_insights",
            lambda context, dataset: load_ad_records(
                dataset, context.table("ad_api_records")
            ),
        )
    ],
}
REPORTS = (
    Model(
        "ad_log_daily",
        _write_ad_log_daily,
        ("media_cost",),
        needs=("ad_log", CAMPAIGNS.name),
    ),
    Model(
        "email_performance",
        _write_email_performance,
        ("delivered",),
        needs=("email_events", JOB_FILES.name),
    ),
    _make_incremental_daily_model("web_daily", "users", EVENTS, EVENTS, daily_funnel),
    _make_incremental_daily_model(
        "ad_insights_daily_nested",
        "cost",
        "ad_insights",
        RAW_TABLE,
        _build_nested_insights,
    ),
)


def marketing_reporting_run(
    spark: SparkSession,
    input_folder: str,
    settings: Settings = DEFAULTS,
    run_name: str | None = None,
) -> DataFrame:
    """Load new and changed marketing files, shards and API records, then publish the four daily reports.

    Returns each report's row count and control total per day. The run is idempotent and safe to repeat or resume.
    """
    context = Context(spark, input_folder, settings)
    return union_all(
        _compute_control_totals(context, report)
        for report in publish_enabled_sources(context, LOADS, REPORTS, run_name)
    )


def _compute_control_totals(context: Context, report: Model) -> DataFrame:
    report_df = report.stored(context).withColumnRenamed("sched_date", "report_date")
    return report_df.groupBy(F.lit(report.name).alias("model"), "report_date").agg(
        F.count("*").alias("row_count"),
        sum_or_zero(*report.control_totals)
        .cast("decimal(38,9)")
        .alias("control_total"),
    )
