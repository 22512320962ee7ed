"""Parse records extracted from the advertising platforms' APIs and deduplicate restated days."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.lists import sum_entries
from tallyhouse.functions.measures import sum_or_zero, total_amount
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.changes import (
    get_latest_records,
    get_latest_records_with_ties,
    upsert_latest,
)
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByValue, Layout
from tallyhouse.sources.mapping import (
    Field,
    cast_fields,
    extract_json_fields,
    nest_json_fields,
)

OBJECT_KEY = ("platform", "object_id")
DAILY_KEY = (*OBJECT_KEY, "report_date", "country", "placement")
EXTRACT_ORDER_COLUMNS = ("recordstamp", "record_id")
UNKNOWN = "UNKNOWN"
RAW_TABLE = "raw"

# Key columns for each outcome grain, and the percentage of a video at which a view counts as completed.
OUTCOME_KEYS = {"campaign": ("campaign_id",), "placement": ("adgroup_id", "placement")}
COMPLETED_VIEW_PERCENT = 95

# Additive ad metrics.
AD_METRICS = ("impressions", "clicks", "cost")

COUNT_FIELDS = (
    Field("metrics.impressions", "impressions", "long"),
    Field("metrics.clicks", "clicks", "long"),
)
COST_MICROS = Field("metrics.cost_micros", "cost_micros", "long")
AD_FIELDS = (
    Field("campaign.name", "campaign_name"),
    Field("ad_group.name", "adgroup_name"),
    Field("ad.name", "ad_name"),
    Field("currency", "currency"),
    *COUNT_FIELDS,
    Field("metrics.spend", "spend", AMOUNT_TYPE),
    COST_MICROS,
)
ACTIONS = Field("actions", "actions")
CRITERION_FIELDS = (
    *COUNT_FIELDS,
    COST_MICROS,
    Field("quality.score", "quality_score", "long"),
    Field("quality.page.rating", "page_rating"),
)

# Restatement windows, in days, for platforms that revise their data for longer than the default.
PLATFORM_RESTATEMENT_DAYS = {"social": 28}
DEFAULT_RESTATEMENT_DAYS = 3
MAX_LOOKBACK_DAYS = 366


def daily_records(records: DataFrame, report: str) -> DataFrame:
    """Return all records of a daily report that have a non-null object ID and report date."""
    return filter_not_null(
        records.filter(F.col("report") == report), ["object_id", "report_date"]
    )


def latest_daily_records(
    records: DataFrame, report: str, fields: Sequence[Field]
) -> DataFrame:
    """Return the latest record per :data:`DAILY_KEY`. Payloads are parsed first to avoid shuffling them."""
    parsed = cast_fields(
        extract_json_fields(daily_records(records, report), "payload", fields), fields
    )
    return get_latest_records(parsed, DAILY_KEY, EXTRACT_ORDER_COLUMNS)


def latest_settings(records: DataFrame, report: str) -> DataFrame:
    """Return the latest record per object from a settings (non-daily) report."""
    return get_latest_records(
        filter_not_null(records.filter(F.col("report") == report), ["object_id"]),
        OBJECT_KEY,
        EXTRACT_ORDER_COLUMNS,
    )


def from_micros(column: str) -> Column:
    """Convert an amount from micros (millionths) to currency units."""
    return (F.col(column).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast(
        AMOUNT_TYPE
    )


def with_cost(ads: DataFrame) -> DataFrame:
    """Add ``cost``, which some platforms report in currency units and others in micros."""
    return ads.withColumn("cost", F.coalesce("spend", from_micros("cost_micros"))).drop(
        "spend", "cost_micros"
    )


def latest_ads(records: DataFrame) -> DataFrame:
    """Return the latest version of the daily metrics for every ad on every platform."""
    return with_cost(latest_daily_records(records, "ad", AD_FIELDS))


def ad_totals(where: Column | None = None) -> list[Column]:
    """Return aggregate expressions that sum the :data:`AD_METRICS`."""
    counts = [
        sum_or_zero(name, where).alias(name) for name in ("impressions", "clicks")
    ]
    return [*counts, total_amount("cost", where).alias("cost")]


def load_ad_records(dataset: Dataset, records: DataFrame, strict: bool = False) -> None:
    """Append new records, including late-arriving ones, to the raw table and upsert them into ``ad_insights``.

    New records are detected by ID alone. Payloads are read afterwards, from the earliest new ``recordstamp`` onward.
    """
    incoming = daily_records(records, "ad")
    if RAW_TABLE in dataset.tables:
        new_keys = materialize(
            incoming.select(*EXTRACT_ORDER_COLUMNS).join(
                dataset.read(RAW_TABLE), "record_id", "left_anti"
            )
        )
        min_recordstamp_micros = new_keys.agg(
            F.unix_micros(F.min("recordstamp"))
        ).first()[0]
        if min_recordstamp_micros is None:
            return
        recent = incoming.filter(
            F.col("recordstamp") >= F.timestamp_micros(F.lit(min_recordstamp_micros))
        )
        incoming = recent.join(new_keys, "record_id", "left_semi")
    layout = Layout(ByValue("report_date"))
    extracted = extract_json_fields(incoming, "payload", (*AD_FIELDS, ACTIONS))
    with dataset.update() as update:
        raw = update.append(RAW_TABLE, extracted.drop("payload"), layout)
        parsed = with_cost(cast_fields(raw, AD_FIELDS, strict=strict)).fillna(
            UNKNOWN, ["country", "placement"]
        )
        update.merge(
            "ad_insights",
            parsed,
            layout,
            partial(upsert_latest, keys=DAILY_KEY, order=EXTRACT_ORDER_COLUMNS),
        )


def latest_ads_from_raw(raw: DataFrame) -> DataFrame:
    """Compute :func:`latest_ads` from the raw table written by :func:`load_ad_records`, without reparsing payloads."""
    return with_cost(
        get_latest_records(
            cast_fields(raw, AD_FIELDS), DAILY_KEY, EXTRACT_ORDER_COLUMNS
        )
    )


def latest_outcomes(outcomes: DataFrame, grain: str) -> DataFrame:
    """Return the latest outcome per day at the given ``grain`` (campaign or placement), with ``completed_views``."""
    entity_keys = OUTCOME_KEYS[grain]
    valid_outcomes = filter_not_null(
        outcomes.filter(F.col("grain") == grain), [entity_keys[0], "report_date"]
    )
    completed_views = sum_entries(
        "watched",
        lambda entry: F.when(
            entry["progress"] == COMPLETED_VIEW_PERCENT, entry["views"]
        ),
        "long",
    )
    dedup_keys = ["platform", *entity_keys, "report_date"]
    return get_latest_records(
        valid_outcomes.withColumn("completed_views", completed_views),
        dedup_keys,
        ["recordstamp", "outcome_id"],
    )


def ad_insights_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Upsert one typed row per ad, day, country and placement, rewriting only the affected date partitions.

    In ``strict`` mode, a value that cannot be cast to its type fails the load instead of becoming null.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("ad_insights")
    load_ad_records(dataset, context.table("ad_api_records"), strict)
    value_columns = [
        "campaign_id",
        "campaign_name",
        "currency",
        "impressions",
        "clicks",
        "cost",
        "recordstamp",
    ]
    return (
        dataset.read("ad_insights")
        .select(*DAILY_KEY, *value_columns)
        .withColumnRenamed("object_id", "ad_id")
    )


def nest_criterion_stats(records: DataFrame) -> DataFrame:
    """Return all rows of the latest extract per criterion and day, with payloads parsed into typed nested structs."""
    latest = get_latest_records_with_ties(
        daily_records(records, "criterion"), [*OBJECT_KEY, "report_date"], "recordstamp"
    )
    nested = nest_json_fields(latest, "payload", CRITERION_FIELDS).withColumnRenamed(
        "object_id", "criterion_id"
    )
    return nested.select(
        "record_id", "platform", "criterion_id", "report_date", "metrics", "quality"
    )


def criterion_stats_nested(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily metrics and quality ratings of search criteria, in the nested schema of the platform's API."""
    return nest_criterion_stats(
        Context(spark, data_dir, settings).table("ad_api_records")
    )


def reload_ranges(
    records: DataFrame, end_date: date, platform_restatement_days: Mapping[str, int]
) -> DataFrame:
    """Return each campaign's date range up to ``end_date`` that is missing or may have been restated since extraction.

    For platforms in ``platform_restatement_days``, dates that were already final at the last extract are excluded.
    """
    lookback_days = F.lit(DEFAULT_RESTATEMENT_DAYS)
    for platform, days in platform_restatement_days.items():
        platform_lookback = F.greatest(
            F.least(days + F.datediff("last_report", "last_load"), F.lit(days)),
            F.lit(-1),
        )
        lookback_days = F.when(
            F.col("platform") == platform, platform_lookback
        ).otherwise(lookback_days)
    min_date = F.lit(end_date - timedelta(days=MAX_LOOKBACK_DAYS))
    return (
        filter_not_null(records, ["campaign_id"])
        .groupBy("platform", "campaign_id")
        .agg(
            F.max("report_date").alias("last_report"),
            utc_date(F.max("recordstamp")).alias("last_load"),
        )
        .withColumns(
            {
                "load_from": F.greatest(
                    F.date_sub("last_report", lookback_days), min_date
                ),
                "load_to": F.lit(end_date),
            }
        )
        .withColumn(
            "day_count", F.greatest(F.datediff("load_to", "load_from") + 1, F.lit(0))
        )
    )


def ad_reload_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date range that the next extraction must request for each campaign."""
    records = Context(spark, data_dir, settings).table("ad_api_records")
    return reload_ranges(records, settings.yesterday, PLATFORM_RESTATEMENT_DAYS)
