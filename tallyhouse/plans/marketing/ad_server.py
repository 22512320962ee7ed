"""Load and aggregate the ad server's impression, click and conversion logs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.measures import percent, sum_or_zero
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.marketing.event_files import EventFeed
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByValue, Layout
from tallyhouse.sources.delimited import ARRIVAL_ORDER
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.mapping import Field

VIEW = "VIEW"
CLICK = "CLICK"
CONVERSION = "CONVERSION"
EVENT_KEY = ("event_type", "account_id", "campaign_id", "ad_id", "impression_id")
DAILY_GRAIN = ("report_date", "campaign_id", "ad_id", "device", "country")

AD_LOG_FIELDS = (
    Field("Event Time", "event_micros", "long"),
    Field("Event Type", "event_type"),
    Field("Event Sub-Type", "sub_type"),
    Field("Impression ID", "impression_id"),
    Field("Campaign ID", "campaign_id", "long"),
    Field("Ad ID", "ad_id", "long"),
    Field("Country Code", "country"),
    Field("Device Type", "device"),
    Field("URL", "url"),
    Field("Viewable Impressions", "viewable", "long"),
    Field("Eligible Impressions", "eligible", "long"),
    Field("Media Cost", "media_cost", "long"),
)
CAMPAIGNS = CsvFeed(
    "ad_campaign",
    (Field("Campaign ID", "campaign_id", "long"), Field("Campaign", "campaign_name")),
)


def identify_ad_events(records: DataFrame) -> DataFrame:
    """Add the account ID (only available in the file name) and the event time; drop records with an incomplete key."""
    account_id = F.regexp_extract("file_name", r"account(\d+)", 1).try_cast("long")
    keyed_records = records.withColumns(
        {"account_id": account_id, "event_time": F.timestamp_micros("event_micros")}
    )
    return keyed_records.dropna(subset=EVENT_KEY)


AD_EVENTS = EventFeed(
    feed=CsvFeed("ad_log", AD_LOG_FIELDS, file_pattern="*account*"),
    identify=identify_ad_events,
    keys=EVENT_KEY,
    order=("event_micros", *ARRIVAL_ORDER),
    tables={VIEW: "impressions", CLICK: "clicks", CONVERSION: "conversions"},
    numbered_by="campaign_id",
)


def ad_log_load(
    spark: SparkSession, drop_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new and changed log files into the impression, click and conversion tables, and return all events."""
    dataset = Context(spark, drop_folder, settings).dataset("ad_log")
    events = AD_EVENTS.load(dataset, drop_folder)
    detail_columns = [
        "event_time",
        "sub_type",
        "country",
        "url",
        "media_cost",
        "file_name",
    ]
    return events.select(
        "account_id",
        "event_type",
        "campaign_id",
        "ad_id",
        "impression_id",
        *detail_columns
    )


def daily_ad_events(events: DataFrame) -> DataFrame:
    """Aggregate events by UTC day, campaign, ad, device and country."""
    is_view = F.col("event_type") == VIEW
    is_conversion = F.col("event_type") == CONVERSION
    measures = {
        "viewable": sum_or_zero("viewable", is_view),
        "billable": sum_or_zero("eligible", is_view),
        "clicks": F.count_if(F.col("event_type") == CLICK),
        "post_click": F.count_if(is_conversion & (F.col("sub_type") == "POSTCLICK")),
        "post_view": F.count_if(is_conversion & (F.col("sub_type") == "POSTVIEW")),
        "media_cost": _total_cost(F.col("media_cost")),
    }
    grouped = events.withColumn("report_date", utc_date("event_time")).groupBy(
        *DAILY_GRAIN
    )
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def join_campaign_names(daily_totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join the latest campaign names onto :func:`daily_ad_events` output, dropping rows with no matching campaign."""
    names = get_latest_records(campaigns, ["campaign_id"], ARRIVAL_ORDER).select(
        "campaign_id", "campaign_name"
    )
    measures = daily_totals.drop(*DAILY_GRAIN).columns
    return join_lookup(daily_totals, names, ["campaign_id"], "inner").select(
        *DAILY_GRAIN, "campaign_name", *measures
    )


def ad_log_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily viewable and billable impressions, clicks, conversions and media cost, partitioned by date."""
    context = Context(spark, data_dir, settings)
    lines = context.table("feed_lines")
    daily_totals = join_campaign_names(
        daily_ad_events(AD_EVENTS.events(lines)), CAMPAIGNS.records(lines)
    )
    return context.publish("ad_log_daily", daily_totals, Layout(ByValue("report_date")))


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Aggregate click-view pairs that share an impression ID by the click's day, campaign, ad and country.

    To avoid a many-to-many join, views are pre-aggregated per impression and each click is weighted by the view count.
    """
    views = (
        events.filter(F.col("event_type") == VIEW)
        .groupBy("impression_id")
        .agg(F.count("*").alias("views"), sum_or_zero("viewable").alias("viewable"))
    )
    clicks = events.filter(F.col("event_type") == CLICK).drop("viewable")
    return (
        join_lookup(clicks, views, ["impression_id"], "inner")
        .groupBy(
            utc_date("event_time").alias("report_date"),
            "campaign_id",
            "ad_id",
            "country",
        )
        .agg(
            sum_or_zero("views").alias("clicks"),
            sum_or_zero("viewable").alias("viewable"),
            _total_cost(
                F.col("media_cost").cast("decimal(19,0)") * F.col("views")
            ).alias("click_cost"),
        )
        .withColumn("click_through_rate", fill_null(percent("clicks", "viewable"), 0.0))
    )


def click_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute clicks to impressions and compute cost and click-through rate. Unclicked impressions are excluded."""
    events = AD_EVENTS.events(Context(spark, data_dir, settings).table("feed_lines"))
    return attribute_clicks(
        materialize(
            events.select(*EVENT_KEY, "event_time", "country", "viewable", "media_cost")
        )
    )


def _total_cost(cost_nanos: Column) -> Column:
    """Sum costs logged in nanos (billionths) and convert to currency units, using decimals to avoid 64-bit overflow."""
    total_nanos = sum_or_zero(cost_nanos.cast("decimal(28,0)")).cast("decimal(28,0)")
    return (total_nanos * F.lit(Decimal("1e-9"))).cast("decimal(28,9)")
