"""Web analytics: events, the purchase funnel, distinct users and sessions.

Distinct users are counted with a two-stage aggregation, first per user and then per group. Several ``count_distinct``
calls in one aggregate would expand every event once per call; this way a skewed user is reduced to one row per task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import MICROS_PER_SECOND, month_start, week_start
from tallyhouse.functions.lists import find_first_entry
from tallyhouse.functions.logic import explode_key_values, fill_null
from tallyhouse.functions.measures import safe_divide, sum_or_zero
from tallyhouse.functions.parsing import parse_compact_date
from tallyhouse.operators.changes import replace_by_key
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset, create_empty_df
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByValue, Layout
from tallyhouse.sources.shards import list_shards, read_shards
from tallyhouse.sources.tables import SCHEMAS, WEB_EVENT_EXPORT_SCHEMA

USER_COLUMN = "user_pseudo_id"
EVENTS = "web_events"
SHARD_KEY = ("property_id", "event_date")
NESTED_FIELDS = ("traffic_source", "geo", "ecommerce")

# Event parameters to extract as columns, mapped to their field in the value struct.
PARAMETERS = {
    "page_location": "string_value",
    "campaign": "string_value",
    "gclid": "string_value",
    "currency": "string_value",
    "ga_session_id": "int_value",
    "percent_scrolled": "int_value",
    "engagement_time_msec": "int_value",
    "campaign_id": "int_value",
}

# Report columns mapped to the event name they count, either as events or as distinct users.
FUNNEL_EVENTS = {
    "page_views": "page_view",
    "item_views": "view_item",
    "carts": "add_to_cart",
    "checkouts": "begin_checkout",
    "purchases": "purchase",
}
DAILY_USERS = {
    "viewers": "page_view",
    "clickers": "click",
    "buyers": "purchase",
    "engaged": "user_engagement",
}
FUNNEL_USERS = {
    "viewers": "page_view",
    "item_viewers": "view_item",
    "cart_users": "add_to_cart",
    "checkout_users": "begin_checkout",
    "buyers": "purchase",
}

PERIOD_STARTS = {"day": F.col, "week": week_start, "month": month_start}

# A sketch of 2^14 registers takes about 8 kB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

DATE_LAYOUT = Layout(ByValue("report_date"))


def parameter(name: str) -> Column:
    """Extract the value of the first event parameter with the given name."""
    return find_first_entry("event_params", "key", name)["value"][
        PARAMETERS[name]
    ].alias(name)


def is_event(name: str) -> Column:
    """Return whether the event name matches ``name`` exactly."""
    return F.col("event_name") == name


def report_date() -> Column:
    """Return the event date in the site's time zone."""
    return parse_compact_date("event_date").alias("report_date")


def parse_events(events: DataFrame) -> DataFrame:
    """Parse the dates and timestamps of exported events and extract :data:`PARAMETERS` as columns."""
    return events.select(
        "property_id",
        report_date(),
        F.timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        USER_COLUMN,
        fill_null("event_value_in_usd", 0.0).alias("value_usd"),
        *map(parameter, PARAMETERS),
        *NESTED_FIELDS,
    )


def load_shards(dataset: Dataset, export_folder: str) -> None:
    """Load new or changed shards, overwriting their existing rows. Shards deleted from the source are retained."""
    spark = dataset.spark
    loaded_shards = dataset.find("shards")
    shards = list_shards(spark, export_folder, *SHARD_KEY)
    if loaded_shards is not None:
        shards = shards.join(loaded_shards, [*SHARD_KEY, "version"], "left_anti")
    shards = materialize(shards)
    folders = [folder for (folder,) in shards.select(F.explode("folders")).collect()]
    changed_keys = shards.select("property_id", report_date())
    with dataset.update() as update:
        if loaded_shards is None:
            update.replace(
                EVENTS,
                parse_events(
                    create_empty_df(spark, StructType.fromDDL(SCHEMAS["web_events"]))
                ),
                DATE_LAYOUT,
            )
        if folders:
            partitions = DATE_LAYOUT.partitions_of(changed_keys)
            unchanged_events = update.read(EVENTS, partitions).join(
                changed_keys, changed_keys.columns, "left_anti"
            )
            events = parse_events(
                read_shards(spark, folders, WEB_EVENT_EXPORT_SCHEMA, *SHARD_KEY)
            )
            update.replace_partitions(
                EVENTS, events.unionByName(unchanged_events), DATE_LAYOUT, partitions
            )
            update.replace(
                "shards",
                replace_by_key(loaded_shards, shards.drop("folders"), SHARD_KEY),
            )


def web_events_load(
    spark: SparkSession, export_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all sites' daily export shards into one date-partitioned event table and return its non-nested columns."""
    dataset = Context(spark, export_folder, settings).dataset(EVENTS)
    load_shards(dataset, export_folder)
    return dataset.read(EVENTS).drop(*NESTED_FIELDS)


def daily_funnel(events: DataFrame) -> DataFrame:
    """Aggregate funnel counts, exact users, engagement and revenue by day, page, medium and country.

    Expects the output of :func:`parse_events`.
    """
    grain = ["property_id", "report_date", "page_location", "medium", "country"]
    counts = {
        name: F.count_if(is_event(event)) for name, event in FUNNEL_EVENTS.items()
    }
    sums = {
        "engagement_msec": sum_or_zero(
            "engagement_time_msec", is_event("user_engagement")
        ),
        "items_sold": sum_or_zero("ecommerce.total_item_quantity"),
        "revenue": sum_or_zero("ecommerce.purchase_revenue"),
    }
    grouped = events.groupBy(
        "property_id",
        "report_date",
        "page_location",
        "traffic_source.medium",
        "geo.country",
        USER_COLUMN,
    )
    per_user = grouped.agg(
        *(measure.alias(name) for name, measure in (counts | sums).items()),
        *_step_flags(DAILY_USERS),
    )
    daily = per_user.groupBy(*grain).agg(
        *(sum_or_zero(name).alias(name) for name in counts),
        *_step_user_counts(DAILY_USERS),
        *(sum_or_zero(name).alias(name) for name in sums),
    )
    return daily.withColumns(
        {
            "order_value": safe_divide("revenue", "purchases"),
            "item_price": safe_divide("revenue", "items_sold"),
            "purchases_per_buyer": safe_divide("purchases", "buyers"),
            "click_rate": safe_divide("clickers", "viewers"),
            "seconds_on_page": safe_divide("engagement_msec", "engaged") / 1000,
        }
    )


def web_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the daily web funnel per page, medium and country, partitioned by date."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "web_daily",
        daily_funnel(parse_events(context.table("web_events"))),
        DATE_LAYOUT,
    )


def count_period_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users per week and month, overall and at each funnel step."""
    grain = ["grain", "period_start", "property_id", "medium", "country"]
    user_events = events.select(
        "property_id",
        "traffic_source.medium",
        "geo.country",
        USER_COLUMN,
        "event_name",
        report_date(),
    )
    per_user = (
        user_events.select("*", _explode_periods("week", "month"))
        .groupBy(*grain, USER_COLUMN)
        .agg(*_step_flags(FUNNEL_USERS))
    )
    return per_user.groupBy(*grain).agg(*_step_user_counts(FUNNEL_USERS))


def web_period_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count weekly and monthly distinct users from raw events, since daily distinct counts are not additive."""
    return count_period_users(Context(spark, data_dir, settings).table("web_events"))


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and fixed-size HyperLogLog sketches of users and buyers per site and day."""
    user_hash = F.when(F.col(USER_COLUMN).isNotNull(), F.xxhash64(USER_COLUMN))
    sketches = events.groupBy("property_id", "event_date").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(user_hash, SKETCH_PRECISION).alias("users"),
        F.hll_sketch_agg(
            F.when(is_event("purchase"), user_hash), SKETCH_PRECISION
        ).alias("buyers"),
    )
    return sketches.select(
        "property_id", report_date(), "event_count", "users", "buyers"
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and buyers per day, week and month by merging :func:`daily_sketches`.

    An unmerged sketch uses an estimator that depends on row order. Unioning each sketch with itself leaves
    its registers unchanged but makes the estimate deterministic.
    """
    merged = {f"{name}_estimate": F.hll_union_agg(name) for name in ("users", "buyers")}
    estimates = (
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)
        for name, sketch in merged.items()
    )
    periods = sketches.select("*", _explode_periods(*PERIOD_STARTS)).groupBy(
        "grain", "period_start", "property_id"
    )
    return periods.agg(sum_or_zero("event_count").alias("event_count"), *estimates)


def web_period_users_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily user sketches and estimate distinct users per period without rescanning the events."""
    context = Context(spark, data_dir, settings)
    return estimate_users(
        context.publish(
            "web_user_sketches", daily_sketches(context.table("web_events"))
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate sessions by site, day and traffic source. Uses the site's session ID, not an inactivity timeout."""
    source_fields = {"source_name": "name", "medium": "medium", "source_site": "source"}
    grain = ["property_id", "event_date", *source_fields]
    duration_micros = F.max("event_timestamp") - F.min("event_timestamp")
    sessions = (
        events.withColumns(
            {
                name: F.col("traffic_source")[field]
                for name, field in source_fields.items()
            }
        )
        .groupBy(*grain, USER_COLUMN, parameter("ga_session_id"))
        .agg(
            F.floor(duration_micros / MICROS_PER_SECOND).alias("seconds"),
            F.count_if(is_event("page_view")).alias("views"),
        )
    )
    return sessions.groupBy("property_id", report_date(), *source_fields).agg(
        F.count("*").alias("sessions"),
        F.count_distinct(USER_COLUMN).alias("users"),
        sum_or_zero("seconds").alias("total_seconds"),
        sum_or_zero("views").alias("page_views"),
        safe_divide(sum_or_zero("seconds"), F.count("*")).alias("mean_seconds"),
        safe_divide(sum_or_zero("views"), F.count("*")).alias("views_per_session"),
    )


def web_session_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report session count, duration and page views per day and traffic source."""
    return summarize_sessions(Context(spark, data_dir, settings).table("web_events"))


def _explode_periods(*grains: str) -> Column:
    return explode_key_values(
        {grain: PERIOD_STARTS[grain]("report_date") for grain in grains},
        "grain",
        "period_start",
    )


def _step_flags(steps: Mapping[str, str]) -> list[Column]:
    return [F.bool_or(is_event(event)).alias(name) for name, event in steps.items()]


def _step_user_counts(steps: Mapping[str, str]) -> list[Column]:
    return [
        F.count(USER_COLUMN).alias("users"),
        *(
            F.count(F.when(F.col(name), F.col(USER_COLUMN))).alias(name)
            for name in steps
        ),
    ]
