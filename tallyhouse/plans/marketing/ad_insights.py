"""Daily advertising performance by campaign, ad group, ad and keyword."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import (
    deduplicate_by_field,
    null_to_empty_array,
    collect_sorted_structs,
    sum_entries,
)
from tallyhouse.functions.logic import explode_key_values, fill_null
from tallyhouse.functions.measures import percent, safe_divide, sum_or_zero
from tallyhouse.functions.money import CENTS_TYPE
from tallyhouse.functions.parsing import parse_json_object
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.operators.joins import join_lookup, filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.marketing.ad_records import (
    AD_METRICS,
    COST_MICROS,
    COUNT_FIELDS,
    DAILY_KEY,
    EXTRACT_ORDER_COLUMNS,
    UNKNOWN,
    ad_totals,
    daily_records,
    from_micros,
    latest_ads,
    latest_daily_records,
    latest_outcomes,
)
from tallyhouse.plans.marketing.targeting import (
    ADGROUP_KEY,
    KEYWORD,
    adgroup_criteria,
    list_audiences,
)
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.layout import ByValue, Layout
from tallyhouse.sources.mapping import Field

ENTITY_IDS = {"campaign": "campaign_id", "adgroup": "adgroup_id", "ad": "object_id"}
BREAKDOWNS = ("country", "placement")

ACTION_SCHEMA = "struct<action_type: string, action_reaction: string, value: string, `7d_click`: string>"
# Map each output column to the action type or reaction that it sums.
ACTION_TYPES = {
    "post_engagements": "post_engagement",
    "link_clicks": "link_click",
    "post_shares": "post",
    "post_comments": "comment",
    "video_views": "video_view",
    "page_likes": "like",
}
REACTIONS = {"likes": "like", "loves": "love"}
OUTCOME_METRICS = {
    "engagement": "post_engagements",
    "view": "video_views",
    "link_click": "link_clicks",
}

# Platforms whose own reports show an undefined ratio as 0.
ZERO_WHEN_UNDEFINED = ("video",)


def nest_breakdowns(ads: DataFrame) -> DataFrame:
    """Return one row per campaign, ad group or ad and day, with an array of totals for each of :data:`BREAKDOWNS`."""
    group_keys = ["grain", "platform", "entity_id", "report_date"]
    breakdown = F.col("breakdown")
    breakdown_totals = (
        ads.select("*", explode_key_values(ENTITY_IDS, "grain", "entity_id"))
        .filter(F.col("entity_id").isNotNull())
        .select(
            "*",
            explode_key_values(
                {name: fill_null(name, UNKNOWN) for name in BREAKDOWNS},
                "breakdown",
                "label",
            ),
        )
        .groupBy(*group_keys, "breakdown", "label")
        .agg(*ad_totals())
    )
    breakdown_arrays = (
        collect_sorted_structs("label", *AD_METRICS, where=breakdown == name).alias(
            f"by_{name}"
        )
        for name in BREAKDOWNS
    )
    return breakdown_totals.groupBy(*group_keys).agg(
        *ad_totals(where=breakdown == BREAKDOWNS[0]), *breakdown_arrays
    )


def ad_insights_daily_nested(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily totals of campaigns, ad groups and ads with nested country and placement breakdowns."""
    context = Context(spark, data_dir, settings)
    nested = nest_breakdowns(latest_ads(context.table("ad_api_records")))
    return context.publish(
        "ad_insights_daily_nested", nested, Layout(ByValue("report_date"))
    )


def keyword_statistics(records: DataFrame) -> DataFrame:
    """Aggregate daily metrics for the criteria listed as keywords in their ad group's latest settings."""
    criterion_key = [*ADGROUP_KEY, "criterion_id"]
    keywords = (
        adgroup_criteria(records)
        .select(
            *ADGROUP_KEY, F.inline(deduplicate_by_field("criteria", "criterion_id"))
        )
        .filter(F.col("type") == KEYWORD)
        .select(
            *criterion_key,
            F.col("text").alias("keyword"),
            F.col("status").alias("keyword_status"),
        )
    )
    daily_totals = (
        latest_daily_records(records, "criterion", (*COUNT_FIELDS, COST_MICROS))
        .withColumns(
            {"criterion_id": F.col("object_id"), "cost": from_micros("cost_micros")}
        )
        .groupBy(*criterion_key, "report_date")
        .agg(*ad_totals())
    )
    joined = join_lookup(daily_totals, keywords, criterion_key, "inner")
    return joined.select(
        *criterion_key,
        "report_date",
        "keyword",
        "keyword_status",
        "impressions",
        "clicks",
        "cost",
    )


def keyword_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return impressions, clicks and cost per search keyword and day."""
    return keyword_statistics(
        Context(spark, data_dir, settings).table("ad_api_records")
    )


def with_action_totals(ads: DataFrame) -> DataFrame:
    """Add the payload's ``actions`` as typed structs, and their totals by type and by reaction."""

    def cast_action(action: Column) -> Column:
        return F.struct(
            action["action_type"].alias("action_type"),
            action["action_reaction"].alias("action_reaction"),
            action["value"].try_cast("long").alias("amount"),
            action["7d_click"].try_cast("long").alias("click_7d"),
        )

    def sum_actions(**filters: str | None) -> Column:
        def get_matching_amount(action: Column) -> Column:
            matches = reduce(
                and_,
                (action[field].eqNullSafe(value) for field, value in filters.items()),
            )
            return F.when(matches, action["amount"])

        return fill_null(sum_entries("actions", get_matching_amount, "long"), 0)

    actions = null_to_empty_array(
        F.transform(
            parse_json_object("payload", f"actions array<{ACTION_SCHEMA}>")["actions"],
            cast_action,
        )
    )
    return ads.withColumn("actions", actions).select(
        "*",
        *(
            sum_actions(action_type=action_type).alias(name)
            for name, action_type in ACTION_TYPES.items()
        ),
        sum_actions(action_type="post_reaction", action_reaction=None).alias(
            "post_reactions"
        ),
        *(
            sum_actions(action_reaction=reaction).alias(name)
            for name, reaction in REACTIONS.items()
        ),
    )


def ad_action_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily action totals for each ad: engagements, link clicks, shares, comments, views and reactions."""
    ads = daily_records(
        Context(spark, data_dir, settings).table("ad_api_records"), "ad"
    )
    return with_action_totals(
        get_latest_records(ads, DAILY_KEY, EXTRACT_ORDER_COLUMNS).select(
            "record_id", "payload"
        )
    ).drop("payload")


def engagement_ratios(ads: DataFrame) -> DataFrame:
    """Aggregate :func:`with_action_totals` output by campaign, day and currency, with each outcome's rate and cost."""
    outcome_sums = (
        sum_or_zero(metric).alias(metric) for metric in OUTCOME_METRICS.values()
    )
    daily_totals = ads.groupBy(
        "platform", "campaign_id", "report_date", "currency"
    ).agg(*ad_totals(), *outcome_sums)
    rates = {
        f"{outcome}_rate": percent(metric, "impressions")
        for outcome, metric in OUTCOME_METRICS.items()
    }
    costs = {
        f"cost_per_{outcome}": safe_divide("cost", metric)
        for outcome, metric in OUTCOME_METRICS.items()
    }
    return _with_ratios(daily_totals, rates | costs)


def campaign_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each campaign's daily engagement, video view and link click rates, with the cost per action."""
    return engagement_ratios(
        with_action_totals(
            latest_ads(Context(spark, data_dir, settings).table("ad_api_records"))
        )
    )


def media_ratios(records: DataFrame) -> DataFrame:
    """Aggregate ad metrics by ad group, day and country, and compute ratios from the totals.

    Reach counts unique users, who may see several ads, so it is taken from the ad group's own report and never summed.
    """
    grain = [*ADGROUP_KEY, "report_date", "country"]
    reach = (
        latest_daily_records(
            records, "reach", [Field("metrics.reach", "reach", "long")]
        )
        .withColumn("adgroup_id", F.col("object_id"))
        .groupBy(*grain)
        .agg(F.max("reach").alias("reach"))
    )
    ratios = {
        "click_through_rate": percent("clicks", "impressions"),
        "cost_per_click": safe_divide("cost", "clicks"),
        "cost_per_thousand": safe_divide(F.col("cost") * 1000, "impressions"),
        "frequency": safe_divide("impressions", "reach"),
    }
    totals = join_lookup(
        latest_ads(records).groupBy(*grain).agg(*ad_totals()),
        reach,
        grain,
        "inner",
        match_nulls=True,
    )
    return _with_ratios(totals, ratios)


def adgroup_media_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return click-through rate, cost per click, cost per thousand and frequency per ad group, day and country."""
    return media_ratios(Context(spark, data_dir, settings).table("ad_api_records"))


def placement_ratios(
    ads: DataFrame, outcomes: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Aggregate :func:`with_action_totals` output by ad group, placement and day, then add outcomes and ratios."""
    grain = [*ADGROUP_KEY, "placement", "report_date"]
    count_columns = ["post_engagements", "link_clicks"]
    daily_totals = (
        filter_not_null(ads, ["adgroup_id"])
        .groupBy(*grain)
        .agg(*ad_totals(), *(sum_or_zero(c).alias(c) for c in count_columns))
    )
    with_outcomes = join_lookup(
        daily_totals,
        outcomes.select(*grain, "reach", "completed_views"),
        grain,
        match_nulls=True,
    )
    audience_names = F.array_join(
        F.sort_array(F.array_distinct("audiences.audience_name")), " | "
    )
    with_audiences = join_lookup(
        with_outcomes,
        audiences.select(*ADGROUP_KEY, audience_names.alias("audience_names")),
        ADGROUP_KEY,
    )
    ratios = {
        "frequency": safe_divide("impressions", "reach"),
        "view_through_rate": percent("completed_views", "impressions"),
        "link_click_rate": percent("link_clicks", "impressions"),
        "engagement_rate": percent("post_engagements", "reach"),
        "cost_per_completed_view": safe_divide("cost", "completed_views"),
        "cost_per_engagement": safe_divide("cost", "post_engagements"),
        "cost_per_thousand": safe_divide(F.col("cost") * 1000, "impressions"),
        "cost_per_thousand_reached": safe_divide(F.col("cost") * 1000, "reach"),
    }
    metrics = with_audiences.select(
        *grain,
        "audience_names",
        "impressions",
        "cost",
        *count_columns,
        "reach",
        "completed_views",
    )
    return _with_ratios(
        metrics.fillna({"audience_names": "", "reach": 0, "completed_views": 0}), ratios
    )


def placement_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily reach and view, engagement and cost ratios per ad group and placement, with audience names."""
    context = Context(spark, data_dir, settings)
    records = context.table("ad_api_records")
    outcomes = latest_outcomes(context.table("ad_outcomes"), "placement")
    return placement_ratios(
        with_action_totals(latest_ads(records)), outcomes, list_audiences(records)
    )


def conversion_ratios(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate ad metrics by campaign and day, then add reach, conversions, conversion cost and their ratios."""
    grain = ["platform", "campaign_id", "report_date"]
    outcome_totals = outcomes.select(
        *grain,
        "reach",
        "completed_views",
        sum_entries("conversions", lambda entry: entry["quantity"], "long").alias(
            "conversions"
        ),
        sum_entries(
            "conversions",
            lambda entry: entry["quantity"] * entry["unit_cost"],
            CENTS_TYPE,
        ).alias("conversion_cost"),
    )
    daily_totals = (
        filter_not_null(ads, ["campaign_id"])
        .groupBy(*grain)
        .agg(*ad_totals())
        .join(outcome_totals, grain, "left")
    )
    ratios = {
        "frequency": safe_divide("impressions", "reach"),
        "view_through_rate": percent("completed_views", "impressions"),
        "conversion_rate": percent("conversions", "clicks"),
        "cost_per_conversion": safe_divide("conversion_cost", "conversions"),
        "cost_per_thousand_reached": safe_divide(F.col("cost") * 1000, "reach"),
    }
    return _with_ratios(
        daily_totals.fillna(0, outcome_totals.drop(*grain).columns), ratios
    )


def campaign_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each campaign's daily reach, completed views and conversions, with their rates and costs."""
    context = Context(spark, data_dir, settings)
    outcomes = latest_outcomes(context.table("ad_outcomes"), "campaign")
    return conversion_ratios(latest_ads(context.table("ad_api_records")), outcomes)


def _with_ratios(totals: DataFrame, ratios: dict[str, Column]) -> DataFrame:
    fallback = F.when(F.col("platform").isin(*ZERO_WHEN_UNDEFINED), 0.0)
    return totals.withColumns(
        {name: F.coalesce(ratio, fallback) for name, ratio in ratios.items()}
    )
