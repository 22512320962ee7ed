"""Ad group targeting: audiences, keywords and their text descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import null_to_empty_array, collect_sorted_structs
from tallyhouse.functions.logic import holds
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.parsing import parse_json_object, parse_value
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.marketing.ad_records import (
    COUNT_FIELDS,
    latest_daily_records,
    latest_settings,
)
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.mapping import Field, extract_json_fields

ADGROUP_KEY = ("platform", "adgroup_id")
KEYWORD, AUDIENCE = "KEYWORD", "AUDIENCE"

CRITERIA_SCHEMA = "criteria array<struct<id: string, type: string, text: string, negative: string, status: string>>"
NAMED_IDS_SCHEMA = "array<struct<id: string, name: string>>"
TARGETING_SCHEMA = f"targeting struct<flexible_spec: array<struct<interests: {NAMED_IDS_SCHEMA}>>, custom_audiences: {NAMED_IDS_SCHEMA}>"
AUDIENCE_FIELDS = (
    Field("subtype", "declared"),
    Field("lookalike_spec", "lookalike_spec"),
)


def adgroup_settings(records: DataFrame, schema: str) -> DataFrame:
    """Return one row per ad group, with its latest payload parsed into a ``settings`` struct using ``schema``."""
    settings = parse_json_object("payload", schema).alias("settings")
    return latest_settings(records, "adgroup").select(
        "platform", F.col("object_id").alias("adgroup_id"), settings
    )


def adgroup_criteria(records: DataFrame) -> DataFrame:
    """Return one row per ad group with its typed ``criteria`` array."""

    def cast_criterion(entry: Column) -> Column:
        entry = entry.withField("negative", parse_value(entry["negative"], "boolean"))
        return entry.withField("criterion_id", entry["id"].try_cast("long"))

    criteria = F.transform("settings.criteria", cast_criterion).alias("criteria")
    return adgroup_settings(records, CRITERIA_SCHEMA).select(*ADGROUP_KEY, criteria)


def list_audiences(records: DataFrame) -> DataFrame:
    """Return each ad group's interests followed by its custom audiences, preserving their order in the settings."""
    declared_subtype = F.col("declared")
    has_lookalike_spec = F.col("lookalike_spec").isNotNull()
    subtype = F.when(
        declared_subtype.isin("CUSTOM", "ENGAGEMENT") & ~has_lookalike_spec, "CUSTOM"
    )
    subtype = subtype.when(
        (declared_subtype == "LOOKALIKE") & has_lookalike_spec, "LOOKALIKE"
    )
    subtype_lookup = extract_json_fields(
        latest_settings(records, "audience"), "payload", AUDIENCE_FIELDS
    )
    subtype_lookup = subtype_lookup.select(
        "platform", F.col("object_id").alias("audience_id"), subtype.alias("subtype")
    )

    interests = null_to_empty_array(
        F.flatten(F.array_compact("settings.targeting.flexible_spec.interests"))
    )
    all_entries = F.concat(
        interests, null_to_empty_array("settings.targeting.custom_audiences")
    )
    entries = (
        adgroup_settings(records, TARGETING_SCHEMA)
        .select(
            *ADGROUP_KEY,
            F.size(interests).alias("interests"),
            F.posexplode_outer(all_entries).alias("index", "entry"),
        )
        .withColumn("audience_id", F.col("entry.id").try_cast("long"))
    )
    audience = F.struct(
        "audience_id",
        F.col("entry.name").alias("audience_name"),
        F.when(F.col("index") < F.col("interests"), "INTERESTS")
        .otherwise(F.col("subtype"))
        .alias("subtype"),
    )
    sorted_entries = collect_sorted_structs(
        "index", audience.alias("audience"), where=F.col("index").isNotNull()
    )
    return (
        join_lookup(entries, subtype_lookup, ["platform", "audience_id"])
        .groupBy(*ADGROUP_KEY)
        .agg(
            F.count("index").cast("int").alias("audience_count"),
            sorted_entries["audience"].alias("audiences"),
        )
    )


def targeting_audiences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad group's interest, custom and lookalike audiences as a single array."""
    return list_audiences(Context(spark, data_dir, settings).table("ad_api_records"))


def build_targeting_texts(records: DataFrame) -> DataFrame:
    """Build each ad group's positive and negative targeting texts from its enabled criteria.

    Audiences are included with the keywords only if they account for all of the ad group's impressions.
    Otherwise they are observation-only and do not reflect its targeting.
    """
    adgroups = adgroup_criteria(records)
    audience_ids = F.array_distinct(
        _filter_by_type("criteria", AUDIENCE)["criterion_id"]
    )
    audiences = adgroups.select(
        *ADGROUP_KEY,
        F.explode(audience_ids).alias("object_id"),
        F.lit(True).alias("is_audience"),
    )
    audience_impressions = sum_or_zero("impressions", F.col("is_audience"))
    targeting_flags = (
        join_lookup(
            latest_daily_records(records, "criterion", COUNT_FIELDS),
            audiences,
            [*ADGROUP_KEY, "object_id"],
        )
        .groupBy(*ADGROUP_KEY)
        .agg(
            (
                (audience_impressions > 0)
                & (audience_impressions == sum_or_zero("impressions"))
            ).alias("audience_targeted")
        )
    )

    is_audience_targeted = holds("audience_targeted")
    candidate_criteria = F.concat(
        _filter_by_type("criteria", KEYWORD),
        null_to_empty_array(
            F.when(is_audience_targeted, _filter_by_type("criteria", AUDIENCE))
        ),
    )
    enabled_criteria = F.filter(
        candidate_criteria,
        lambda entry: (entry["status"] == "ENABLED")
        & (entry["negative"] == F.col("negative")),
    )
    phrases = F.transform(
        enabled_criteria["text"],
        lambda text: F.replace(F.btrim(text, F.lit("/")), F.lit("/"), F.lit(", ")),
    )
    return (
        adgroups.join(targeting_flags, list(ADGROUP_KEY), "left")
        .withColumn("negative", F.explode(F.lit([False, True])))
        .select(
            *ADGROUP_KEY,
            "negative",
            is_audience_targeted.alias("audience_targeted"),
            F.array_compact(phrases).alias("phrases"),
        )
        .filter(F.size("phrases") > 0)
        .withColumns(
            {
                "criteria_count": F.size("phrases"),
                "group_text": F.array_join("phrases", ". "),
            }
        )
        .drop("phrases")
    )


def targeting_texts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad group's positive and negative targeting texts for product matching."""
    return build_targeting_texts(
        Context(spark, data_dir, settings).table("ad_api_records")
    )


def _filter_by_type(criteria_column: str, criterion_type: str) -> Column:
    return F.filter(criteria_column, lambda entry: entry["type"] == criterion_type)
