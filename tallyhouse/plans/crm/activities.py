"""Sales activities (CRM tasks and calendar events) and their outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.plans.context import Context
from tallyhouse.plans.crm.records import (
    ACTIVITY_OBJECTS,
    opportunity_outcome,
    with_owner_name,
    with_related_fields,
)
from tallyhouse.plans.replication.crm import crm_records, get_active_records
from tallyhouse.settings import DEFAULTS, Settings


def union_activities(extracts: DataFrame, key_date: date) -> DataFrame:
    """Return active tasks and events in a common schema. Events have no status, so it is derived from their dates."""
    is_task = F.col("object_name") == "Task"
    as_of_date = F.lit(key_date)
    status = (
        F.when(is_task, F.col("status"))
        .when(F.col("end_date") < as_of_date, "Completed")
        .when(F.col("activity_date") > as_of_date, "Not Started")
        .otherwise("In Progress")
    )
    return get_active_records(extracts, *ACTIVITY_OBJECTS).select(
        F.col("id").alias("activity_id"),
        F.col("object_name").alias("activity_type"),
        status.alias("status"),
        F.when(is_task, F.col("priority")).otherwise("Normal").alias("priority"),
        F.when(is_task, F.col("activity_date"))
        .otherwise(F.col("end_date"))
        .alias("due_date"),
        "what_id",
        "who_id",
        "owner_id",
    )


def enrich_activities(extracts: DataFrame, key_date: date) -> DataFrame:
    """Enrich :func:`union_activities` output with each activity's related opportunity, lead and owner name."""
    activities = union_activities(extracts, key_date)
    activities = with_related_fields(
        activities,
        extracts,
        "what_id",
        "Opportunity",
        opportunity_id="id",
        opportunity_stage="status",
    )
    activities = with_related_fields(
        activities, extracts, "who_id", "Lead", lead_id="id", lead_status="status"
    )
    return with_owner_name(activities, extracts).drop("what_id", "who_id", "owner_id")


def sales_activities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all tasks and calendar events with their status, opportunity, lead and owner."""
    return enrich_activities(
        crm_records(Context(spark, data_dir, settings)), settings.key_date
    )


def summarize_activities_by_outcome(extracts: DataFrame, key_date: date) -> DataFrame:
    """Count opportunities, leads and their completed activities per owner and outcome.

    An activity is attributed to its opportunity if it has one, and otherwise to its lead.
    """
    completed = union_activities(extracts, key_date).filter(
        F.col("status") == "Completed"
    )
    activity_counts = completed.groupBy("what_id", "who_id").count()
    target_type = F.when(F.col("opportunity_id").isNotNull(), "Opportunity").otherwise(
        "Lead"
    )
    counts_by_target = (
        with_related_fields(
            activity_counts, extracts, "what_id", "Opportunity", opportunity_id="id"
        )
        .groupBy(
            F.coalesce("opportunity_id", "who_id").alias("id"),
            target_type.alias("object_name"),
        )
        .agg(F.sum("count").alias("activities"))
    )
    outcome = (
        F.when(F.col("object_name") == "Opportunity", opportunity_outcome())
        .when(F.col("is_converted"), "converted")
        .when(F.col("status") == "Unqualified", "unqualified")
    )
    return (
        get_active_records(extracts, "Opportunity", "Lead")
        .join(counts_by_target, ["id", "object_name"], "left")
        .groupBy(
            "object_name", "owner_id", fill_null(outcome, "other").alias("outcome")
        )
        .agg(
            F.count("*").alias("target_count"),
            F.count("activities").alias("touched_count"),
            sum_or_zero("activities").alias("activity_count"),
        )
    )


def activity_effectiveness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return completed activity counts for each owner's won, lost and open opportunities and leads."""
    return summarize_activities_by_outcome(
        crm_records(Context(spark, data_dir, settings)), settings.key_date
    )
