"""Customer service cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.plans.context import Context
from tallyhouse.plans.crm.records import with_related_fields
from tallyhouse.plans.replication.crm import crm_records, get_active_records
from tallyhouse.settings import DEFAULTS, Settings

# ID prefix that identifies a queue. A case owned by a queue is unassigned.
QUEUE_ID_PREFIX = "00G"


def enrich_cases(extracts: DataFrame, key_date: date) -> DataFrame:
    """Return active case records with account details and their age (if open) or resolution time (if closed)."""
    cases = get_active_records(extracts, "Case").drop("country")
    opened_on = utc_date("created_at")
    return with_related_fields(
        cases,
        extracts,
        "account_id",
        "Account",
        account_name="record_name",
        country="country",
    ).select(
        F.col("id").alias("case_id"),
        "account_name",
        "country",
        "priority",
        "status",
        "is_closed",
        F.col("owner_id").startswith(QUEUE_ID_PREFIX).alias("is_queued"),
        opened_on.alias("opened_on"),
        F.when(~F.col("is_closed"), F.datediff(F.lit(key_date), opened_on)).alias(
            "age_days"
        ),
        F.datediff(utc_date("closed_at"), opened_on).alias("resolution_days"),
    )


def case_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service case with its account, queue flag, and age or resolution time."""
    return enrich_cases(
        crm_records(Context(spark, data_dir, settings)), settings.key_date
    )


def summarize_cases(cases: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`enrich_cases` by priority, account country and month opened."""
    is_open = ~F.col("is_closed")
    is_queued = F.col("is_queued")
    return cases.groupBy(
        "priority", "country", month_start("opened_on").alias("month_start")
    ).agg(
        F.count("*").alias("case_count"),
        F.count_if(is_open).alias("open_count"),
        F.count_if("is_closed").alias("closed_count"),
        F.count_if(~is_queued).alias("assigned_count"),
        F.count_if(is_open & is_queued).alias("open_unassigned"),
        F.count_if(is_open & (F.col("status") == "Escalated")).alias("open_escalated"),
        sum_or_zero("age_days").alias("age_days"),
        sum_or_zero("resolution_days").alias("resolution_days"),
    )


def case_management(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report case backlog, escalations, age and resolution time by priority, country and month."""
    return summarize_cases(case_details(spark, data_dir, settings))
