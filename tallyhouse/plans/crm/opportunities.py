"""Sales opportunities with amounts converted to the group currency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import converted
from tallyhouse.plans.context import Context
from tallyhouse.plans.crm.records import (
    opportunity_outcome,
    with_owner_name,
    with_related_fields,
)
from tallyhouse.plans.dimensions.rates import corporate_exchange_rates
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.replication.crm import crm_records, get_active_records
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings

OUTCOMES = ("open", "won", "lost")


def enrich_opportunities(extracts: DataFrame, lookups: Lookups) -> DataFrame:
    """Add owner, account and outcome to active opportunity records, and convert amounts at the close date's rate."""
    settings = lookups.settings
    opportunities = with_owner_name(
        get_active_records(extracts, "Opportunity").drop("industry"), extracts
    )
    opportunities = with_related_fields(
        opportunities,
        extracts,
        "account_id",
        "Account",
        account_name="record_name",
        industry="industry",
    )
    with_rates = lookups.with_rate(
        opportunities,
        F.lit(settings.corporate_currency),
        "close_date",
        settings.group_currency,
    )
    return with_rates.select(
        F.col("id").alias("opportunity_id"),
        "owner_id",
        "owner_name",
        "account_name",
        "industry",
        F.col("status").alias("stage"),
        opportunity_outcome().alias("outcome"),
        "close_date",
        converted("amount").alias("total_value"),
        (converted("amount") * F.col("probability") / 100).alias("expected_value"),
    )


def opportunity_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each opportunity with its total and probability-weighted value."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "opportunity_details",
        enrich_opportunities(crm_records(context), context.lookups),
    )


def summarize_opportunities(details: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`enrich_opportunities` by owner, account industry and close month."""
    grouped = details.groupBy(
        "owner_id",
        "industry",
        month_start("close_date").alias("close_month"),
        "owner_name",
    )
    return grouped.agg(
        F.count("*").alias("total_count"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in OUTCOMES
        ),
        *(
            sum_or_zero("total_value", F.col("outcome") == outcome).alias(
                f"{outcome}_value"
            )
            for outcome in OUTCOMES
        ),
        sum_or_zero("expected_value").alias("expected_value"),
    )


def opportunity_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the count and value of open, won and lost opportunities.

    Also publishes the underlying opportunity details and exchange rates.
    """
    jobs = (
        partial(job, spark, data_dir, settings)
        for job in (opportunity_details, corporate_exchange_rates)
    )
    details, _ = run_concurrently(spark, jobs)
    return summarize_opportunities(details)
