"""Lead response times, conversions and masked exports for restricted readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import masking
from tallyhouse.functions.dates import month_start, utc_date, whole_hours_between
from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import converted, currency_column_name
from tallyhouse.operators.access import (
    ColumnPolicy,
    RowPolicy,
    mask_columns,
    apply_row_policies,
)
from tallyhouse.plans.context import Context
from tallyhouse.plans.crm.records import (
    ACTIVITY_OBJECTS,
    with_owner_name,
    with_related_fields,
)
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.replication.crm import crm_records, get_active_records
from tallyhouse.settings import DEFAULTS, Settings

AGENCY = "agency"
LEAD_ROW_POLICIES = (
    RowPolicy([AGENCY], "country IN ('DE', 'FR')"),
    RowPolicy([AGENCY], "industry = 'Media'"),
)
LEAD_COLUMN_POLICIES = (
    ColumnPolicy("name_hash", masking.sha256),
    ColumnPolicy("description", masking.always_null),
    ColumnPolicy("lead_source", masking.mask_with_constant("")),
    ColumnPolicy("postal_code", masking.first_four),
    ColumnPolicy("phone", masking.last_four),
    ColumnPolicy("email", masking.email_domain),
    ColumnPolicy("created_year", masking.year_only),
)


def leads_with_first_response(extracts: DataFrame) -> DataFrame:
    """Return active leads with ``first_response``, the creation time of the earliest related task or event."""
    first_responses = (
        get_active_records(extracts, *ACTIVITY_OBJECTS)
        .groupBy(F.col("who_id").alias("id"))
        .agg(F.min("created_at").alias("first_response"))
    )
    return get_active_records(extracts, "Lead").join(first_responses, "id", "left")


def build_lead_conversions(extracts: DataFrame, lookups: Lookups) -> DataFrame:
    """Join each lead to its owner and converted opportunity.

    Amounts are converted at the exchange rate on the close date, falling back to the key date if there is no close date.
    """
    settings = lookups.settings
    amount_col = currency_column_name("amount", settings.corporate_currency)
    opportunity_fields = {
        "opportunity_id": "id",
        amount_col: "amount",
        "closes_on": "close_date",
    }
    leads = with_owner_name(leads_with_first_response(extracts), extracts)
    leads = with_related_fields(
        leads, extracts, "converted_opportunity_id", "Opportunity", **opportunity_fields
    )
    rate_date = fill_null("closes_on", settings.key_date)
    return lookups.with_rate(
        leads, F.lit(settings.corporate_currency), rate_date, settings.group_currency
    ).select(
        F.col("id").alias("lead_id"),
        "status",
        "owner_name",
        "first_response",
        "opportunity_id",
        amount_col,
        converted(amount_col).alias(
            currency_column_name("amount", settings.group_currency)
        ),
    )


def lead_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each lead's first response timestamp and the value of its converted opportunity."""
    context = Context(spark, data_dir, settings)
    return build_lead_conversions(crm_records(context), context.lookups)


def aggregate_lead_funnel(leads: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`leads_with_first_response` by creation month and ``dimensions``."""
    return leads.groupBy(
        month_start(utc_date("created_at")).alias("month_start"), *dimensions
    ).agg(
        F.count("*").alias("leads"),
        F.count_if("is_converted").alias("converted"),
        F.count("first_response").alias("answered"),
        sum_or_zero(whole_hours_between("created_at", "first_response")).alias(
            "response_hours"
        ),
    )


def lead_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report lead counts, conversions and total response time by month, source and industry."""
    leads = leads_with_first_response(crm_records(Context(spark, data_dir, settings)))
    return aggregate_lead_funnel(leads, ["lead_source", "industry"])


def masked_lead_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    reader: str = AGENCY,
    row_policies: Sequence[RowPolicy] = LEAD_ROW_POLICIES,
    column_policies: Sequence[ColumnPolicy] = LEAD_COLUMN_POLICIES,
) -> DataFrame:
    """Export the leads that ``reader`` may access, masking personal data before anything is written.

    Row policies apply to the source CRM columns; column policies apply to the exported columns.
    """
    context = Context(spark, data_dir, settings)
    leads = apply_row_policies(
        get_active_records(crm_records(context), "Lead"), row_policies, reader
    ).select(
        F.col("id").alias("lead_id"),
        F.col("record_name").alias("name_hash"),
        "description",
        "lead_source",
        "postal_code",
        "phone",
        "email",
        utc_date("created_at").alias("created_year"),
    )
    dataset = context.dataset(f"masked_lead_export/{reader}")
    return dataset.publish("leads", mask_columns(leads, column_policies, reader))
