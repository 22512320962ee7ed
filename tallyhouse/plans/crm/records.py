"""Lookup joins between CRM records. References to deleted or unknown records are left unmatched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.replication.crm import get_active_records

ACTIVITY_OBJECTS = ("Task", "Event")


def with_related_fields(
    df: DataFrame, extracts: DataFrame, key: str, related_object: str, **columns: str
) -> DataFrame:
    """Add fields from the active record referenced by the foreign key ``key``, or nulls if there is no match.

    ``columns`` maps output column names to source fields, e.g. ``owner_name="record_name"``.
    """
    fields = (F.col(field).alias(alias) for alias, field in columns.items())
    return join_lookup(
        df,
        get_active_records(extracts, related_object).select(
            F.col("id").alias(key), *fields
        ),
        [key],
    )


def with_owner_name(df: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add ``owner_name``, which is null when a queue owns the record."""
    return with_related_fields(
        df, extracts, "owner_id", "User", owner_name="record_name"
    )


def opportunity_outcome() -> Column:
    """Classify an opportunity as 'open', 'won' or 'lost', or return null if a required flag is null."""
    is_closed = F.col("is_closed")
    is_won = F.col("is_won")
    return (
        F.when(~is_closed, "open")
        .when(is_closed & is_won, "won")
        .when(is_closed & ~is_won, "lost")
    )
