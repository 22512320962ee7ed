"""Customer and vendor master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.functions.lists import find_first_entry
from tallyhouse.functions.logic import blank_to_null, fill_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.settings import DEFAULTS, Settings

# Maps each dimension column to (master data field, fallback address field).
ADDRESS_FALLBACK_COLUMNS = {
    "party_name": ("name1", "name1"),
    "country": ("land1", "country"),
    "postcode": ("pstlz", "post_code"),
    "city": ("ort01", "city"),
}


def with_partner(
    df: DataFrame, partners: DataFrame, key: str, **columns: str
) -> DataFrame:
    """Add fields from the partner referenced by the foreign key ``key``, or nulls if there is no match.

    ``columns`` maps output column names to source fields, e.g. ``customer_name="name1"``.
    """
    fields = (F.col(field).alias(alias) for alias, field in columns.items())
    return join_lookup(
        df, partners.select(F.col("partner_id").alias(key), *fields), [key]
    )


def fill_missing_partner_fields(partners: DataFrame) -> DataFrame:
    """Return one row per partner, filling blank master data fields from its latest open-ended address."""
    open_addresses = F.filter(
        "addresses", lambda address: address["date_to"] == F.lit(OPEN_END_DATE)
    )
    latest_address = find_first_entry(
        "open", "date_from", F.array_max("open.date_from")
    )
    with_address = partners.withColumn("open", open_addresses).withColumn(
        "address", F.coalesce(latest_address, F.get("open", 0))
    )
    address_line = F.concat_ws(
        " ", blank_to_null("address.street"), blank_to_null("address.house_num")
    )
    return with_address.select(
        "partner_id",
        "koart",
        *(
            F.coalesce(
                blank_to_null(master_field), blank_to_null(f"address.{fallback_field}")
            ).alias(alias)
            for alias, (
                master_field,
                fallback_field,
            ) in ADDRESS_FALLBACK_COLUMNS.items()
        ),
        fill_null(blank_to_null("regio"), "Other").alias("area"),
        blank_to_null(address_line).alias("address_line"),
    )


def party_master(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the customer and vendor dimension with name, country, postcode, city, area and address line."""
    return fill_missing_partner_fields(
        Context(spark, data_dir, settings).table("business_partners")
    )
