"""Geocoding of customer postcodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_set
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.operators.spatial import points_in_polygons
from tallyhouse.plans.context import Context
from tallyhouse.plans.finance.journal import CUSTOMER
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.delimited import ARRIVAL_ORDER
from tallyhouse.sources.feeds import JsonFeed

LOCATION_KEY = ["land1", "pstlz"]
MAP_FEATURES_FEED = JsonFeed(
    "places", "lon double, lat double, tags array<struct<key: string, value: string>>"
)

# Tag keys that can contain a map feature's postcode.
POSTCODE_TAGS = ("addr:postcode", "postcode", "postal_code")


def geocode_postcodes(
    features: DataFrame, borders: DataFrame, partners: DataFrame
) -> DataFrame:
    """Geocode each customer postcode using the earliest-arriving map feature with the same postcode and country.

    Postcodes are not unique across countries and features have no country field, so the country comes from
    a spatial join with ``borders``.
    """
    postcode = F.get(F.filter("tags", lambda tag: tag["key"].isin(*POSTCODE_TAGS)), 0)[
        "value"
    ]
    points = filter_not_null(
        features.select(*ARRIVAL_ORDER, "lon", "lat", postcode.alias("pstlz")),
        ["lon", "lat"],
    )
    geocoded = (
        points_in_polygons(points, borders, "land1")
        .groupBy(*LOCATION_KEY)
        .agg(
            F.min_by(F.struct("lon", "lat"), F.struct(*ARRIVAL_ORDER)).alias("point"),
            F.count("*").alias("features"),
        )
    )
    customers = partners.filter(
        (F.col("koart") == CUSTOMER) & is_set("land1") & is_set("pstlz")
    )
    customer_counts = customers.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("customers")
    )
    return geocoded.join(customer_counts, LOCATION_KEY).select(
        *LOCATION_KEY, "point.lon", "point.lat", "features", "customers"
    )


def postcode_centroids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish coordinates for each customer postcode found in the map features feed."""
    context = Context(spark, data_dir, settings)
    features = MAP_FEATURES_FEED.records(context.table("feed_lines"))
    borders = context.lookups.table("borders")
    geocoded = geocode_postcodes(features, borders, context.table("business_partners"))
    return context.publish("postcode_centroids", geocoded)
