"""Manually reviewed mappings of ad groups to products, and the advertising vs. sales report built on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date, week_start
from tallyhouse.functions.logic import is_set
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.functions.money import converted, currency_column_name
from tallyhouse.operators.joins import join_lookup, union_all, filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.materials import with_material
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.dimensions.products import current_products
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.marketing.ad_records import latest_ads
from tallyhouse.plans.matching.adgroups import has_targeting_conflict
from tallyhouse.plans.sales.items import SALE, get_current_items, with_item_value
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.mapping import Field

POSITIVE, NEGATIVE = "Positive", "Negative"
REVIEW_FEED = CsvFeed(
    "review",
    (
        Field("AdGroupID", "adgroup_id", "long"),
        Field("Sign", "sign"),
        Field("Category", "full_path"),
    ),
)


def recent_submission_dates(feed_lines: DataFrame, limit: int) -> list[date]:
    """Return the latest submission dates, newest first. Sheets from the same day form one submission (``edition``)."""
    dates = (
        feed_lines.filter(F.col("feed") == REVIEW_FEED.name)
        .select(utc_date("modified_at").alias("edition"))
        .distinct()
    )
    return [day for (day,) in dates.orderBy(F.desc("edition")).take(limit)]


def parse_sheet_mappings(
    feed_lines: DataFrame, products: DataFrame, submission_dates: list[date]
) -> DataFrame:
    """Parse the given submissions, keep rows with an ad group, valid sign and known product path, and add ``node``."""
    nodes = products.groupBy("full_path").agg(F.min("node").alias("node"))
    records = REVIEW_FEED.records(
        feed_lines.filter(utc_date("modified_at").isin(submission_dates))
    )
    valid_records = records.filter(
        F.col("adgroup_id").isNotNull() & F.col("sign").isin(POSITIVE, NEGATIVE)
    )
    resolved = join_lookup(valid_records, nodes, ["full_path"], "inner")
    return resolved.select(
        utc_date("modified_at").alias("edition"),
        "adgroup_id",
        "sign",
        "node",
        "full_path",
    )


def reconcile_submissions(mappings: DataFrame, latest_date: date | None) -> DataFrame:
    """Resolve targeting conflicts per ad group in the latest submission and flag changes from the previous one."""
    is_latest = F.col("edition") == F.lit(latest_date)
    entry = F.struct("node", "sign", "full_path")
    adgroups = mappings.groupBy("adgroup_id").agg(
        F.sort_array(F.collect_set(F.when(is_latest, entry))).alias("now"),
        F.sort_array(F.collect_set(F.when(~is_latest, entry))).alias("before"),
    )
    targeting_columns = {
        "sought": F.filter("now", lambda mapping: mapping["sign"] == POSITIVE),
        "excluded": F.filter("now", lambda mapping: mapping["sign"] == NEGATIVE),
    }
    valid_negatives = F.filter(
        "excluded",
        lambda mapping: ~has_targeting_conflict(
            mapping["full_path"], "sought.full_path"
        ),
    )
    return (
        adgroups.filter(F.size("now") > 0)
        .withColumns(targeting_columns)
        .select(
            "adgroup_id",
            F.col("sought.node").alias("positives"),
            valid_negatives["node"].alias("negatives"),
            (F.size("excluded") - F.size(valid_negatives)).alias("conflicts"),
            (F.col("now") != F.col("before")).alias("changed"),
        )
    )


def mapping_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad group's latest manual mapping and whether it changed since the previous submission."""
    context = Context(spark, data_dir, settings)
    lines = context.table("feed_lines")
    submission_dates = recent_submission_dates(lines, 2)
    return reconcile_submissions(
        parse_sheet_mappings(lines, current_products(context), submission_dates),
        max(submission_dates, default=None),
    )


def weekly_advertising(
    ads: DataFrame, mappings: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate ad metrics by week, country and ad group, repeating the full totals for each promoted product."""
    weekly_metrics = (
        lookups.with_rate(
            ads, "currency", "report_date", lookups.settings.corporate_currency
        )
        .groupBy(week_start("report_date").alias("week_start"), "adgroup_id", "country")
        .agg(
            *(F.sum(name).alias(name) for name in ("impressions", "clicks")),
            F.sum(converted("cost")).alias("cost")
        )
    )
    promoted_products = (
        mappings.filter(F.col("sign") == POSITIVE)
        .select("adgroup_id", "node")
        .distinct()
    )
    return join_lookup(weekly_metrics, promoted_products, ["adgroup_id"], "inner")


def weekly_sales(
    orders: DataFrame, materials: DataFrame, partners: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return order items with week, product, country and converted value, excluding rejected or undated items."""
    valid_orders = filter_not_null(orders, ["erdat"]).filter(~is_set("abgru"))
    orders_with_rate = lookups.with_rate(
        with_item_value(valid_orders, lookups),
        "waerk",
        "erdat",
        lookups.settings.corporate_currency,
    )
    sales = orders_with_rate.select(
        week_start("erdat").alias("week_start"),
        "matnr",
        "kunnr",
        converted("value").alias("sales"),
    )
    enriched = with_partner(
        with_material(sales, materials, "prdha", how="inner"),
        partners,
        "kunnr",
        country="land1",
    )
    return enriched.withColumnRenamed("prdha", "node")


def ads_vs_sales_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare advertising and sales by week, product and country. The inputs are unioned to avoid join fan-out."""
    context = Context(spark, data_dir, settings)
    lines = context.table("feed_lines")
    products = current_products(context)
    lookups = context.lookups
    mappings = parse_sheet_mappings(lines, products, recent_submission_dates(lines, 1))
    advertising = weekly_advertising(
        latest_ads(context.table("ad_api_records")), mappings, lookups
    )
    materials = context.table("material_master")
    partners = context.table("business_partners")
    sales = weekly_sales(get_current_items(context, SALE), materials, partners, lookups)

    metrics = {name: name for name in ("impressions", "clicks")}
    metrics |= {
        currency_column_name(name, settings.corporate_currency): name
        for name in ("cost", "sales")
    }
    grain = ["week_start", "node", "country"]
    totals = (sum_or_zero(column).alias(name) for name, column in metrics.items())
    weekly_metrics = union_all([advertising, sales]).groupBy(*grain).agg(*totals)
    paths = products.select("node", F.col("full_path").alias("product_path"))
    return join_lookup(weekly_metrics, paths, ["node"], "inner").select(
        *grain, "product_path", *metrics
    )
