"""Delivery and invoice models, order-to-invoice document flow, and billed revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import met_deadline, week_start
from tallyhouse.functions.measures import sum_cents, sum_quantity
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    QUANTITY_TYPE,
    convert_to_cents,
    currency_column_name,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.materials import with_material
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.dimensions.products import current_products
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.sales.items import (
    DELIVERY_CATEGORIES,
    INVOICE,
    INVOICE_CATEGORIES,
    ITEM_KEY,
    ORDER_CATEGORIES,
    RETURN_DELIVERY,
    SALE,
    get_current_items,
    has_document_category,
    processing_status_label,
    with_item_value,
)
from tallyhouse.plans.sales.orders import sum_pricing_conditions, is_active_condition
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.folders import materialize


def evaluate_deliveries(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Return delivery items with on-time flags based on their planned date and the order's requested date.

    Quantities and values of returns are negated. ``delay_days`` is planned minus actual, so a late delivery
    has a negative delay.
    """
    requested_dates = items.filter(has_document_category(*ORDER_CATEGORIES)).select(
        F.col("vbeln").alias("vgbel"),
        F.col("posnr").alias("vgpos"),
        F.col("lfdat").alias("requested"),
    )
    deliveries = join_lookup(
        with_item_value(
            items.filter(has_document_category(*DELIVERY_CATEGORIES)), lookups
        ),
        requested_dates,
        ["vgbel", "vgpos"],
    )
    sign = F.when(has_document_category(RETURN_DELIVERY), -1).otherwise(1)
    key_date = lookups.settings.key_date
    return deliveries.select(
        *ITEM_KEY,
        has_document_category(RETURN_DELIVERY).alias("is_return"),
        (sign * F.col("menge")).cast(QUANTITY_TYPE).alias("quantity"),
        (sign * F.col("value")).cast(AMOUNT_TYPE).alias("net_value"),
        F.datediff("lfdat", "podat").alias("delay_days"),
        "requested",
        met_deadline("erdat", "requested", key_date).alias("shipped_on_time"),
        met_deadline("podat", "lfdat", key_date).alias("delivered_on_time"),
    )


def delivery_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each delivery item's value and whether it was shipped and delivered on time."""
    context = Context(spark, data_dir, settings)
    return evaluate_deliveries(get_current_items(context), context.lookups)


def aggregate_delivery_workload(deliveries: DataFrame, key_date: date) -> DataFrame:
    """Aggregate delivery items by sales organisation, return flag and processing status."""
    is_overdue = F.col("podat").isNull() & (F.col("lfdat") < F.lit(key_date))
    return deliveries.groupBy(
        "vkorg",
        has_document_category(RETURN_DELIVERY).alias("is_return"),
        processing_status_label(),
    ).agg(
        F.count("*").alias("item_count"),
        sum_quantity("menge").alias("quantity"),
        F.count("podat").alias("proven_count"),
        F.count_if(is_overdue).alias("overdue_count"),
    )


def delivery_status_by_sales_org(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise delivery status by sales organisation, including counts of items with overdue proof of delivery."""
    return aggregate_delivery_workload(
        get_current_items(Context(spark, data_dir, settings), *DELIVERY_CATEGORIES),
        settings.key_date,
    )


def enrich_invoice_items(invoices: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich invoice items with value, tax, rebate and the item counts for their billing year, month and week.

    The counts are rolled up from daily aggregates; a window over the items would put a whole year in one partition.
    """
    lines = with_item_value(invoices, lookups).select(
        *ITEM_KEY,
        F.col("erdat").alias("billing_date"),
        F.col("value").cast(AMOUNT_TYPE).alias("net_value"),
        scale_stored_amount("mwsbp").cast(AMOUNT_TYPE).alias("tax"),
        sum_pricing_conditions(
            lambda condition: is_active_condition(condition, "C")
        ).alias("rebate"),
    )
    year = F.year("billing_date")
    month = F.month("billing_date")
    week = week_start("billing_date")
    daily_counts = invoices.groupBy(F.col("erdat").alias("billing_date")).count()
    period_counts = daily_counts.withColumns(
        {"year": year, "month": month, "week": week}
    ).select(
        "billing_date",
        F.sum("count").over(Window.partitionBy("year")).alias("year_items"),
        F.sum("count").over(Window.partitionBy("year", "month")).alias("month_items"),
        F.sum("count")
        .over(Window.partitionBy("year", "month", "week"))
        .alias("week_items"),
    )
    return join_lookup(lines, period_counts, ["billing_date"], match_nulls=True)


def billing_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return billed items with tax, rebate and yearly, monthly and weekly item counts."""
    context = Context(spark, data_dir, settings)
    return enrich_invoice_items(
        get_current_items(context, *INVOICE_CATEGORIES), context.lookups
    )


def build_document_flow(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Join each invoice item to its delivery item and sales order item, dropping it if either is missing."""
    invoice_key, delivery_key, order_key = (
        [f"{doc_type}_doc", f"{doc_type}_item"]
        for doc_type in ("invoice", "delivery", "order")
    )
    invoices = (
        with_item_value(items.filter(has_document_category(INVOICE)), lookups)
        .select(
            *ITEM_KEY,
            "vgbel",
            "vgpos",
            F.col("menge").cast(QUANTITY_TYPE),
            F.col("value").cast(AMOUNT_TYPE),
        )
        .toDF(*invoice_key, *delivery_key, "billed", "invoice_value")
    )
    deliveries = (
        items.filter(has_document_category(*DELIVERY_CATEGORIES))
        .select(*ITEM_KEY, "vgbel", "vgpos", F.col("menge").cast(QUANTITY_TYPE))
        .toDF(*delivery_key, *order_key, "delivered")
    )
    orders = (
        items.filter(has_document_category(SALE))
        .select(*ITEM_KEY, F.col("menge").cast(QUANTITY_TYPE), "gbsta")
        .toDF(*order_key, "ordered", "order_state")
    )
    joined = join_lookup(
        join_lookup(invoices, deliveries, delivery_key, "inner"),
        orders,
        order_key,
        "inner",
    )
    return joined.select(
        *invoice_key,
        *delivery_key,
        *order_key,
        "ordered",
        "delivered",
        "billed",
        "invoice_value",
        "order_state",
    )


def document_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the item-level document flow from sales order to delivery to invoice, with the quantity at each step."""
    context = Context(spark, data_dir, settings)
    items = get_current_items(context).select(
        *ITEM_KEY, "vbtyp", "vgbel", "vgpos", "menge", "netpr", "waerk", "gbsta"
    )
    return build_document_flow(materialize(items), context.lookups)


def aggregate_billed_revenue(
    invoices: DataFrame,
    partners: DataFrame,
    materials: DataFrame,
    products: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Sum revenue net of credit memos in group currency by company, fiscal period, country and product family."""
    currency = lookups.settings.group_currency
    families = products.select(
        F.col("node").alias("prdha"), F.get("lineage.node", 0).alias("family")
    )
    invoices_with_rate = lookups.with_rate(
        with_item_value(invoices, lookups), "waerk", "erdat", currency
    )
    revenue = convert_to_cents(
        F.when(has_document_category(INVOICE), F.col("value")).otherwise(
            -F.col("value")
        )
    )
    lines = lookups.with_fiscal_period(
        invoices_with_rate.withColumn("revenue", revenue), "erdat"
    )
    lines = with_partner(lines, partners, "kunnr", country="land1")
    lines = with_material(
        lines, join_lookup(materials, families, ["prdha"], "inner"), "family"
    )
    return lines.groupBy("bukrs", *FISCAL_PERIOD, "country", "family").agg(
        F.count("*").alias("item_count"),
        sum_cents("revenue").alias(currency_column_name("billed", currency)),
        F.bool_or(F.col("rate").isNull()).alias("incomplete"),
    )


def billed_revenue_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute billed revenue by fiscal period, customer country and product family directly from the change log."""
    context = Context(spark, data_dir, settings)
    return aggregate_billed_revenue(
        get_current_items(context, *INVOICE_CATEGORIES),
        context.table("business_partners"),
        context.table("material_master"),
        current_products(context),
        context.lookups,
    )
