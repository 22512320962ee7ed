"""Nested order and invoice models, and daily aggregates with amounts nested by currency.

Nesting keeps header measures on one row, so they can be summed without deduplication. Each nested document is
a single row and must fit in one task's memory; the flat models in ``orders`` have no such limit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import met_deadline, month_start
from tallyhouse.functions.lists import collect_sorted_structs
from tallyhouse.functions.logic import is_set, fill_null
from tallyhouse.functions.measures import (
    safe_divide,
    sum_or_zero,
    total_amount,
    sum_cents,
)
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    convert_to_cents,
    currency_column_name,
    scale_stored_amount,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.materials import with_material
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.sales.items import (
    CREDIT_MEMO,
    INVOICE,
    INVOICE_CATEGORIES,
    ORDER_CATEGORIES,
    SALE,
    get_current_items,
    is_backordered,
    has_document_category,
    aggregate_order_progress,
    with_item_value,
)
from tallyhouse.settings import DEFAULTS, Settings

# Placeholder for null dimension values in the daily tables, so that dashboards can join on them.
UNKNOWN = "-1"


def nest_orders(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per order with an array of its lines and the line flags rolled up to order level."""
    orders = aggregate_order_progress(
        items, "matnr", "menge", "bmeng", "netpr", "waerk", "abgru", "lifsk", "lfdat"
    )
    fulfilled_on = F.when(
        F.col("delivered") >= F.col("menge"), F.col("last_delivered_on")
    )
    line_columns = {
        "amount": F.col("value").cast(AMOUNT_TYPE),
        "is_canceled": is_set("abgru"),
        "is_backordered": is_backordered(),
        "fulfilled_on": fulfilled_on,
        "on_time": met_deadline(fulfilled_on, "lfdat", lookups.settings.key_date),
    }
    return (
        with_item_value(orders, lookups)
        .withColumns(line_columns)
        .groupBy("vbeln")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("on_time").alias("lines_on_time"),
            total_amount("amount").alias("total_amount"),
            F.bool_or(is_set("lifsk")).alias("has_hold"),
            F.bool_or("is_backordered").alias("has_backorder"),
            F.bool_or("is_canceled").alias("has_canceled"),
            F.when(
                F.count("fulfilled_on") == F.count("*"), F.max("fulfilled_on")
            ).alias("fulfilled_date"),
            collect_sorted_structs("posnr", "matnr", *line_columns).alias(
                "order_lines"
            ),
        )
    )


def nested_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per sales order with its totals, flags and nested lines."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "nested_orders", nest_orders(get_current_items(context), context.lookups)
    )


def aggregate_daily_orders(
    orders: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate orders by day, sales organisation, customer and category, nesting totals by material type and currency.

    Grouping sets aggregate the items by order (for the order counts) and by material type in a single pass.
    """
    header_columns = ["order_date", "vkorg", "kunnr", "vbtyp"]
    lines = _enrich_lines_with_rates(orders, materials, lookups).withColumnRenamed(
        "erdat", "order_date"
    )
    subtotals = lines.groupingSets(
        [[*header_columns, "vbeln"], [*header_columns, "mtart"]],
        *header_columns,
        "vbeln",
        "mtart",
    ).agg(
        F.bool_or(is_set("lifsk")).alias("is_blocked"),
        F.count("*").alias("item_count"),
        _sum_amounts_by_currency(
            lookups.settings.currencies, {"amount": F.col("value")}
        ),
    )
    is_order_level = F.col("vbeln").isNotNull()
    return subtotals.groupBy(*header_columns).agg(
        F.count_if(is_order_level).alias("order_count"),
        F.count_if(is_order_level & F.col("is_blocked")).alias("blocked_count"),
        collect_sorted_structs(
            "mtart", "item_count", "amounts", where=~is_order_level
        ).alias("order_lines"),
    )


def orders_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily order counts with totals nested by material type, then by reporting currency."""
    context = Context(spark, data_dir, settings)
    daily_orders = aggregate_daily_orders(
        get_current_items(context, *ORDER_CATEGORIES),
        context.table("material_master"),
        context.lookups,
    )
    return context.publish("orders_daily", daily_orders)


def compute_monthly_order_metrics(daily_orders: DataFrame) -> DataFrame:
    """Roll up the sales orders from :func:`aggregate_daily_orders` by month, computing ratios from the sums.

    Header measures are taken from the first exploded line only, to avoid double counting.
    """
    is_first_line = F.col("index") == 0
    order_count = sum_or_zero("order_count", is_first_line)
    return (
        daily_orders.filter(has_document_category(SALE))
        .select("*", F.posexplode("order_lines").alias("index", "line"))
        .select("*", F.inline("line.amounts"))
        .groupBy(month_start("order_date").alias("month_start"), "vkorg", "currency")
        .agg(
            order_count.alias("order_count"),
            sum_or_zero("line.item_count").alias("item_count"),
            sum_cents("amount").alias("amount"),
            F.bool_or("incomplete").alias("incomplete"),
            safe_divide(sum_or_zero("blocked_count", is_first_line), order_count).alias(
                "blocked_share"
            ),
            safe_divide(sum_or_zero("amount"), order_count).alias("mean_order_value"),
        )
    )


def nested_order_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly order volume, blocked share and mean order value from the published nested daily table."""
    return compute_monthly_order_metrics(orders_daily(spark, data_dir, settings))


def nest_invoices(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per invoice with its totals and an array of its lines, each referencing its order."""
    orders = items.filter(has_document_category(*ORDER_CATEGORIES)).select(
        F.col("vbeln").alias("aubel"),
        F.col("posnr").alias("aupos"),
        F.col("vbeln").alias("order_doc"),
        F.col("erdat").alias("order_date"),
    )
    amount_columns = {
        "net": F.col("value").cast(AMOUNT_TYPE),
        "tax": fill_null(scale_stored_amount("mwsbp"), 0).cast(AMOUNT_TYPE),
    }
    lines = with_item_value(
        items.filter(has_document_category(INVOICE)), lookups
    ).withColumns(amount_columns)
    return (
        join_lookup(lines, orders, ["aubel", "aupos"])
        .groupBy("vbeln")
        .agg(
            F.max("erdat").alias("invoice_date"),
            F.count("*").alias("line_count"),
            total_amount("net").alias("net_total"),
            total_amount("tax").alias("tax_total"),
            (total_amount("net") + total_amount("tax"))
            .cast(AMOUNT_TYPE)
            .alias("gross_total"),
            collect_sorted_structs(
                "posnr", "matnr", "net", "tax", "order_doc", "order_date"
            ).alias("invoice_lines"),
        )
    )


def nested_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per invoice with its net, tax and gross totals and nested lines."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "nested_invoices", nest_invoices(get_current_items(context), context.lookups)
    )


def aggregate_daily_invoices(
    invoices: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate invoice items by day, customer, category and material type. Credit memo amounts stay positive."""
    amounts = _sum_amounts_by_currency(
        lookups.settings.currencies,
        {"net": F.col("value"), "tax": scale_stored_amount("mwsbp")},
    )
    return (
        _enrich_lines_with_rates(invoices, materials, lookups)
        .groupBy(F.col("erdat").alias("invoice_date"), "kunnr", "vbtyp", "mtart")
        .agg(F.count("*").alias("line_count"), amounts)
    )


def invoices_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily invoice line counts with net and tax amounts nested by reporting currency."""
    context = Context(spark, data_dir, settings)
    return aggregate_daily_invoices(
        get_current_items(context, *INVOICE_CATEGORIES),
        context.table("material_master"),
        context.lookups,
    )


def compute_monthly_invoice_metrics(daily_invoices: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_daily_invoices` by month, material type and currency, computing ratios from the sums."""
    invoiced = sum_cents("net", has_document_category(INVOICE))
    credited = sum_cents("net", has_document_category(CREDIT_MEMO))
    return (
        daily_invoices.select("*", F.inline("amounts"))
        .groupBy(month_start("invoice_date").alias("month_start"), "mtart", "currency")
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            invoiced.alias("invoiced"),
            credited.alias("credited"),
            F.bool_or("incomplete").alias("incomplete"),
            safe_divide(credited, invoiced).alias("credit_share"),
            safe_divide(
                sum_or_zero("tax", has_document_category(INVOICE)), invoiced
            ).alias("tax_rate"),
        )
    )


def nested_invoice_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly invoiced and credited amounts, credit share and effective tax rate by material type."""
    return compute_monthly_invoice_metrics(invoices_daily(spark, data_dir, settings))


def _enrich_lines_with_rates(
    items: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    items_with_material = with_material(items, materials, "mtart").fillna(
        UNKNOWN, ["vkorg", "kunnr", "mtart"]
    )
    return lookups.with_rates(
        with_item_value(items_with_material, lookups), "waerk", "erdat"
    )


def _sum_amounts_by_currency(
    currencies: Sequence[str], amount_columns: Mapping[str, Column]
) -> Column:
    """Convert amounts line by line and sum them into one struct per currency, flagging missing exchange rates."""

    def sum_in_currency(currency: str) -> Column:
        rate = F.col(currency_column_name("rate", currency))
        return F.struct(
            F.lit(currency).alias("currency"),
            *(
                sum_cents(convert_to_cents(amount, rate)).alias(name)
                for name, amount in amount_columns.items()
            ),
            F.bool_or(rate.isNull()).alias("incomplete"),
        )

    return F.array(*map(sum_in_currency, currencies)).alias("amounts")
