"""Order item models for status, fulfilment, pricing and partners."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import sum_entries
from tallyhouse.functions.logic import explode_key_values, holds, is_set, fill_null
from tallyhouse.functions.measures import percent, sum_quantity
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    QUANTITY_TYPE,
    converted,
    currency_column_name,
    scale_stored_amount,
)
from tallyhouse.operators.changes import ChangeLog, current_state
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.replication.erp import SALES_LOG
from tallyhouse.plans.sales.items import (
    INVOICE_CATEGORIES,
    ITEM_KEY,
    ORDER_CATEGORIES,
    RETURN,
    SALE,
    get_current_items,
    is_backordered,
    is_closed,
    has_document_category,
    aggregate_order_progress,
    processing_status_label,
    with_item_value,
)
from tallyhouse.settings import DEFAULTS, Settings

# Partner function code (parvw) for each role.
PARTNER_ROLES = {"sold_to": "AG", "ship_to": "WE", "bill_to": "RE", "payer": "RG"}
HEADER_ITEM = "000000"
FULFILLMENT_GRAINS = {"material": "matnr", "order": "vbeln", "sales_org": "vkorg"}


def enrich_order_items(
    items: DataFrame, partners: DataFrame, lookups: Lookups
) -> DataFrame:
    """Enrich order items with customer name, value, open quantity and status."""
    currency = lookups.settings.group_currency
    orders = aggregate_order_progress(
        items, "vbtyp", "kunnr", "erdat", "menge", "netpr", "waerk", "abgru", "gbsta"
    )
    orders_with_rate = lookups.with_rate(
        with_item_value(orders, lookups), "waerk", "erdat", currency
    )
    undelivered = F.col("menge") - F.col("delivered")
    return with_partner(
        orders_with_rate, partners, "kunnr", customer_name="name1"
    ).select(
        *ITEM_KEY,
        "vbtyp",
        "customer_name",
        F.col("value").cast(AMOUNT_TYPE).alias("net_value"),
        converted("value").alias(currency_column_name("value", currency)),
        "delivered",
        "billed",
        F.when(undelivered < 0, 0)
        .otherwise(undelivered)
        .cast(QUANTITY_TYPE)
        .alias("open_quantity"),
        F.when(is_set("abgru"), "Canceled")
        .when(is_closed(), "Closed")
        .otherwise("Open")
        .alias("order_status"),
        processing_status_label(),
    )


def sales_order_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order item with its customer, value in group currency, open quantity and status."""
    context = Context(spark, data_dir, settings)
    return enrich_order_items(
        get_current_items(context), context.table("business_partners"), context.lookups
    )


def evaluate_order_items(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute on-time in-full (OTIF) flags, fill rate and cycle time per order item, keeping ``extra_columns``."""
    on_time = (F.col("deliveries") > 0) & (
        F.col("punctual_deliveries") == F.col("deliveries")
    )
    in_full = holds(F.col("delivered") == F.col("menge"))
    return aggregate_order_progress(
        items, "vbtyp", "erdat", "menge", "bmeng", "abgru", "lifsk", *extra_columns
    ).select(
        *ITEM_KEY,
        *extra_columns,
        F.col("menge").cast(QUANTITY_TYPE).alias("ordered"),
        "delivered",
        "billed",
        on_time.alias("on_time"),
        in_full.alias("in_full"),
        (on_time & in_full).alias("otif"),
        percent("bmeng", "menge").alias("fill_rate"),
        is_backordered().alias("is_backorder"),
        (~is_closed()).alias("is_open"),
        has_document_category(RETURN).alias("is_return"),
        is_set("abgru").alias("is_canceled"),
        is_set("lifsk").alias("is_blocked"),
        F.datediff("last_delivered_on", "erdat").alias("cycle_days"),
    )


def order_to_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish on-time in-full flags and delivery cycle time for each order item."""
    context = Context(spark, data_dir, settings)
    return context.publish(
        "order_to_cash", evaluate_order_items(get_current_items(context))
    )


def order_to_cash_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order and item counts and the percentage of items with each flag set, by sales organisation."""
    item_metrics = evaluate_order_items(
        get_current_items(Context(spark, data_dir, settings)), "vkorg"
    )
    flag_columns = (
        name for name, data_type in item_metrics.dtypes if data_type == "boolean"
    )
    return item_metrics.groupBy("vkorg").agg(
        F.count_distinct("vbeln").alias("order_count"),
        F.count("*").alias("item_count"),
        *(
            percent(F.count_if(name), F.count("*")).alias(
                f"{name.removeprefix('is_')}_percent"
            )
            for name in flag_columns
        ),
        F.avg("cycle_days").alias("mean_cycle_days"),
    )


def aggregate_fulfillment(items: DataFrame) -> DataFrame:
    """Sum ordered, delivered, billed and pending sales order quantities at each of the :data:`FULFILLMENT_GRAINS`."""
    totals = (
        aggregate_order_progress(items, "vbtyp", "matnr", "vkorg", "menge")
        .filter(has_document_category(SALE))
        .select(
            "menge",
            "delivered",
            "billed",
            explode_key_values(FULFILLMENT_GRAINS, "grain", "grain_key"),
        )
        .groupBy("grain", "grain_key")
        .agg(
            F.count("*").alias("item_count"),
            sum_quantity("menge").alias("ordered"),
            sum_quantity("delivered").alias("delivered"),
            sum_quantity("billed").alias("billed"),
        )
    )
    return totals.withColumns(
        {
            "pending_delivery": (F.col("ordered") - F.col("delivered")).cast(
                QUANTITY_TYPE
            ),
            "pending_billing": (F.col("delivered") - F.col("billed")).cast(
                QUANTITY_TYPE
            ),
        }
    )


def sales_fulfillment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quantities pending delivery and billing by material, by order and by sales organisation."""
    return aggregate_fulfillment(get_current_items(Context(spark, data_dir, settings)))


def find_one_touch_orders(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return fully billed order items where the item and each of its deliveries have one version in the change log.

    Duplicate change records count as a single version.
    """
    operation = F.col(log.operation)
    has_single_timestamp = F.min(log.stamp) == F.max(log.stamp)
    has_single_operation = F.min(operation).eqNullSafe(F.max(operation)) & F.count(
        operation
    ).isin(0, F.count("*"))
    version_flags = changes.groupBy(*log.keys).agg(
        (has_single_timestamp & has_single_operation).alias("single_version")
    )
    items = current_state(changes, log).join(version_flags, list(log.keys))
    orders = aggregate_order_progress(
        items,
        "menge",
        untouched=F.bool_and(
            F.col("single_version") | has_document_category(*INVOICE_CATEGORIES)
        ),
    )
    is_completed = (
        (F.col("deliveries") > 0)
        & (F.col("invoices") > 0)
        & (F.col("billed") == F.col("menge"))
    )
    quantity = F.col("menge").cast(QUANTITY_TYPE).alias("quantity")
    return orders.filter(F.col("untouched") & is_completed).select(
        *ITEM_KEY, quantity, "deliveries", "invoices"
    )


def one_touch_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order items that were fully billed with no manual change after entry, as a measure of automation."""
    return find_one_touch_orders(
        Context(spark, data_dir, settings).table("sales_doc_log"), SALES_LOG
    )


def sum_pricing_conditions(predicate: Callable[[Column], Column]) -> Column:
    """Return the decimal-adjusted sum of an item's pricing conditions matching ``predicate``, or null if none match."""
    unscaled_total = sum_entries(
        "conditions",
        lambda condition: F.when(predicate(condition), condition["kwert"]),
        "decimal(18,2)",
    )
    return scale_stored_amount(unscaled_total).cast(AMOUNT_TYPE)


def is_active_condition(condition: Column, condition_class: str) -> Column:
    """Return whether a pricing condition is active and of the given class: 'A' discounts, 'B' prices, 'C' rebates."""
    return ~is_set(condition["kinak"]) & (condition["koaid"] == condition_class)


def price_components() -> list[Column]:
    """Sum each row's pricing conditions into four price components. A condition may contribute to several."""
    predicates = {
        "list_price": lambda condition: is_active_condition(condition, "B")
        & (condition["krech"] == "C"),
        "adjusted_price": lambda condition: (condition["koaid"] == "B")
        & (condition["krech"] == "C")
        & (condition["kschl"] == "PB00"),
        "discount": lambda condition: is_active_condition(condition, "A"),
        "intercompany_price": lambda condition: is_active_condition(condition, "B")
        & (condition["kfkiv"] == "X"),
    }
    return [
        sum_pricing_conditions(predicate).alias(name)
        for name, predicate in predicates.items()
    ]


def order_pricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order item's list price, manually adjusted price, discount and intercompany price."""
    context = Context(spark, data_dir, settings)
    priced_items = get_current_items(context, *ORDER_CATEGORIES).filter(
        F.size("conditions") > 0
    )
    return context.lookups.with_decimal_factor(priced_items, "waerk").select(
        *ITEM_KEY, "waerk", *price_components()
    )


def denormalize_order_lines(orders: DataFrame, lookups: Lookups) -> DataFrame:
    """Return order items with decimal-adjusted amounts, price components and partners (defaulting to the header's)."""

    def get_partner_id(code: str, item_number: Column) -> Column:
        role_partners = F.filter("partners", lambda partner: partner["parvw"] == code)
        return F.array_max(
            F.filter(
                role_partners,
                lambda partner: fill_null(partner["posnr"], HEADER_ITEM) == item_number,
            )["kunnr"]
        )

    return with_item_value(orders, lookups).select(
        *ITEM_KEY,
        "vbtyp",
        "vkorg",
        "matnr",
        "erdat",
        "menge",
        "waerk",
        scale_stored_amount("netpr").cast(AMOUNT_TYPE).alias("net_price"),
        F.col("value").cast(AMOUNT_TYPE).alias("net_value"),
        *price_components(),
        *(
            F.coalesce(
                get_partner_id(code, F.col("posnr")),
                get_partner_id(code, F.lit(HEADER_ITEM)),
            ).alias(role)
            for role, code in PARTNER_ROLES.items()
        ),
    )


def sales_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the wide order line table for self-service analysis, with value, pricing and partners on one row."""
    context = Context(spark, data_dir, settings)
    return denormalize_order_lines(
        get_current_items(context, *ORDER_CATEGORIES), context.lookups
    )


def pivot_partners(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Pivot partners into ID and name columns per role, with one row per order header or item that has partners."""
    order_partners = with_partner(
        orders.select("vbeln", F.inline("partners")), partners, "kunnr", name="name1"
    )
    role_aggregates = (
        F.max(
            F.when(
                (F.col("parvw") == code) & F.col("kunnr").isNotNull(),
                F.struct("kunnr", "name"),
            )
        ).alias(role)
        for role, code in PARTNER_ROLES.items()
    )
    pivoted = order_partners.groupBy(
        "vbeln", fill_null("posnr", HEADER_ITEM).alias("posnr")
    ).agg(*role_aggregates)
    return pivoted.select(
        *ITEM_KEY,
        *(F.col(f"{role}.kunnr").alias(role) for role in PARTNER_ROLES),
        *(F.col(f"{role}.name").alias(f"{role}_name") for role in PARTNER_ROLES),
    )


def partner_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's sold-to, ship-to, bill-to and payer partners at header and item level."""
    context = Context(spark, data_dir, settings)
    return pivot_partners(
        get_current_items(context, *ORDER_CATEGORIES),
        context.table("business_partners"),
    )


def erp_source_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union order items from the current and legacy ERP systems. Columns missing from a source are null."""
    context = Context(spark, data_dir, settings)
    current_items = with_item_value(
        get_current_items(context, SALE), context.lookups
    ).select(
        F.lit("new").alias("source_system"),
        F.col("vbeln").alias("doc_no"),
        F.col("posnr").alias("item_no"),
        F.col("kunnr").alias("customer_no"),
        F.col("erdat").alias("order_date"),
        F.col("menge").cast("double").alias("quantity"),
        F.col("value").cast("double").alias("net_value"),
        F.col("waerk").alias("currency"),
    )
    lines = context.table("lineitem").join(
        context.table("orders"), F.col("l_orderkey") == F.col("o_orderkey")
    )
    legacy_items = lines.select(
        F.lit("old").alias("source_system"),
        F.col("l_orderkey").cast("string").alias("doc_no"),
        F.col("l_linenumber").cast("string").alias("item_no"),
        F.col("o_custkey").cast("string").alias("customer_no"),
        F.to_date("o_orderdate").alias("order_date"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("net_value"),
        F.col("o_orderpriority").alias("priority"),
    )
    return union_all([current_items, legacy_items])
