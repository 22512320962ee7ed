"""Purchase order items and their delivery schedules, confirmations, goods receipts and invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import deduplicate_by_field, sum_entries
from tallyhouse.functions.logic import is_set, fill_null
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    QUANTITY_TYPE,
    converted,
    currency_column_name,
    apply_debit_credit_sign,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.joins import join_lookup, union_all, filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.finance.journal import LINE_KEY, posted_lines
from tallyhouse.plans.inventory.movements import deduplicate_movements
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings

PURCHASE_ITEM_KEY = ["ebeln", "ebelp"]

# Movement types (bwart): goods receipt, receipt reversal, and the two return-to-vendor types.
GOODS_RECEIPT, RECEIPT_REVERSAL = "101", "102"
REJECTION_MOVEMENT_TYPES = ("122", "161")
# Document types (blart) for vendor invoices and credit memos against a purchase order.
PURCHASE_DOCUMENT_TYPES = ("RE", "KG")


def goods_receipts(movements: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated goods receipts, reversals and returns for purchase items, with the given columns."""
    receipts = movements.filter(
        F.col("bwart").isin(GOODS_RECEIPT, RECEIPT_REVERSAL, *REJECTION_MOVEMENT_TYPES)
    )
    return deduplicate_movements(
        filter_not_null(receipts, PURCHASE_ITEM_KEY), *PURCHASE_ITEM_KEY, *columns
    )


def invoice_lines(lines: DataFrame) -> DataFrame:
    """Filter journal lines to vendor invoices and credit memos that reference a purchase order."""
    return lines.filter(
        F.col("blart").isin(*PURCHASE_DOCUMENT_TYPES) & F.col("ebeln").isNotNull()
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Count ``invoice_lines`` and sum ``invoiced`` quantity and ``invoiced_value``, net of credits, per invoiced item."""
    totals = {
        "invoice_lines": F.count("*"),
        "invoiced": fill_null(F.sum(apply_debit_credit_sign("menge")), 0),
        "invoiced_value": F.sum("amount"),
    }
    return (
        invoice_lines(lines)
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(*(value.alias(name) for name, value in totals.items()))
    )


def enrich_purchase_items(
    items: DataFrame, partners: DataFrame, lookups: Lookups
) -> DataFrame:
    """Enrich purchase items with decimal-adjusted amounts, vendor, fiscal period and group currency value.

    Values are unsigned; items flagged ``is_return`` reduce spend.
    """
    currency = lookups.settings.group_currency
    value = F.col("menge") * scale_stored_amount("netpr")
    items_with_rate = lookups.with_rate(
        lookups.with_decimal_factor(items, "waers"), "waers", "bedat", currency
    )
    return with_partner(
        lookups.with_fiscal_period(items_with_rate, "bedat"),
        partners,
        "lifnr",
        vendor_name="name1",
    ).select(
        *PURCHASE_ITEM_KEY,
        "bukrs",
        "bedat",
        *FISCAL_PERIOD,
        "lifnr",
        "vendor_name",
        "matnr",
        is_set("retpo").alias("is_return"),
        "menge",
        "waers",
        scale_stored_amount("netpr").cast(AMOUNT_TYPE).alias("net_price"),
        value.cast(AMOUNT_TYPE).alias("net_value"),
        converted(value).alias(currency_column_name("value", currency)),
    )


def purchase_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all purchase order items, enriched for spend analysis by vendor, material and fiscal period."""
    context = Context(spark, data_dir, settings)
    return enrich_purchase_items(
        context.table("purchase_items"),
        context.table("business_partners"),
        context.lookups,
    )


def build_purchase_history(
    items: DataFrame, movements: DataFrame, lines: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return one row per goods receipt or invoice line of a known purchase item, with signed, decimal-adjusted amounts."""
    receipts = goods_receipts(
        movements, "bukrs", "budat", "bwart", "shkzg", "menge", "dmbtr", "waers"
    )
    common_columns = [
        *PURCHASE_ITEM_KEY,
        "bukrs",
        "budat",
        apply_debit_credit_sign("menge").cast(QUANTITY_TYPE).alias("quantity"),
    ]
    receipt_events = lookups.with_decimal_factor(receipts, "waers").select(
        F.lit("receipt").alias("event_type"),
        F.col("mblnr").alias("document"),
        F.col("zeile").alias("document_line"),
        *common_columns,
        scale_stored_amount(apply_debit_credit_sign("dmbtr"))
        .cast(AMOUNT_TYPE)
        .alias("amount"),
        F.col("waers").alias("currency"),
        "bwart",
    )
    invoice_events = invoice_lines(lines).select(
        F.lit("invoice").alias("event_type"),
        F.col("belnr").alias("document"),
        F.col("buzei").alias("document_line"),
        *common_columns,
        F.col("amount").cast(AMOUNT_TYPE),
        F.col("hwaer").alias("currency"),
    )
    order_items = items.select(*PURCHASE_ITEM_KEY, "lifnr", "matnr")
    return join_lookup(
        union_all([receipt_events, invoice_events]),
        order_items,
        PURCHASE_ITEM_KEY,
        "inner",
    )


def purchase_order_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each purchase item's history of goods receipts, returns, invoices and credit memos."""
    context = Context(spark, data_dir, settings)
    items = context.table("purchase_items")
    movements = context.table("stock_movements")
    return build_purchase_history(
        items, movements, posted_lines(context), context.lookups
    )


def prorate_purchases(
    items: DataFrame, movements: DataFrame, lines: DataFrame, lookups: Lookups
) -> DataFrame:
    """Prorate each purchase item's ordered, received and invoiced totals across its account assignments by quantity."""
    receipts = (
        goods_receipts(movements, "budat", "shkzg", "menge")
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(
            F.sum(apply_debit_credit_sign("menge")).alias("received"),
            F.max(F.struct("budat", "mblnr"))["mblnr"].alias("last_receipt"),
        )
    )
    totals = {
        "order_value": F.col("menge") * scale_stored_amount("netpr"),
        "received": fill_null("received", 0),
        "invoiced": fill_null("invoiced", 0),
        "invoiced_value": fill_null("invoiced_value", 0),
        "open_quantity": F.col("menge") - fill_null("received", 0),
    }
    share = F.when(F.col("index").isNull(), 1.0).otherwise(
        safe_divide("entry.menge", "menge")
    )
    return (
        lookups.with_decimal_factor(items, "waers")
        .join(receipts, PURCHASE_ITEM_KEY, "left")
        .join(invoice_totals(lines), PURCHASE_ITEM_KEY, "left")
        .select("*", F.posexplode_outer("assignments").alias("index", "entry"))
        .select(
            *PURCHASE_ITEM_KEY,
            fill_null(F.col("index") + 1, 0).alias("entry_no"),
            "entry.kostl",
            share.alias("share"),
            *(
                (value.cast("double") * share).alias(name)
                for name, value in totals.items()
            ),
            "last_receipt",
        )
    )


def purchase_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report ordered, received, invoiced and open totals per purchase item and cost centre."""
    context = Context(spark, data_dir, settings)
    items = context.table("purchase_items")
    movements = context.table("stock_movements")
    return prorate_purchases(items, movements, posted_lines(context), context.lookups)


def join_invoices_to_assignments(
    items: DataFrame, lines: DataFrame, lookups: Lookups
) -> DataFrame:
    """Join invoice lines to account assignments, keeping unmatched rows from both. Invoice values take precedence.

    Uses a left join plus an anti join because Spark cannot split a skewed key in a full outer join.
    """
    join_keys = [*PURCHASE_ITEM_KEY, "zekkn"]
    item_assignments = lookups.with_decimal_factor(items, "waers").select(
        *PURCHASE_ITEM_KEY,
        scale_stored_amount("netpr").alias("price"),
        F.inline(deduplicate_by_field("assignments", "zekkn")),
    )
    assignment_struct = F.struct(
        "kostl",
        "menge",
        (F.col("menge") * F.col("price")).cast(AMOUNT_TYPE).alias("value"),
    )
    assignments = item_assignments.select(
        *join_keys, assignment_struct.alias("assigned")
    )
    invoices = invoice_lines(lines).select(
        *LINE_KEY,
        *join_keys,
        "rcntr",
        apply_debit_credit_sign("menge").alias("quantity"),
        "amount",
    )

    joined = join_lookup(invoices, assignments, join_keys)
    joined = joined.withColumn(
        "origin", F.when(F.col("assigned").isNull(), "invoice").otherwise("both")
    )
    unmatched_assignments = assignments.join(
        invoices.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_all(
        [joined, unmatched_assignments.withColumn("origin", F.lit("assignment"))]
    ).select(
        *LINE_KEY,
        *join_keys,
        "origin",
        F.coalesce("rcntr", "assigned.kostl").alias("cost_center"),
        F.coalesce("quantity", "assigned.menge").cast(QUANTITY_TYPE).alias("quantity"),
        F.coalesce("amount", "assigned.value").alias("amount"),
    )


def vendor_invoice_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match vendor invoice lines to account assignments, including uninvoiced assignments and unassigned lines."""
    context = Context(spark, data_dir, settings)
    return join_invoices_to_assignments(
        context.table("purchase_items"), posted_lines(context), context.lookups
    )


def schedule_lines(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Explode delivery schedules to one row per entry. Return item quantities are negated, except the open quantity."""
    confirmed = sum_entries(
        "confirmations", lambda entry: entry["menge"], QUANTITY_TYPE
    )
    confirmation_columns = {
        "confirmed": fill_null(confirmed, 0),
        "last_confirmed": F.array_max("confirmations.eindt"),
    }
    scheduled = F.col("entry.menge")
    received = F.col("entry.wemng")
    sign = F.when(is_set("retpo"), -1).otherwise(1)
    quantities = {
        "scheduled": sign * scheduled,
        "received": sign * received,
        "pending": sign * (scheduled - received),
        "open_quantity": F.when(
            (F.col("elikz") == "X") | (received > scheduled), 0
        ).otherwise(scheduled - received),
        "in_transit": F.col("entry.wamng") - received,
    }
    return (
        with_partner(
            items.withColumns(confirmation_columns),
            partners,
            "lifnr",
            vendor_name="name1",
        )
        .select("*", F.posexplode("schedule").alias("index", "entry"))
        .select(
            *PURCHASE_ITEM_KEY,
            (F.col("index") + 1).alias("entry_no"),
            "vendor_name",
            F.col("entry.eindt").alias("due_date"),
            *(
                quantity.cast(QUANTITY_TYPE).alias(name)
                for name, quantity in quantities.items()
            ),
            *confirmation_columns,
        )
    )


def po_open_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report pending, open and in-transit quantities per purchase schedule line, with vendor confirmation totals."""
    context = Context(spark, data_dir, settings)
    return schedule_lines(
        context.table("purchase_items"), context.table("business_partners")
    )


def schedule_totals(items: DataFrame) -> DataFrame:
    """Sum scheduled and received quantities over each item's schedule array. Return item quantities are negated."""
    sign = F.when(is_set("retpo"), -1).otherwise(1)
    scheduled = sign * fill_null(
        sum_entries("schedule", lambda entry: entry["menge"], QUANTITY_TYPE), 0
    )
    received = sign * fill_null(
        sum_entries("schedule", lambda entry: entry["wemng"], QUANTITY_TYPE), 0
    )
    totals = items.select(
        *PURCHASE_ITEM_KEY,
        "lifnr",
        "matnr",
        scheduled.cast(QUANTITY_TYPE).alias("scheduled"),
        received.cast(QUANTITY_TYPE).alias("received"),
    )
    return totals.withColumn(
        "pending", (F.col("scheduled") - F.col("received")).cast(QUANTITY_TYPE)
    )


def po_fulfillment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report scheduled, received and pending quantities per purchase item."""
    return schedule_totals(Context(spark, data_dir, settings).table("purchase_items"))


def explode_confirmations(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one row per confirmation, with its delay in days relative to the item's last scheduled date."""
    items_with_vendor = with_partner(items, partners, "lifnr", vendor_name="name1")
    return (
        items_with_vendor.withColumn("due_date", F.array_max("schedule.eindt"))
        .select("*", F.posexplode("confirmations").alias("index", "entry"))
        .select(
            *PURCHASE_ITEM_KEY,
            (F.col("index") + 1).alias("entry_no"),
            "lifnr",
            "vendor_name",
            "due_date",
            F.col("entry.eindt").alias("confirmed_date"),
            F.col("entry.menge").cast(QUANTITY_TYPE).alias("confirmed"),
            F.datediff("entry.eindt", "due_date").alias("slip_days"),
        )
    )


def vendor_confirmations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report vendor-confirmed quantities and delivery dates against the requested delivery date."""
    context = Context(spark, data_dir, settings)
    return explode_confirmations(
        context.table("purchase_items"), context.table("business_partners")
    )
