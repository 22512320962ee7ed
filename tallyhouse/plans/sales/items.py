"""Shared helpers for sales document items and for aggregating deliveries and invoices by order item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode, holds
from tallyhouse.functions.measures import sum_quantity
from tallyhouse.functions.money import scale_stored_amount
from tallyhouse.operators.changes import current_state
from tallyhouse.plans.context import Context
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.replication.erp import REPLICA, SALES_LOG, STATE_TABLE

ITEM_KEY = SALES_LOG.keys

# Document categories (vbtyp).
SALE, RETURN = "C", "H"
DELIVERY, RETURN_DELIVERY = "J", "T"
INVOICE, CREDIT_MEMO = "M", "O"
ORDER_CATEGORIES = (SALE, RETURN)
DELIVERY_CATEGORIES = (DELIVERY, RETURN_DELIVERY)
INVOICE_CATEGORIES = (INVOICE, CREDIT_MEMO)

# Labels for an item's overall processing status (gbsta).
PROCESSING_STATUS_LABELS = {
    "A": "Not yet Processed",
    "B": "Partially Processed",
    "C": "Completely Processed",
}


def has_document_category(*categories: str) -> Column:
    """Return whether an item's document category is one of ``categories``."""
    return F.col("vbtyp").isin(*categories)


def processing_status_label() -> Column:
    """Map an item's processing status code to its label."""
    return decode("gbsta", PROCESSING_STATUS_LABELS, "Not relevant").alias("processing")


def get_current_items(context: Context, *categories: str) -> DataFrame:
    """Return the current state of sales document items, optionally filtered to ``categories``."""
    if context.settings.from_replicas:
        items = (
            context.dataset(REPLICA).read(STATE_TABLE).drop(*SALES_LOG.control_columns)
        )
    else:
        items = current_state(context.table("sales_doc_log"), SALES_LOG)
    return items.filter(has_document_category(*categories)) if categories else items


def with_item_value(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the currency's ``decimal_factor`` and ``value``, the quantity times the decimal-adjusted net price."""
    return lookups.with_decimal_factor(items, "waerk").withColumn(
        "value", F.col("menge") * scale_stored_amount("netpr")
    )


def aggregate_order_progress(
    items: DataFrame, *columns: str, **measures: Column
) -> DataFrame:
    """Return one row per order item with its ``columns`` and its delivery and invoice totals.

    Order, delivery and invoice items are grouped by order item key in a single aggregation. This scans
    the items once and needs no join, so partial deliveries and partial invoices cannot cause fan-out.

    Args:
        measures: Additional aggregate expressions over an order item and its delivery and invoice items.
    """
    is_order = has_document_category(*ORDER_CATEGORIES)
    is_delivery = has_document_category(*DELIVERY_CATEGORIES)
    is_invoice = has_document_category(*INVOICE_CATEGORIES)

    def resolve_order_key(
        order_col: str, delivery_ref_col: str, invoice_ref_col: str
    ) -> Column:
        key = (
            F.when(is_order, F.col(order_col))
            .when(is_delivery, F.col(delivery_ref_col))
            .when(is_invoice, F.col(invoice_ref_col))
        )
        return key.alias(order_col)

    return (
        items.groupBy(
            resolve_order_key("vbeln", "vgbel", "aubel"),
            resolve_order_key("posnr", "vgpos", "aupos"),
        )
        .agg(
            F.bool_or(is_order).alias("_ordered"),
            *(
                F.max(F.when(is_order, F.col(column))).alias(column)
                for column in columns
            ),
            sum_quantity("menge", is_delivery).alias("delivered"),
            sum_quantity("menge", is_invoice).alias("billed"),
            F.count_if(is_delivery).alias("deliveries"),
            F.count_if(is_invoice).alias("invoices"),
            F.count_if(is_delivery & (F.col("podat") <= F.col("lfdat"))).alias(
                "punctual_deliveries"
            ),
            F.max(F.when(is_delivery, F.col("podat"))).alias("last_delivered_on"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .filter("_ordered")
        .drop("_ordered")
    )


def is_closed() -> Column:
    """Return whether ordered, delivered and billed quantities match in a row of :func:`aggregate_order_progress`."""
    return holds(
        (F.col("menge") == F.col("delivered")) & (F.col("menge") == F.col("billed"))
    )


def is_backordered() -> Column:
    """Return whether the ordered quantity exceeds the confirmed quantity."""
    return holds(F.col("menge") > F.col("bmeng"))
