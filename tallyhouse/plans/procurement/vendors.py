"""Vendor reports on delivery performance, invoice accuracy, spend and ESG scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.lists import deduplicate_by_field
from tallyhouse.functions.logic import explode_literals, holds, fill_null
from tallyhouse.functions.measures import sum_or_zero, total_amount, sum_quantity
from tallyhouse.functions.money import converted, scale_stored_amount
from tallyhouse.functions.parsing import parse_compact_date
from tallyhouse.operators.intervals import is_valid_on, with_valid_to
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.partners import with_partner
from tallyhouse.plans.finance.journal import posted_lines
from tallyhouse.plans.inventory.valuation import valuation_price, with_valuation
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.procurement.purchases import (
    GOODS_RECEIPT,
    PURCHASE_ITEM_KEY,
    REJECTION_MOVEMENT_TYPES,
    goods_receipts,
    invoice_totals,
)
from tallyhouse.settings import DEFAULTS, Settings

# The order types (bsart) of standard purchases, and the item category (pstyp) of consignment stock.
STANDARD_ORDER_TYPES = ("NB", "ENB")
CONSIGNMENT_ITEM_CATEGORY = "2"

PURCHASE_METRIC_COLUMNS = (
    "cycle_days",
    "on_time",
    "in_full",
    "otif",
    "invoice_accurate",
)


def evaluate_purchase_items(
    items: DataFrame, movements: DataFrame, journal_lines: DataFrame, key_date: date
) -> DataFrame:
    """Join standard purchase items to receipts and invoices, adding :data:`PURCHASE_METRIC_COLUMNS` once fully delivered."""
    is_receipt = F.col("bwart") == GOODS_RECEIPT
    ordered_qty = F.col("menge")
    receipts = (
        goods_receipts(movements, "bwart", "budat", "menge")
        .groupBy(*PURCHASE_ITEM_KEY)
        .agg(
            sum_quantity(
                F.when(is_receipt, F.col("menge")).otherwise(-F.col("menge"))
            ).alias("received"),
            sum_quantity("menge", F.col("bwart").isin(*REJECTION_MOVEMENT_TYPES)).alias(
                "rejected"
            ),
            F.max(F.when(is_receipt, F.col("budat"))).alias("received_on"),
        )
    )
    enriched_items = (
        items.filter(
            F.col("bsart").isin(*STANDARD_ORDER_TYPES)
            & ~F.col("pstyp").eqNullSafe(CONSIGNMENT_ITEM_CATEGORY)
        )
        .withColumn("due_date", F.array_max("schedule.eindt"))
        .join(receipts, PURCHASE_ITEM_KEY, "left")
        .join(invoice_totals(journal_lines), PURCHASE_ITEM_KEY, "left")
        .withColumns({name: fill_null(name, 0) for name in ("received", "rejected")})
    )
    on_time = holds(F.col("received_on") <= F.col("due_date"))
    in_full = F.col("received") * 100 >= ordered_qty * (100 - fill_null("untto", 0))
    within_overdelivery_tolerance = F.col("received") * 100 <= ordered_qty * (
        100 + fill_null("uebto", 0)
    )
    invoice_accurate = (
        in_full & within_overdelivery_tolerance & (F.col("invoiced") == ordered_qty)
    )
    metrics = {
        "cycle_days": fill_null(F.datediff("received_on", "bedat"), 0),
        "on_time": on_time,
        "in_full": in_full,
        "otif": on_time & in_full,
        "invoice_accurate": F.when(F.col("invoiced").isNotNull(), invoice_accurate),
    }
    is_complete = F.col("elikz").eqNullSafe("X")
    evaluated_items = enriched_items.withColumns(
        {name: F.when(is_complete, metrics[name]) for name in PURCHASE_METRIC_COLUMNS}
    )
    return evaluated_items.withColumn(
        "past_due", ~is_complete & holds(F.col("due_date") < F.lit(key_date))
    )


def vendor_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish lead time, rejections, on-time delivery and invoice accuracy for each standard purchase item."""
    context = Context(spark, data_dir, settings)
    columns = [
        *PURCHASE_ITEM_KEY,
        "lifnr",
        "due_date",
        "received",
        "rejected",
        "past_due",
        *PURCHASE_METRIC_COLUMNS,
    ]
    return context.publish(
        "vendor_performance", _load_evaluated_items(context).select(*columns)
    )


def with_price_variance(
    items: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add ``variance``, each item's absolute purchase price variance against the material valuation on the order date."""
    priced_items = lookups.with_decimal_factor(
        with_valuation(items, materials, "bedat"), "waers"
    )
    return priced_items.withColumn(
        "variance",
        scale_stored_amount(F.abs(valuation_price() - F.col("netpr"))) * F.col("menge"),
    )


def build_vendor_scorecard(
    evaluated_items: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate the output of :func:`evaluate_purchase_items` by vendor, company and currency."""
    return (
        with_price_variance(evaluated_items, materials, lookups)
        .groupBy("lifnr", "bukrs", "waers")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("on_time").alias("on_time_count"),
            F.count_if(~F.col("on_time")).alias("late_count"),
            F.count_if("in_full").alias("in_full_count"),
            F.count_if("invoice_accurate").alias("accurate_count"),
            F.count_if("past_due").alias("past_due_count"),
            F.count_if(F.col("rejected") > 0).alias("rejected_count"),
            _avg_lead_days(),
            total_amount("invoiced_value").alias("spend"),
            total_amount("variance").alias("price_variance"),
        )
    )


def vendor_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor's delivery metrics, average lead time, spend and purchase price variance."""
    context = Context(spark, data_dir, settings)
    return build_vendor_scorecard(
        _load_evaluated_items(context),
        context.table("material_master"),
        context.lookups,
    )


def aggregate_monthly_spend(
    evaluated_items: DataFrame,
    materials: DataFrame,
    partners: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Aggregate evaluated purchase items by vendor, order month and reporting currency, using order-date exchange rates."""
    items = with_price_variance(evaluated_items, materials, lookups).withColumn(
        "target", explode_literals(lookups.settings.currencies)
    )
    aggregations = {
        "item_count": F.count("*"),
        "invoice_lines": sum_or_zero("invoice_lines"),
        "spend": sum_or_zero(converted("invoiced_value")),
        "price_variance": sum_or_zero(converted("variance")),
        "incomplete": F.bool_or(F.col("rate").isNull()),
    }
    monthly_spend = (
        lookups.with_rate(items, "waers", "bedat", F.col("target"))
        .groupBy(
            "lifnr",
            month_start("bedat").alias("month_start"),
            F.col("target").alias("target_currency"),
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    enriched_spend = with_partner(
        monthly_spend, partners, "lifnr", vendor_name="name1", country="land1"
    )
    return enriched_spend.select(
        "lifnr",
        "month_start",
        "target_currency",
        "vendor_name",
        "country",
        *aggregations
    )


def group_vendor_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor's monthly spend and purchase price variance across all companies, per reporting currency."""
    context = Context(spark, data_dir, settings)
    materials = context.table("material_master")
    partners = context.table("business_partners")
    return aggregate_monthly_spend(
        _load_evaluated_items(context), materials, partners, context.lookups
    )


def vendor_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor's average days from order to complete delivery across all companies, for purchase planning."""
    context = Context(spark, data_dir, settings)
    lead_times = (
        _load_evaluated_items(context)
        .groupBy("lifnr")
        .agg(F.count("cycle_days").alias("delivered_items"), _avg_lead_days())
    )
    return with_partner(
        lead_times,
        context.table("business_partners"),
        "lifnr",
        vendor_name="name1",
        country="land1",
    )


def build_score_intervals(partners: DataFrame, key_date: date) -> DataFrame:
    """Build ESG score validity intervals. Each score is valid until the next one, or through ``key_date``."""
    scores = partners.select(
        F.col("partner_id").alias("lifnr"),
        F.inline(deduplicate_by_field("esg_scores", "load_date")),
    )
    dated_scores = scores.select(
        "lifnr",
        F.col("esg_ranking_score").alias("esg_score"),
        parse_compact_date("load_date").alias("valid_from"),
    )
    intervals = with_valid_to(
        dated_scores.filter(F.col("valid_from").isNotNull()), ["lifnr"], key_date
    )
    return intervals.filter(F.col("valid_from") <= F.col("valid_to"))


def vendor_esg_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each vendor's ESG score history as non-overlapping intervals."""
    return build_score_intervals(
        Context(spark, data_dir, settings).table("business_partners"), settings.key_date
    )


def aggregate_daily_sourcing(
    evaluated_items: DataFrame, score_intervals: DataFrame
) -> DataFrame:
    """Aggregate evaluated purchase items by vendor and order date, and join the ESG score valid on that date."""
    daily_metrics = (
        evaluated_items.filter(F.col("lifnr").isNotNull())
        .groupBy("lifnr", "bedat")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("on_time").alias("on_time_count"),
            F.count_if("otif").alias("otif_count"),
            F.count_if("invoice_accurate").alias("accurate_count"),
            F.count_if(F.col("rejected") > 0).alias("rejected_count"),
            F.avg("cycle_days").alias("lead_days"),
        )
    )
    return join_lookup(
        daily_metrics, score_intervals, ["lifnr"], condition=is_valid_on("bedat")
    )


def sustainable_sourcing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return vendor delivery performance with the ESG score as of each order date."""
    context = Context(spark, data_dir, settings)
    score_intervals = build_score_intervals(
        context.table("business_partners"), settings.key_date
    )
    return aggregate_daily_sourcing(_load_evaluated_items(context), score_intervals)


def _avg_lead_days() -> Column:
    """Average the cycle time to one decimal place, using decimal arithmetic so that ties round away from zero."""
    mean = F.try_divide(
        F.sum("cycle_days").cast("decimal(20,0)"), F.count("cycle_days")
    )
    return mean.cast("decimal(10,1)").alias("lead_days")


def _load_evaluated_items(context: Context) -> DataFrame:
    items = context.table("purchase_items")
    movements = context.table("stock_movements")
    return evaluate_purchase_items(
        items, movements, posted_lines(context), context.settings.key_date
    )
