"""Inventory valuation: material ledger, weekly stock value, cost of goods sold and inventory turnover."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE, month_start
from tallyhouse.functions.lists import deduplicate_by_field
from tallyhouse.functions.logic import fill_null
from tallyhouse.functions.measures import safe_divide, sum_or_zero, sum_quantity
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    converted,
    currency_column_name,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import FISCAL_PERIOD
from tallyhouse.operators.intervals import is_valid_on
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.series import (
    MONTH,
    WEEK,
    forward_fill_periods,
    split_by_intervals,
    with_balances,
)
from tallyhouse.plans.context import Context
from tallyhouse.plans.inventory.movements import (
    BLOCKED_RETURNS,
    DELIVERY_ISSUES,
    by_material_type,
    classify_movements,
    deduplicate_movements,
    net_issued_quantity,
    quantity_totals,
)
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings, month_end
from tallyhouse.sinks.folders import materialize

VALUATION_KEY = ("matnr", "werks")
# Maps each material ledger measure to its source field in a valuation record.
LEDGER_MEASURES = {
    "standard_cost": "stprs",
    "moving_average": "verpr",
    "stock_value": "salk3",
}
# Book value, book value of expired batches, and stock value at the effective prices.
VALUE_KINDS = ("book", "obsolete", "stock")
# Holds the product of a quantity and a stored price without rounding.
STORED_VALUE_TYPE = "decimal(24,5)"


def ledger_intervals(materials: DataFrame, end_date: date = OPEN_END_DATE) -> DataFrame:
    """Build validity intervals of unscaled :data:`LEDGER_MEASURES` per material and plant from valuations up to ``end_date``.

    Null measures are forward-filled from earlier valuations. If a month has several valuations, the first in the array
    takes precedence. An extra interval with a null start and null measures covers the time before the first valuation.
    """
    valuations = (
        materials.select(
            "matnr", "mtart", F.posexplode("valuations").alias("index", "entry")
        )
        .select("matnr", "mtart", "index", "entry.*")
        .filter(F.col("werks").isNotNull() & (F.col("month_start") <= F.lit(end_date)))
    )
    valuation_window = Window.partitionBy(*VALUATION_KEY).orderBy(
        "month_start", F.desc("index")
    )
    valuation_interval = F.struct(
        F.col("month_start").alias("valid_from"),
        fill_null(
            F.date_sub(F.lead("month_start").over(valuation_window), 1), OPEN_END_DATE
        ).alias("valid_to"),
        *(
            F.last(field, ignorenulls=True).over(valuation_window).alias(name)
            for name, field in LEDGER_MEASURES.items()
        ),
    )
    initial_interval = F.struct(
        F.lit(None).alias("valid_from"),
        F.date_sub("month_start", 1).alias("valid_to"),
        *(F.lit(None).alias(name) for name in LEDGER_MEASURES),
    )
    intervals = F.when(
        F.row_number().over(valuation_window) == 1,
        F.array(initial_interval, valuation_interval),
    ).otherwise(F.array(valuation_interval))
    return (
        valuations.withColumn("intervals", intervals)
        .select(*VALUATION_KEY, "mtart", F.inline("intervals"))
        .filter(
            F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("valid_to"))
        )
    )


def with_valuation(df: DataFrame, materials: DataFrame, date_column: str) -> DataFrame:
    """Add the unscaled :data:`LEDGER_MEASURES` for each row's material and plant as of ``date_column``."""
    return join_lookup(
        df,
        ledger_intervals(materials),
        VALUATION_KEY,
        condition=is_valid_on(date_column),
    )


def valuation_price() -> Column:
    """Return a material's unscaled valuation price: standard cost if produced, moving average if purchased."""
    return by_material_type(F.col("standard_cost"), F.col("moving_average"))


def ledger_months(
    materials: DataFrame, movements: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return scaled month-end :data:`LEDGER_MEASURES` from each material's first valuation to the key date.

    Valuations use the currency of the plant's movements. For plants without movements, ``waers`` is null and the
    measures are left unscaled.
    """
    key_date = lookups.settings.key_date
    first_month = month_start("valid_from")
    last_month = F.least(
        F.add_months(month_start(F.date_add("valid_to", 1)), -1),
        F.lit(MONTH.start_of(key_date)),
    )
    intervals = ledger_intervals(materials, month_end(key_date)).filter(
        first_month <= last_month
    )
    plant_currencies = movements.select("werks", "waers").distinct()
    enriched = lookups.with_decimal_factor(
        join_lookup(intervals, plant_currencies, ["werks"]), "waers"
    )
    return enriched.select(
        *VALUATION_KEY,
        "waers",
        F.explode(
            F.sequence(first_month, last_month, F.make_ym_interval(months=F.lit(1)))
        ).alias("month_start"),
        *(
            scale_stored_amount(name).cast(AMOUNT_TYPE).alias(name)
            for name in LEDGER_MEASURES
        ),
    )


def material_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return standard cost, moving average price and stock value per material, plant and month, in plant currency."""
    context = Context(spark, data_dir, settings)
    return ledger_months(
        context.table("material_master"),
        context.table("stock_movements"),
        context.lookups,
    )


def expired_batches(materials: DataFrame, key_date: date) -> DataFrame:
    """Return the batches whose shelf life ended before ``key_date``."""
    batches = materials.select(
        "matnr", "mhdhb", F.inline(deduplicate_by_field("batches", "charg"))
    )
    return batches.filter(F.date_add("hsdat", "mhdhb") < F.lit(key_date)).select(
        "matnr", "charg"
    )


def value_weekly_stock(
    movements: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute weekly stock value at the effective price, and the expired quantity, per plant and batch.

    Values are computed only when the quantity or price changes; the remaining weeks are forward-filled last.
    """
    series_key = [*VALUATION_KEY, "charg", "waers"]
    key_date = lookups.settings.key_date
    owned_movements = classify_movements(movements).filter(
        F.col("stock_class") != BLOCKED_RETURNS
    )
    totals = quantity_totals(owned_movements, series_key, WEEK)
    balances = with_balances(
        totals, series_key, WEEK, key_date, {"quantity": "moved_quantity"}
    )
    expired = expired_batches(materials, key_date).withColumn(
        "is_obsolete", F.lit(True)
    )
    flagged_balances = lookups.with_decimal_factor(
        join_lookup(balances, expired, ["matnr", "charg"]), "waers"
    )
    price = scale_stored_amount(valuation_price())
    measures = {
        "unit_price": price.cast(AMOUNT_TYPE),
        "stock_value": fill_null(F.col("quantity") * price, 0).cast(AMOUNT_TYPE),
        "obsolete_quantity": F.when(F.col("is_obsolete"), F.col("quantity")).otherwise(
            0
        ),
    }
    valued_stock = split_by_intervals(
        flagged_balances, ledger_intervals(materials, key_date), VALUATION_KEY, WEEK
    ).withColumns(measures)
    return forward_fill_periods(valued_stock, WEEK).select(
        *series_key, F.col("period_end").alias("week_end"), "quantity", *measures
    )


def inventory_by_plant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each plant's weekly stock value and obsolete quantity."""
    context = Context(spark, data_dir, settings)
    valued_stock = value_weekly_stock(
        context.table("stock_movements"),
        context.table("material_master"),
        context.lookups,
    )
    return context.publish("inventory_by_plant", valued_stock)


def value_group_stock(
    movements: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute weekly book, obsolete and stock value per company, plant and stock class, in local and group currency.

    Each material's value becomes a positive delta in the week it takes effect and a negative delta in the week it
    changes. Only the deltas are summed, so unchanged weeks are forward-filled per plant rather than per material.
    """
    series_key = ["bukrs", "werks", "waers", "stock_class"]
    settings = lookups.settings
    owned_movements = classify_movements(movements).filter(
        F.col("stock_class") != BLOCKED_RETURNS
    )
    expired = expired_batches(materials, settings.key_date).withColumn(
        "is_obsolete", F.lit(True)
    )
    deduplicated = deduplicate_movements(
        owned_movements,
        *series_key,
        "matnr",
        "charg",
        "budat",
        "quantity",
        "stored_amount",
    )
    flagged_movements = join_lookup(deduplicated, expired, ["matnr", "charg"])
    grouped_by_week = flagged_movements.groupBy(
        *series_key, "matnr", WEEK.end_of("budat").alias("period_end")
    )
    amount_aggs = [
        sum_or_zero("stored_amount").alias("book"),
        sum_or_zero("stored_amount", F.col("is_obsolete")).alias("obsolete"),
    ]
    totals = materialize(
        grouped_by_week.agg(
            sum_quantity("quantity").alias("moved_quantity"), *amount_aggs
        )
    )

    stock = with_balances(
        totals,
        [*series_key, "matnr"],
        WEEK,
        settings.key_date,
        {"quantity": "moved_quantity"},
    )
    priced_stock = split_by_intervals(
        stock, ledger_intervals(materials, settings.key_date), VALUATION_KEY, WEEK
    )
    stock_value = (F.col("quantity") * valuation_price()).cast(STORED_VALUE_TYPE)
    value_deltas = F.explode(
        F.create_map("period_end", stock_value, "stands_until", -stock_value)
    ).alias("period_end", "stock")
    weekly_deltas = union_all(
        [totals, priced_stock.select(*series_key, value_deltas)]
    ).groupBy(*series_key, "period_end")
    weekly_deltas = weekly_deltas.agg(
        *(sum_or_zero(kind).cast(STORED_VALUE_TYPE).alias(kind) for kind in VALUE_KINDS)
    )

    balances = with_balances(
        weekly_deltas,
        series_key,
        WEEK,
        settings.key_date,
        {kind: kind for kind in VALUE_KINDS},
    )
    weekly_balances = lookups.with_decimal_factor(
        forward_fill_periods(balances, WEEK), "waers"
    )
    with_exchange_rate = lookups.with_rate(
        weekly_balances,
        "waers",
        F.least("period_end", F.lit(settings.key_date)),
        settings.group_currency,
    )
    return lookups.with_fiscal_period(with_exchange_rate, "period_end").select(
        *series_key,
        F.col("period_end").alias("week_end"),
        *FISCAL_PERIOD,
        *(
            scale_stored_amount(kind).cast(AMOUNT_TYPE).alias(f"{kind}_value")
            for kind in VALUE_KINDS
        ),
        *(
            converted(scale_stored_amount(kind)).alias(
                currency_column_name(kind, settings.group_currency)
            )
            for kind in VALUE_KINDS
        ),
    )


def group_stock_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly stock value by company, plant, stock class and fiscal period, in group currency for consolidation."""
    context = Context(spark, data_dir, settings)
    return value_group_stock(
        context.table("stock_movements"),
        context.table("material_master"),
        context.lookups,
    )


def daily_cost_of_goods(
    movements: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute ``cogs`` as goods issued to deliveries at standard cost, per company, material, plant and day."""
    group_key = ["bukrs", *VALUATION_KEY, "waers", "budat"]
    delivery_issues = classify_movements(movements).filter(
        F.col("bwart").isin(*DELIVERY_ISSUES)
    )
    daily_issues = (
        deduplicate_movements(delivery_issues, *group_key, "quantity")
        .groupBy(*group_key)
        .agg((-F.sum("quantity")).alias("issued"))
    )
    priced_issues = lookups.with_decimal_factor(
        with_valuation(daily_issues, materials, "budat"), "waers"
    )
    return priced_issues.select(
        *group_key,
        (F.col("issued") * scale_stored_amount("standard_cost")).alias("cogs"),
    )


def monthly_inventory_turnover(
    movements: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute turnover as monthly cost of goods sold divided by the average stock value of the previous two months."""
    series_key = [*VALUATION_KEY, "waers"]
    monthly_issues = (
        deduplicate_movements(
            classify_movements(movements).filter(F.col("matnr").isNotNull()),
            *series_key,
            "budat",
            "bwart",
            "quantity",
        )
        .groupBy(*series_key, MONTH.end_of("budat").alias("period_end"))
        .agg(net_issued_quantity(DELIVERY_ISSUES).alias("issued"))
    )
    intervals = lookups.with_decimal_factor(
        with_balances(monthly_issues, series_key, MONTH, lookups.settings.key_date, {}),
        "waers",
    )
    valued_intervals = split_by_intervals(
        intervals, ledger_intervals(materials), VALUATION_KEY, MONTH, ["issued"]
    )
    valued_intervals = valued_intervals.withColumns(
        {
            name: scale_stored_amount(name).cast(AMOUNT_TYPE)
            for name in ("standard_cost", "stock_value")
        }
    )
    month_window = Window.partitionBy(*series_key).orderBy("period_end")
    value_lag1, value_lag2 = (
        F.lag("stock_value", offset).over(month_window) for offset in (1, 2)
    )
    monthly_measures = forward_fill_periods(valued_intervals, MONTH, ["issued"]).select(
        *series_key,
        F.col("period_end").alias("month_end"),
        "standard_cost",
        "stock_value",
        "issued",
        (F.col("issued") * F.col("standard_cost")).cast(AMOUNT_TYPE).alias("cogs"),
        (F.coalesce(value_lag1 + value_lag2, value_lag1, value_lag2) / 2)
        .cast(AMOUNT_TYPE)
        .alias("average_value"),
    )
    return monthly_measures.withColumn(
        "turns", fill_null(safe_divide("cogs", "average_value"), 0.0)
    )


def inventory_turns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write monthly cost of goods sold and inventory turnover per material and plant."""
    context = Context(spark, data_dir, settings)
    turnover = monthly_inventory_turnover(
        context.table("stock_movements"),
        context.table("material_master"),
        context.lookups,
    )
    return context.publish("inventory_turns", turnover)
