"""Inventory availability reports: stock on hand, stock versus demand and slow-moving stock."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode, fill_null
from tallyhouse.functions.measures import (
    percent,
    safe_divide,
    sum_or_zero,
    sum_quantity,
)
from tallyhouse.functions.money import AMOUNT_TYPE, QUANTITY_TYPE
from tallyhouse.operators.joins import filter_not_null
from tallyhouse.plans.context import Context
from tallyhouse.plans.dimensions.materials import with_material
from tallyhouse.plans.inventory.movements import (
    DELIVERY_ISSUES,
    MOVEMENT_KEY,
    PRODUCTION_ISSUES,
    UNRESTRICTED,
    by_material_type,
    classify_movements,
    deduplicate_movements,
    net_issued_quantity,
)
from tallyhouse.plans.lookups import Lookups
from tallyhouse.plans.sales.items import (
    SALE,
    get_current_items,
    has_document_category,
    aggregate_order_progress,
)
from tallyhouse.settings import DEFAULTS, Settings

# Maps each stock type to its storage-location quantity column.
STOCK_TYPES = {
    "unrestricted": "labst",
    "inspection": "insme",
    "blocked": "speme",
    "returns": "retme",
    "transfer": "umlme",
}

# Annual consumption as a percentage of stock below which a material is slow-moving, by material type.
SLOW_MOVING_THRESHOLD_PERCENT = {"FERT": 50, "HALB": 60, "ROH": 60, "HIBE": 60}

RECENT_DAYS = 7


def unrestricted_movements(movements: DataFrame) -> DataFrame:
    """Return deduplicated movements of unrestricted stock, each with a signed ``quantity`` and a count of one."""
    unrestricted = classify_movements(movements).filter(
        F.col("stock_class") == UNRESTRICTED
    )
    deduplicated = deduplicate_movements(
        unrestricted, "matnr", "werks", "budat", "quantity"
    )
    metrics = [
        F.col("quantity").cast(QUANTITY_TYPE),
        F.lit(1).cast("long").alias("movements"),
    ]
    return deduplicated.select(*MOVEMENT_KEY, "matnr", "werks", "budat", *metrics)


def add_to_balances(
    balances: DataFrame | None, movements: DataFrame, key_date: date
) -> DataFrame:
    """Merge :func:`unrestricted_movements`, without their key columns, into the balances per material and plant.

    Older postings are compacted into one settled row. Recent postings keep one row per day, so each day can be
    added to the settled balance as the key date advances.
    """
    combined = movements if balances is None else balances.unionByName(movements)
    return (
        combined.groupBy(
            "matnr",
            "werks",
            F.when(_is_recent(key_date), F.col("budat")).alias("recent_day"),
        )
        .agg(
            F.max("budat").alias("budat"),
            sum_quantity("quantity").alias("quantity"),
            sum_or_zero("movements").alias("movements"),
        )
        .drop("recent_day")
    )


def on_hand(balances: DataFrame, key_date: date) -> DataFrame:
    """Compute stock per material and plant as of ``key_date``, split into a settled balance and recent movements."""
    return (
        balances.filter(F.col("budat") <= F.lit(key_date))
        .groupBy("matnr", "werks")
        .agg(
            sum_quantity("quantity", ~_is_recent(key_date)).alias("settled"),
            sum_quantity("quantity", _is_recent(key_date)).alias("recent"),
            sum_quantity("quantity").alias("on_hand"),
            sum_or_zero("movements").alias("movements"),
            F.max("budat").alias("last_posting"),
        )
    )


def stock_on_hand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute unrestricted stock per material and plant as of the key date, from all movements in one batch."""
    movements = Context(spark, data_dir, settings).table("stock_movements")
    return on_hand(unrestricted_movements(movements), settings.key_date)


def compute_stock_usage(
    movements: DataFrame, materials: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compare stock per material and plant with consumption in the twelve months before the key date.

    Materials missing from the material master are excluded.
    """
    key_date = lookups.settings.key_date
    group_keys = ["matnr", "werks", "waers"]
    lookback_start = lookups.settings.ago(months=12)
    lookback_days = (key_date - lookback_start).days + 1
    is_unrestricted = F.col("stock_class") == UNRESTRICTED
    is_in_lookback = F.col("budat") >= F.lit(lookback_start)
    posted_movements = classify_movements(movements).filter(
        F.col("budat") < F.lit(key_date)
    )
    totals = (
        deduplicate_movements(
            posted_movements,
            *group_keys,
            "budat",
            "bwart",
            "stock_class",
            "quantity",
            "stored_amount",
        )
        .groupBy(*group_keys)
        .agg(
            sum_quantity("quantity", is_unrestricted).alias("on_hand"),
            sum_or_zero("stored_amount", is_unrestricted).alias("stored_value"),
            net_issued_quantity(DELIVERY_ISSUES, is_in_lookback).alias("delivered"),
            net_issued_quantity(PRODUCTION_ISSUES, is_in_lookback).alias("used"),
        )
    )
    stock = lookups.with_decimal_factor(
        with_material(totals, materials, "mtart", how="inner"), "waers"
    ).withColumns(
        {
            "on_hand_value": (F.col("stored_value") * F.col("decimal_factor")).cast(
                AMOUNT_TYPE
            ),
            "consumed": fill_null(
                by_material_type(F.col("delivered"), F.col("used")), 0
            ),
        }
    )
    exact_usage_percent = fill_null(
        F.try_divide(F.col("consumed") * 100, F.col("on_hand")), 0
    )
    is_slow = exact_usage_percent < decode("mtart", SLOW_MOVING_THRESHOLD_PERCENT, 0)
    return stock.select(
        *group_keys,
        "on_hand",
        "on_hand_value",
        "consumed",
        fill_null(percent("consumed", "on_hand"), 0.0).alias("usage_percent"),
        fill_null(safe_divide(F.col("on_hand") * lookback_days, "consumed"), 0.0).alias(
            "days_of_supply"
        ),
        is_slow.alias("is_slow"),
        F.when(is_slow, F.col("on_hand_value")).otherwise(0).alias("slow_value"),
    )


def slow_moving_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days of supply and the value of slow-moving stock per material and plant."""
    context = Context(spark, data_dir, settings)
    return compute_stock_usage(
        context.table("stock_movements"),
        context.table("material_master"),
        context.lookups,
    )


def unpivot_stock(materials: DataFrame) -> DataFrame:
    """Unpivot stock quantities to one row per material, storage location and stock type in :data:`STOCK_TYPES`."""
    stock_keys = ["matnr", "werks", "lgort"]
    quantities = [
        F.col(column).alias(stock_type) for stock_type, column in STOCK_TYPES.items()
    ]
    return (
        materials.select("matnr", "meins", F.inline("stocks"))
        .unpivot([*stock_keys, "meins"], quantities, "stock_type", "quantity")
        .filter(F.col("quantity").isNotNull())
        .groupBy(*stock_keys, "stock_type", "meins")
        .agg(sum_quantity("quantity").alias("quantity"))
        .select(*stock_keys, "stock_type", "quantity", "meins")
    )


def stock_by_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest recorded stock per material, storage location and stock type."""
    return unpivot_stock(Context(spark, data_dir, settings).table("material_master"))


def compare_with_demand(items: DataFrame, materials: DataFrame) -> DataFrame:
    """Compare undelivered sales order quantities with recorded unrestricted stock per material and plant."""
    join_keys = ["matnr", "werks"]
    demand = (
        filter_not_null(
            aggregate_order_progress(items, "vbtyp", "menge", *join_keys).filter(
                has_document_category(SALE)
            ),
            join_keys,
        )
        .groupBy(*join_keys)
        .agg(
            sum_quantity("menge").alias("ordered"),
            sum_quantity("delivered").alias("delivered"),
        )
        .withColumn(
            "pending", (F.col("ordered") - F.col("delivered")).cast(QUANTITY_TYPE)
        )
    )
    stock = (
        materials.select("matnr", F.inline("stocks"))
        .groupBy(*join_keys)
        .agg(F.sum(STOCK_TYPES["unrestricted"]).alias("unrestricted"))
    )
    shortfall = F.greatest(
        F.col("pending") - fill_null("unrestricted", 0), F.lit(0)
    ).cast(QUANTITY_TYPE)
    return demand.join(stock, join_keys, "left").withColumn("shortfall", shortfall)


def stock_vs_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pending deliveries, unrestricted stock and any shortfall per material and plant."""
    context = Context(spark, data_dir, settings)
    return compare_with_demand(
        get_current_items(context), context.table("material_master")
    )


def _is_recent(key_date: date) -> Column:
    return F.col("budat") >= F.lit(key_date - timedelta(days=RECENT_DAYS))
