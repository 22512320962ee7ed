"""Deduplicate goods movements, classify them by stock class, and aggregate them per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import decode, is_set
from tallyhouse.functions.measures import sum_quantity
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    QUANTITY_TYPE,
    apply_debit_credit_sign,
    scale_stored_amount,
)
from tallyhouse.operators.calendars import calendar_attributes
from tallyhouse.operators.series import Grain
from tallyhouse.plans.context import Context
from tallyhouse.plans.lookups import Lookups
from tallyhouse.settings import DEFAULTS, Settings

MOVEMENT_KEY = ("mblnr", "zeile")

UNRESTRICTED = "Unrestricted"
BLOCKED_RETURNS = "BlockedReturns"

# Stock class affected by a transfer posting, by movement type (bwart) and debit/credit indicator (shkzg).
TRANSFER_CLASSES = {
    UNRESTRICTED: ("321S", "324S", "342S", "343S", "322H", "323H", "341H", "344H"),
    "QualityInspection": ("322S", "323S", "349S", "321H", "324H", "350H"),
    "Blocked": ("344S", "350S", "343H", "349H"),
    BLOCKED_RETURNS: ("651S",),
    "InTransit": ("351S", "352H"),
    "Restricted": ("341S", "342H"),
}

# The newer ERP generation provides the stock class directly as a stock status (bstaus_sg).
STATUS_CLASSES = {
    "A": UNRESTRICTED,
    "B": "QualityInspection",
    "C": BLOCKED_RETURNS,
    "D": "Blocked",
    "E": "Restricted",
    "F": "StockTransfer",
    "H": "InTransit",
    "K": "CustomerConsignment",
    "Q": "ProvidedToVendor",
}

# Movement types for goods issues to deliveries and to production orders, each with its reversal.
DELIVERY_ISSUES = ("601", "602")
PRODUCTION_ISSUES = ("261", "262")

# Material types (mtart): finished and semi-finished goods; raw materials and supplies.
PRODUCED_TYPES = ("FERT", "HALB")
PURCHASED_TYPES = ("ROH", "HIBE")


def stock_class() -> Column:
    """Derive a movement's stock class from its stock type, transfer type or ownership, in order of precedence."""
    stock_type = F.col("insmk")
    transfer_code = F.concat("bwart", "shkzg")
    case_expr = (
        F.when(stock_type.isin("3", "S"), "Blocked")
        .when(stock_type.isin("2", "X"), "QualityInspection")
        .when(is_set(stock_type) & (stock_type != "F"), UNRESTRICTED)
    )
    for class_name, transfer_codes in TRANSFER_CLASSES.items():
        case_expr = case_expr.when(transfer_code.isin(*transfer_codes), class_name)
    return case_expr.when(F.col("sobkz") == "K", "VendorManaged").otherwise(
        UNRESTRICTED
    )


def stock_class_by_status() -> Column:
    """Derive a movement's stock class from its stock status."""
    is_vendor_owned = (F.col("bstaus_sg") == "A") & (F.col("sobkz") == "K")
    return F.when(is_vendor_owned, "VendorManaged").otherwise(
        decode("bstaus_sg", STATUS_CLASSES)
    )


def by_material_type(produced: Column, purchased: Column) -> Column:
    """Return ``produced`` for produced materials, ``purchased`` for purchased materials, and null otherwise."""
    return F.when(F.col("mtart").isin(*PRODUCED_TYPES), produced).when(
        F.col("mtart").isin(*PURCHASED_TYPES), purchased
    )


def classify_movements(movements: DataFrame) -> DataFrame:
    """Add ``stock_class`` and the signed ``quantity`` and ``stored_amount``, which are negative for goods issues."""
    class_expr = (
        stock_class_by_status() if "bstaus_sg" in movements.columns else stock_class()
    )
    return movements.withColumns(
        {
            "stock_class": class_expr,
            "quantity": apply_debit_credit_sign("menge"),
            "stored_amount": apply_debit_credit_sign("dmbtr"),
        }
    )


def deduplicate_movements(movements: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on the movement key and ``columns``. Replication creates exact duplicates, so no tiebreaker is needed."""
    return movements.select(*dict.fromkeys([*MOVEMENT_KEY, *columns])).distinct()


def goods_movement_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated, classified goods movements with signed, scaled amounts for stock report drill-downs."""
    context = Context(spark, data_dir, settings)
    calendar = calendar_attributes("budat")
    columns = [
        "budat",
        "bukrs",
        "werks",
        "lgort",
        "matnr",
        "charg",
        "bwart",
        "shkzg",
        "meins",
        "waers",
        "ebeln",
        "ebelp",
    ]
    deduplicated = deduplicate_movements(
        classify_movements(context.table("stock_movements")),
        *columns,
        "stock_class",
        "quantity",
        "stored_amount",
    )
    return context.lookups.with_decimal_factor(deduplicated, "waers").select(
        *MOVEMENT_KEY,
        *columns,
        "stock_class",
        F.col("quantity").cast(QUANTITY_TYPE),
        scale_stored_amount("stored_amount").cast(AMOUNT_TYPE).alias("amount"),
        *(
            calendar[name].alias(name)
            for name in ("cal_year", "cal_quarter", "cal_month", "cal_week", "week_end")
        ),
    )


def net_issued_quantity(
    movement_types: Sequence[str], condition: Column | None = None
) -> Column:
    """Sum the net quantity issued under the given movement types, counting issues as positive."""
    is_issue = F.col("bwart").isin(*movement_types)
    return sum_quantity(
        -F.col("quantity"), is_issue if condition is None else is_issue & condition
    )


def quantity_totals(
    movements: DataFrame, series_key: Sequence[str], grain: Grain
) -> DataFrame:
    """Aggregate :func:`classify_movements` output into ``moved_quantity`` per series and period with movements."""
    with_period = deduplicate_movements(
        movements, *series_key, "budat", "quantity"
    ).withColumn("period_end", grain.end_of("budat"))
    return with_period.groupBy(*series_key, "period_end").agg(
        sum_quantity("quantity").alias("moved_quantity")
    )


def movement_totals(
    movements: DataFrame, series_key: Sequence[str], grain: Grain, lookups: Lookups
) -> DataFrame:
    """Like :func:`quantity_totals`, plus scaled ``moved_amount`` and goods issues. ``series_key`` must include ``waers``."""
    totals = (
        deduplicate_movements(
            movements, *series_key, "budat", "bwart", "quantity", "stored_amount"
        )
        .groupBy(*series_key, grain.end_of("budat").alias("period_end"))
        .agg(
            sum_quantity("quantity").alias("moved_quantity"),
            F.sum("stored_amount").alias("moved_amount"),
            net_issued_quantity(DELIVERY_ISSUES).alias("issued"),
            net_issued_quantity(PRODUCTION_ISSUES).alias("issued_to_production"),
        )
    )
    scaled_amount = (F.col("moved_amount") * F.col("decimal_factor")).cast(AMOUNT_TYPE)
    return (
        lookups.with_decimal_factor(totals, "waers")
        .withColumn("moved_amount", scaled_amount)
        .drop("decimal_factor")
    )
