"""Weekly and monthly stock balance snapshots, built in full or refreshed incrementally."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.series import (
    MONTH,
    WEEK,
    Grain,
    forward_fill_periods,
    with_balances,
)
from tallyhouse.plans.context import Context, record_watermark, restatement_start
from tallyhouse.plans.dimensions.materials import with_material
from tallyhouse.plans.inventory.movements import (
    BLOCKED_RETURNS,
    UNRESTRICTED,
    by_material_type,
    classify_movements,
    movement_totals,
    quantity_totals,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset, Update
from tallyhouse.sinks.layout import ByValue, Layout

WEEKLY_SERIES_KEY = (
    "matnr",
    "werks",
    "lgort",
    "charg",
    "meins",
    "waers",
    "stock_class",
)
MONTHLY_SERIES_KEY = ("matnr", "werks", "lgort", "charg", "waers", "stock_class")
PLANT_SERIES_KEY = ("matnr", "werks", "stock_class")
BALANCE_COLUMNS = {"quantity": "moved_quantity", "amount": "moved_amount"}

GRAINS = (MONTH, WEEK)
PERIOD_LAYOUT = Layout(ByValue("period_end"))


def stock_movement_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly movement totals per stock series, omitting months without movements."""
    context = Context(spark, data_dir, settings)
    return movement_totals(
        classify_movements(context.table("stock_movements")),
        MONTHLY_SERIES_KEY,
        MONTH,
        context.lookups,
    )


def weekly_snapshots(totals: DataFrame, end_date: date) -> DataFrame:
    """Compute running balances from weekly movement totals, forward-filled from each series' first week."""
    flow_columns = list(BALANCE_COLUMNS.values())
    balances = forward_fill_periods(
        with_balances(totals, WEEKLY_SERIES_KEY, WEEK, end_date, BALANCE_COLUMNS),
        WEEK,
        flow_columns,
    )
    return balances.select(
        *WEEKLY_SERIES_KEY,
        F.col("period_end").alias("week_end"),
        *flow_columns,
        *BALANCE_COLUMNS,
    )


def stock_weekly_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write weekly movement totals and balances per material, plant, storage location, batch and stock class."""
    context = Context(spark, data_dir, settings)
    totals = movement_totals(
        classify_movements(context.table("stock_movements")),
        WEEKLY_SERIES_KEY,
        WEEK,
        context.lookups,
    )
    with context.dataset("stock_weekly_snapshots").update() as update:
        snapshots = weekly_snapshots(
            update.replace("movement_totals", totals), settings.key_date
        )
        return update.replace(
            "stock_weekly_snapshots", snapshots, Layout(ByValue("week_end"))
        )


def monthly_positions(
    totals: DataFrame, materials: DataFrame, end_date: date
) -> DataFrame:
    """Compute running balances, stock on hand, goods issues and consumption from monthly movement totals.

    Consumption is the quantity issued to deliveries for produced materials, and to production for purchased ones.
    """
    consumed = fill_null(
        by_material_type(F.col("issued"), F.col("issued_to_production")), 0
    )
    totals = with_material(totals, materials, "mtart").withColumn("consumed", consumed)
    balances = with_balances(
        totals, MONTHLY_SERIES_KEY, MONTH, end_date, BALANCE_COLUMNS
    )
    return forward_fill_periods(balances, MONTH, ["issued", "consumed"]).select(
        *MONTHLY_SERIES_KEY,
        F.col("period_end").alias("month_end"),
        *BALANCE_COLUMNS,
        F.when(F.col("stock_class") == UNRESTRICTED, F.col("quantity"))
        .otherwise(0)
        .alias("on_hand"),
        "issued",
        "consumed",
    )


def store_monthly_snapshots(context: Context, update: Update) -> DataFrame:
    """Write monthly totals and snapshots in ``update``, excluding blocked returns, which are not yet company-owned."""
    owned_movements = classify_movements(context.table("stock_movements")).filter(
        F.col("stock_class") != BLOCKED_RETURNS
    )
    totals = update.replace(
        "movement_totals",
        movement_totals(owned_movements, MONTHLY_SERIES_KEY, MONTH, context.lookups),
    )
    snapshots = monthly_positions(
        totals, context.table("material_master"), context.settings.key_date
    )
    return update.replace(
        "stock_monthly_snapshots", snapshots, Layout(ByValue("month_end"))
    )


def stock_monthly_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write month-end stock positions with stock on hand and monthly goods issues and consumption."""
    context = Context(spark, data_dir, settings)
    with context.dataset("stock_monthly_snapshots").update() as update:
        return store_monthly_snapshots(context, update)


def plant_snapshots(totals: DataFrame, grain: Grain, end_date: date) -> DataFrame:
    """Compute forward-filled running balances from quantity totals per material, plant and stock class."""
    balances = with_balances(
        totals, PLANT_SERIES_KEY, grain, end_date, {"quantity": "moved_quantity"}
    )
    return forward_fill_periods(balances, grain, ["moved_quantity"])


def build_snapshots(dataset: Dataset, movements: DataFrame, end_date: date) -> None:
    """Write weekly and monthly plant snapshots from the full output of :func:`classify_movements`."""
    with dataset.update() as update:

        def build_grain(grain: Grain) -> None:
            totals = quantity_totals(movements, PLANT_SERIES_KEY, grain)
            update.replace(
                grain.name, plant_snapshots(totals, grain, end_date), PERIOD_LAYOUT
            )

        run_concurrently(
            dataset.spark, (partial(build_grain, grain) for grain in GRAINS)
        )
        record_watermark(update, end_date)


def refresh_snapshots(
    dataset: Dataset, movements: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild periods from the one containing ``start_date``, reading only their movements and the prior snapshot.

    The prior period's closing balances are added as movements to seed the running totals, then filtered out of
    the result. After a long gap between runs, the rebuild resumes from the last watermark.
    """
    start_date = restatement_start(dataset, start_date)
    with dataset.update() as update:

        def refresh_grain(grain: Grain) -> None:
            period_start = grain.start_of(start_date)
            prior_period_end = (period_start - timedelta(days=1)).isoformat()
            opening_balances = dataset.read(grain.name, [prior_period_end]).withColumn(
                "moved_quantity", F.col("quantity")
            )
            totals = quantity_totals(
                movements.filter(F.col("budat") >= F.lit(period_start)),
                PLANT_SERIES_KEY,
                grain,
            )
            snapshots = plant_snapshots(
                totals.unionByName(opening_balances.drop("quantity")), grain, end_date
            )
            stale_partitions = [
                partition
                for partition in dataset.partitions(grain.name)
                if partition > prior_period_end
            ]
            update.replace_partitions(
                grain.name,
                snapshots.filter(F.col("period_end") >= F.lit(period_start)),
                PERIOD_LAYOUT,
                stale_partitions,
            )

        run_concurrently(
            dataset.spark, (partial(refresh_grain, grain) for grain in GRAINS)
        )
        record_watermark(update, end_date)


def stock_snapshots_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally refresh the weekly and monthly plant snapshots from the start of yesterday's month.

    The first run performs a full build.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("stock_snapshots_refresh")
    movements = classify_movements(context.table("stock_movements"))
    if dataset.tables:
        refresh_snapshots(
            dataset, movements, MONTH.start_of(settings.yesterday), settings.key_date
        )
    else:
        build_snapshots(dataset, movements, settings.key_date)
    return union_all(
        dataset.read(grain.name).select(F.lit(grain.name).alias("grain"), "*")
        for grain in GRAINS
    )
