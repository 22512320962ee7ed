"""Full load and incremental refresh of ledger balances per account, centre and fiscal period."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import holds
from tallyhouse.functions.measures import total_amount
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.calendars import FISCAL_PERIOD, period_number
from tallyhouse.operators.series import fill_fiscal_periods
from tallyhouse.plans.context import Context, record_watermark, restatement_start
from tallyhouse.plans.finance.journal import is_parked, statement_lines, with_amount
from tallyhouse.plans.lookups import Lookups
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByValue, Layout

SERIES_KEY = ("bukrs", "rldnr", "racct", "rcntr", "prctr", "hwaer")
TABLE, STARTS = "period_balances", "series_starts"
LAYOUT = Layout(ByValue("period_number"))


def period_totals(journal: DataFrame, lookups: Lookups) -> DataFrame:
    """Sum posted amounts per series and fiscal period for all ledgers. Periods without postings are omitted."""
    lines = statement_lines(with_amount(journal.filter(~is_parked()), lookups), lookups)
    return lines.groupBy(*SERIES_KEY, *FISCAL_PERIOD).agg(
        total_amount("amount").alias("amount")
    )


def densify_balances(totals: DataFrame, lookups: Lookups) -> DataFrame:
    """Gap-fill each series with a row for every period after its first in which its company has any non-zero total."""
    active_periods = (
        totals.filter(F.col("amount") != 0).select("bukrs", *FISCAL_PERIOD).distinct()
    )
    dense_totals = fill_fiscal_periods(
        totals, SERIES_KEY, lookups.per_company(active_periods), "bukrs"
    )
    return dense_totals.select(
        *SERIES_KEY, *FISCAL_PERIOD, "amount", period_number().alias("period_number")
    )


def series_starts(totals: DataFrame) -> DataFrame:
    """Return the earliest fiscal period with a posting for each series."""
    return (
        totals.groupBy(*SERIES_KEY)
        .agg(F.min(F.struct(*FISCAL_PERIOD)).alias("start"))
        .select(*SERIES_KEY, "start.*")
    )


def load_balances(dataset: Dataset, journal: DataFrame, lookups: Lookups) -> None:
    """Compute balances from the full journal and overwrite the stored balances."""
    totals = materialize(period_totals(journal, lookups))
    with dataset.update() as update:
        write_balances = partial(
            update.replace, TABLE, densify_balances(totals, lookups), LAYOUT
        )
        run_concurrently(
            dataset.spark,
            [write_balances, partial(update.replace, STARTS, series_starts(totals))],
        )
        record_watermark(update, lookups.settings.key_date)


def restate_balances(
    dataset: Dataset, journal: DataFrame, lookups: Lookups, start_date: date
) -> None:
    """Recompute each company's balances from the fiscal period containing ``start_date`` onward, in one commit.

    Only recent journal postings are read. Series that started earlier are loaded from the series starts table
    so that they are still zero-filled.
    """
    first_restated = lookups.period_holding(start_date, "first_restated")
    is_restated = holds(period_number() >= F.col("first_restated"))

    def filter_periods(df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.join(first_restated, "bukrs", "left")
            .filter(condition)
            .drop("first_restated")
        )

    candidate_periods = lookups.periods_around(start_date)
    lower_bounds = filter_periods(candidate_periods, is_restated).agg(
        F.min("valid_from"), F.min(period_number())
    )
    min_date, min_period = lower_bounds.first()
    if min_period is None:
        return
    recent_totals = filter_periods(
        period_totals(journal.filter(F.col("budat") >= F.lit(min_date)), lookups),
        is_restated,
    )
    earlier_series = filter_periods(dataset.read(STARTS), ~is_restated).withColumn(
        "amount", F.lit(0).cast(AMOUNT_TYPE)
    )
    totals = materialize(recent_totals.unionByName(earlier_series))

    # Companies number their periods differently, so a partition can contain both restated and unchanged rows.
    partitions = [
        partition
        for partition in dataset.partitions(TABLE)
        if int(partition) >= min_period
    ]
    unchanged_balances = filter_periods(dataset.read(TABLE, partitions), ~is_restated)
    merged_balances = filter_periods(
        densify_balances(totals, lookups), is_restated
    ).unionByName(unchanged_balances)
    with dataset.update() as update:
        write_balances = partial(
            update.replace_partitions, TABLE, merged_balances, LAYOUT, partitions
        )
        run_concurrently(
            dataset.spark,
            [write_balances, partial(update.replace, STARTS, series_starts(totals))],
        )
        record_watermark(update, lookups.settings.key_date)


def period_balances_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a full load of the balances, partitioned by period and zero-filled where a series has no postings."""
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(TABLE)
    load_balances(dataset, context.table("journal_lines"), context.lookups)
    return dataset.read(TABLE).drop("period_number")


def period_balances_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, months: int = 3
) -> DataFrame:
    """Restate the last ``months`` months of stored balances to pick up late-arriving postings.

    The first run is a full load.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(TABLE)
    journal = context.table("journal_lines")
    if TABLE in dataset.tables:
        start_date = restatement_start(dataset, settings.ago(months))
        restate_balances(
            dataset, journal, context.lookups.with_stored_rules(), start_date
        )
    else:
        load_balances(dataset, journal, context.lookups)
    return dataset.read(TABLE).drop("period_number")
