"""Build dense time series from sparse totals.

An input series has rows only for periods with activity. Each row is forward-filled up to the next one, so
the dense result, which can be many times larger, is never joined to a date spine or sorted.
Each window partition holds at most one row per period of one series, regardless of transaction volume.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_end
from tallyhouse.functions.logic import ColumnOrName
from tallyhouse.operators.calendars import FISCAL_PERIOD, period_number
from tallyhouse.operators.joins import join_lookup


@dataclass(frozen=True)
class Grain:
    """A calendar granularity. Each period is identified by its end date."""

    name: str
    end_of: Callable[[ColumnOrName], Column]
    periods_between: Callable[[Column, Column], Column]
    shift: Callable[[Column, Column], Column]
    start_of: Callable[[date], date]


WEEK = Grain(
    name="week",
    end_of=week_end,
    periods_between=lambda start, end: (F.datediff(end, start) / 7).cast("int"),
    shift=lambda end, periods: F.date_add(end, periods * 7),
    start_of=lambda day: day - timedelta(days=day.isoweekday() % 7),
)

MONTH = Grain(
    name="month",
    end_of=F.last_day,
    periods_between=lambda start, end: F.months_between(end, start).cast("int"),
    shift=lambda end, periods: F.last_day(F.add_months(end, periods)),
    start_of=lambda day: day.replace(day=1),
)


def running_total(
    value: ColumnOrName, series_keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the cumulative sum of ``value`` within a series, including the current row."""
    window = (
        Window.partitionBy(*series_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def with_balances(
    totals: DataFrame,
    series_keys: Sequence[str],
    grain: Grain,
    end_date: date,
    balance_cols: Mapping[str, str],
) -> DataFrame:
    """Add running balances and ``stands_until``, each row's exclusive end period, to sparse totals.

    Args:
        totals: One row per series and ``period_end``. Periods after the one containing ``end_date`` are dropped.
        balance_cols: Maps each balance column to add to the flow column that it accumulates.
    """
    last_period = grain.end_of(F.lit(end_date))
    next_period = F.lead("period_end").over(
        Window.partitionBy(*series_keys).orderBy("period_end")
    )
    columns = {
        name: running_total(flow, series_keys, ["period_end"]).cast(
            totals.schema[flow].dataType
        )
        for name, flow in balance_cols.items()
    }
    columns["stands_until"] = F.coalesce(
        next_period, grain.shift(last_period, F.lit(1))
    )
    return totals.filter(F.col("period_end") <= last_period).withColumns(columns)


def split_by_intervals(
    balances: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    flow_cols: Sequence[str] = (),
) -> DataFrame:
    """Join :func:`with_balances` output to the interval valid at each period end, splitting rows where it changes.

    This is far cheaper than an interval lookup for every dense row. The intervals of a key must have no gaps.
    """
    start = F.greatest("period_end", grain.end_of("valid_from"))
    stop = F.least("stands_until", grain.end_of(F.date_add("valid_to", 1)))
    segments = join_lookup(balances, intervals, keys, condition=start < stop)
    columns = {
        flow: F.when(start == F.col("period_end"), F.col(flow)).otherwise(0)
        for flow in flow_cols
    }
    return segments.withColumns(
        columns | {"period_end": start, "stands_until": stop}
    ).drop("valid_from", "valid_to")


def forward_fill_periods(
    balances: DataFrame, grain: Grain, flow_cols: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill :func:`with_balances` output into periods without activity, setting ``flow_cols`` to 0 there."""
    step, end = F.col("_step"), F.col("period_end")
    steps = F.sequence(F.lit(0), grain.periods_between(end, F.col("stands_until")) - 1)
    columns = {flow: F.when(step == 0, F.col(flow)).otherwise(0) for flow in flow_cols}
    exploded = balances.withColumn("_step", F.explode(steps))
    return exploded.withColumns(columns | {"period_end": grain.shift(end, step)}).drop(
        "_step", "stands_until"
    )


def fill_fiscal_periods(
    totals: DataFrame, series_keys: Sequence[str], periods: DataFrame, join_key: str
) -> DataFrame:
    """Fill each series' missing fiscal periods with ``amount`` 0, from its first period onward.

    Args:
        totals: One ``amount`` per series and fiscal period.
        periods: The fiscal periods to output per ``join_key`` (such as the company), with any additional columns.
    """
    lead_period = F.lead(period_number()).over(
        Window.partitionBy(*series_keys).orderBy(*FISCAL_PERIOD)
    )
    intervals = totals.select(
        *series_keys,
        "amount",
        period_number().alias("_own"),
        lead_period.alias("_next")
    )
    start_period = F.col("_own")
    next_period = F.col("_next")
    return (
        intervals.join(periods, join_key)
        .filter(
            (period_number() >= start_period)
            & (next_period.isNull() | (period_number() < next_period))
        )
        .withColumn(
            "amount",
            F.when(period_number() == start_period, F.col("amount")).otherwise(0),
        )
        .drop("_own", "_next")
    )
