"""Operators for validity intervals (``valid_from`` to ``valid_to``, inclusive) and point-in-time joins."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.functions.logic import ColumnOrName, as_column, fill_null
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.settings import DateRange

BLOCK_BITS = 5


def with_valid_to(
    df: DataFrame, keys: Sequence[str], end_date: date = OPEN_END_DATE
) -> DataFrame:
    """Add ``valid_to``: the day before the key's next ``valid_from``, or ``end_date`` for its latest row."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return df.withColumn(
        "valid_to", fill_null(F.date_sub(next_valid_from, 1), end_date)
    )


def is_valid_on(date_col: ColumnOrName) -> Column:
    """Return whether ``date_col`` falls within the row's validity interval."""
    return as_column(date_col).between(F.col("valid_from"), F.col("valid_to"))


def clip(intervals: DataFrame, date_range: DateRange) -> DataFrame:
    """Clip intervals to ``date_range``, dropping those that do not overlap it."""
    bounds = {
        "valid_from": F.greatest("valid_from", F.lit(date_range.first)),
        "valid_to": F.least("valid_to", F.lit(date_range.last)),
    }
    return intervals.withColumns(bounds).filter(
        F.col("valid_from") <= F.col("valid_to")
    )


def explode_days(
    intervals: DataFrame, date_range: DateRange, date_col: str
) -> DataFrame:
    """Explode each interval into one row per day within ``date_range``."""
    days = F.explode(F.sequence("valid_from", "valid_to"))
    return (
        clip(intervals, date_range)
        .withColumn(date_col, days)
        .drop("valid_from", "valid_to")
    )


def join_on_day(
    df: DataFrame,
    intervals: DataFrame,
    keys: Mapping[str, ColumnOrName],
    date_col: ColumnOrName,
    date_range: DateRange,
    how: str = "left",
    interval_bytes: float = float("inf"),
) -> DataFrame:
    """Join each row to the interval that matches its keys and is valid on ``date_col``.

    Intervals are replicated for each 32-day block they overlap. This turns the range join into an equi-join
    that compares a row with a few candidates instead of its key's full history. Dates outside ``date_range``
    are clamped to its first or last block, which is slower but still correct.

    Args:
        keys: Maps each join key of ``intervals`` to the column or expression of ``df`` that it must equal.
        interval_bytes: Upper bound on the size of ``intervals``, used to decide whether to broadcast them.
    """
    first_block, last_block = (
        (bound - date(1970, 1, 1)).days >> BLOCK_BITS for bound in date_range
    )

    def to_block(day: ColumnOrName) -> Column:
        return F.least(
            F.greatest(F.shiftright(F.unix_date(day), BLOCK_BITS), F.lit(first_block)),
            F.lit(last_block),
        )

    aliases = {
        name: f"_interval_{name}" for name in (*keys, "valid_from", "valid_to", "block")
    }
    blocks = intervals.withColumn(
        "block", F.explode(F.sequence(to_block("valid_from"), to_block("valid_to")))
    )
    blocks = broadcast_if_small(
        blocks.withColumnsRenamed(aliases),
        interval_bytes * (last_block - first_block + 1),
    )
    conditions = [
        F.col(aliases[name]) == as_column(value)
        for name, value in {**keys, "block": to_block(date_col)}.items()
    ]
    conditions.append(
        as_column(date_col).between(
            F.col(aliases["valid_from"]), F.col(aliases["valid_to"])
        )
    )
    return df.join(blocks, reduce(and_, conditions), how).drop(*aliases.values())
