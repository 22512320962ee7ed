"""Sums and ratios for reporting. Empty sums are 0 and undefined ratios are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column, fill_null
from tallyhouse.functions.money import AMOUNT_TYPE, CENTS_TYPE, QUANTITY_TYPE


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return fill_null(F.sum(value if where is None else F.when(where, value)), 0)


def total_amount(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts in their original currency using :func:`sum_or_zero`."""
    return sum_or_zero(value, where).cast(AMOUNT_TYPE)


def sum_cents(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum currency-converted amounts, which have two decimal places, using :func:`sum_or_zero`."""
    return sum_or_zero(value, where).cast(CENTS_TYPE)


def sum_quantity(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum quantities using :func:`sum_or_zero`."""
    return sum_or_zero(value, where).cast(QUANTITY_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` using :func:`safe_divide`."""
    return safe_divide(as_column(part) * 100, total)
