"""Conversion between units of measure."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import fill_null

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def convert_units(df: DataFrame, units: DataFrame, value_col: str) -> DataFrame:
    """Convert ``value_col`` from ``from_unit`` to ``to_unit``, adding ``converted`` and an ``outcome`` status.

    A unit maps to its dimension's base unit as ``x * zaehl / nennr * 10^exp10 + addko``, so conversions
    go through that base unit. The outcome is 'ok', 'unknown_unit' or 'dimension_mismatch'.
    The result is exact to six decimal places, and null if an intermediate value overflows 38 digits.
    """
    definition = F.struct(
        "dimid",
        F.col("zaehl").cast(INTEGER_DECIMAL_TYPE).alias("up"),
        F.col("nennr").cast(INTEGER_DECIMAL_TYPE).alias("down"),
        fill_null("exp10", 0).alias("exponent"),
        _to_micros(fill_null("addko", 0)).alias("offset"),
    )
    valid_units = units.filter(
        F.col("dimid").isNotNull() & (F.col("zaehl") != 0) & (F.col("nennr") != 0)
    )
    for unit_col, alias in (("from_unit", "_source"), ("to_unit", "_target")):
        df = df.join(
            valid_units.select(F.col("msehi").alias(unit_col), definition.alias(alias)),
            unit_col,
            "left",
        )

    source = F.col("_source")
    target = F.col("_target")
    outcome = (
        F.when(source.isNull() | target.isNull(), "unknown_unit")
        .when(source["dimid"] != target["dimid"], "dimension_mismatch")
        .otherwise("ok")
    )
    # Shift both exponents to be non-negative, so the result in micro-units is a single ratio of integers.
    exponent_shift = -F.least(source["exponent"], target["exponent"], F.lit(0))
    scaled_value = _product(
        _to_micros(F.col(value_col)),
        source["up"],
        _power_of_ten(source["exponent"] + exponent_shift),
    )
    scaled_offset = _product(
        source["offset"] - target["offset"],
        source["down"],
        _power_of_ten(exponent_shift),
    )
    fraction = {
        "_above": _product(F.try_add(scaled_value, scaled_offset), target["down"]),
        "_below": _product(
            source["down"],
            target["up"],
            _power_of_ten(target["exponent"] + exponent_shift),
        ),
    }
    micros = _rounded_quotient(F.col("_above"), F.col("_below")).try_cast(
        "decimal(28,0)"
    )
    converted = F.when(
        outcome == "ok", (micros * F.lit(Decimal("0.000001"))).cast("decimal(28,6)")
    )
    result = df.withColumns(fraction).withColumns(
        {"outcome": outcome, "converted": converted}
    )
    return result.drop("_source", "_target", *fraction)


def _to_micros(value: Column) -> Column:
    return (value.cast("decimal(28,6)") * 1_000_000).cast(INTEGER_DECIMAL_TYPE)


def _power_of_ten(exponent: Column) -> Column:
    return F.concat(F.lit("1e"), exponent).try_cast(INTEGER_DECIMAL_TYPE)


def _product(*factors: Column) -> Column:
    return reduce(F.try_multiply, factors)


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round to an integer, half away from zero. Subtracting the remainder first keeps the division exact."""
    remainder = numerator % denominator
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    rounds_up = F.abs(remainder) >= F.abs(denominator) - F.abs(remainder)
    return F.try_divide(numerator - remainder, denominator) + F.when(
        rounds_up, sign
    ).otherwise(0)
