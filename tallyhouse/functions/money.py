"""Exact decimal arithmetic on amounts, quantities and exchange rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(28,6)"
CENTS_TYPE = "decimal(28,2)"
QUANTITY_TYPE = "decimal(23,3)"
RATE_TYPE = "decimal(18,9)"

CREDIT = "H"


def scale_stored_amount(
    amount: ColumnOrName, factor: ColumnOrName = "decimal_factor"
) -> Column:
    """Scale an ERP amount to its actual value. The ERP stores two decimal places regardless of currency."""
    return (as_column(amount) * as_column(factor)).cast("decimal(22,6)")


def apply_debit_credit_sign(
    value: ColumnOrName, indicator: ColumnOrName = "shkzg"
) -> Column:
    """Negate an unsigned amount or quantity on credit lines and outbound movements."""
    value = as_column(value)
    return F.when(as_column(indicator) == CREDIT, -value).otherwise(value)


def converted(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Multiply ``amount`` by ``rate`` in double precision. Intended for display, not for accounting postings."""
    return as_column(amount).cast("double") * as_column(rate).cast("double")


def convert_to_cents(amount: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Multiply ``amount`` by ``rate`` and round once to two decimal places, half away from zero.

    Spark rounds a product of high-precision decimals to six places, and rounding again can be off by a
    cent. To avoid double rounding, the product is scaled down by 10,000 so that Spark rounds at the cent,
    then scaled back up.
    """
    scaled = as_column(amount).cast("decimal(38,9)") * (
        as_column(rate) * F.lit(Decimal("0.0001"))
    )
    return (F.round(scaled, 6) * 10000).cast(CENTS_TYPE)


def currency_column_name(name: str, currency: str) -> str:
    """Return the currency-suffixed name for a converted column, such as ``amount_eur``."""
    return f"{name}_{currency.lower()}"
