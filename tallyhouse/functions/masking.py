"""Data masking rules for sensitive columns. Nulls are preserved unless a rule states otherwise."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MaskingRule = Callable[[Column], Column]

MASK = "XXXXX"
VISIBLE_CHARACTERS = 4


def sha256(value: Column) -> Column:
    """Hash the value with SHA-256, so it can still be used in joins and counts."""
    return F.sha2(value.cast("string"), 256)


def always_null(value: Column) -> Column:
    """Replace every value with null, preserving the column's type."""
    return F.when(F.lit(False), value)


def mask_with_constant(replacement: object) -> MaskingRule:
    """Return a rule that replaces every value, including nulls, with ``replacement``."""
    return lambda value: F.coalesce(always_null(value), F.lit(replacement))


def first_four(value: Column) -> Column:
    """Mask all but the first four characters. Values of four characters or fewer are fully masked."""
    return _fully_mask_if_short(
        value, F.concat(F.left(value, F.lit(VISIBLE_CHARACTERS)), F.lit(MASK))
    )


def last_four(value: Column) -> Column:
    """Mask all but the last four characters. Values of four characters or fewer are fully masked."""
    return _fully_mask_if_short(
        value, F.concat(F.lit(MASK), F.right(value, F.lit(VISIBLE_CHARACTERS)))
    )


def email_domain(value: Column) -> Column:
    """Mask an email address except for its domain. Values without exactly one '@' are fully masked."""
    parts = F.split(value, "@")
    masked = F.concat(F.lit(f"{MASK}@"), F.get(parts, 1))
    return F.when(F.size(parts) == 2, masked).when(value.isNotNull(), MASK)


def year_only(value: Column) -> Column:
    """Truncate a date to 1 January of its year."""
    return F.trunc(value, "year")


def _fully_mask_if_short(value: Column, masked: Column) -> Column:
    return F.when(F.length(value) <= VISIBLE_CHARACTERS, MASK).otherwise(masked)
