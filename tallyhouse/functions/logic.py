"""Null-safe predicates, small code lookups and explode helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def holds(condition: ColumnOrName) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_set(flag: ColumnOrName) -> Column:
    """Return whether a flag is non-null and non-empty. Source systems use both null and '' for missing values."""
    flag = as_column(flag)
    return flag.isNotNull() & (flag != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def decode(
    code: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a code in a small static mapping. Unmapped and null codes return ``default``."""
    lookup = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return fill_null(F.try_element_at(lookup, as_column(code)), default)


def explode_literals(values: Iterable[object]) -> Column:
    """Explode each row into one row per literal, such as one per reporting language."""
    return F.explode(F.lit(list(values)))


def explode_key_values(
    values: Mapping[str, ColumnOrName], key_col: str, value_col: str
) -> Column:
    """Explode each row into one row per mapping entry, with its key in ``key_col`` and its value in ``value_col``."""
    entries = (
        F.struct(F.lit(key).alias(key_col), as_column(value).alias(value_col))
        for key, value in values.items()
    )
    return F.inline(F.array(*entries))
