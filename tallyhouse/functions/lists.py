"""Lookups and aggregations over arrays of structs. A null array is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column


def null_to_empty_array(entries: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(entries, F.array())


def find_first_entry(entries: ColumnOrName, field: str, value: Column | str) -> Column:
    """Return the first struct whose ``field`` equals ``value`` (a column or a literal), or null if none matches.

    A positional lookup supports code generation, whereas a ``filter`` lambda does not.
    """
    entries = as_column(entries)
    return F.get(entries, (F.array_position(entries[field], value) - 1).cast("int"))


def deduplicate_by_field(entries: ColumnOrName, field: str) -> Column:
    """Keep the first entry for each non-null value of ``field``."""
    entries = as_column(entries)
    return F.filter(
        entries,
        lambda entry, index: F.array_position(entries[field], entry[field])
        == index + 1,
    )


def get_localized_text(texts: ColumnOrName, language: Column | str) -> Column:
    """Look up the text for ``language`` in an array of ``(spras, txt)`` structs, with no fallback language."""
    return find_first_entry(texts, "spras", language)["txt"]


def sum_entries(
    entries: ColumnOrName, value_fn: Callable[[Column], Column], data_type: str
) -> Column:
    """Sum ``value_fn(entry)`` over an array, ignoring nulls. Return null if there are no non-null values."""
    return F.aggregate(
        F.array_compact(F.transform(entries, value_fn)),
        F.lit(None).cast(data_type),
        lambda acc, x: F.coalesce(acc + x, x).cast(data_type),
    )


def collect_sorted_structs(
    *fields: ColumnOrName, where: Column | None = None
) -> Column:
    """Collect a group's rows into an array of structs, sorted in ascending order by the first field."""
    entry = F.struct(*fields)
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )
