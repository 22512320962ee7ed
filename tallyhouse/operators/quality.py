"""Data quality checks that run before a load is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a table that should be unique by key contains duplicates."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their row count in ``copies``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` with an example if any key is duplicated."""
    if example := duplicate_keys(df, keys).first():
        raise DuplicateKeyError(
            f"Rows are not unique by {', '.join(keys)}: {example.asDict()}"
        )
