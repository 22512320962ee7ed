"""Per-reader row filtering and column masking for exports. This does not enforce access control on storage."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.masking import MaskingRule


@dataclass(frozen=True)
class RowPolicy:
    """Grants ``readers`` access to the rows that satisfy a SQL ``condition``."""

    readers: Collection[str]
    condition: str


@dataclass(frozen=True)
class ColumnPolicy:
    """Masks a column with ``rule`` for everyone except ``unmasked_readers``."""

    column: str
    rule: MaskingRule
    unmasked_readers: Collection[str] = ()


def apply_row_policies(
    df: DataFrame, policies: Sequence[RowPolicy], reader: str
) -> DataFrame:
    """Return the rows allowed by any of the reader's policies. A reader with no policy gets no rows."""
    conditions = (
        F.expr(policy.condition) for policy in policies if reader in policy.readers
    )
    return df.filter(reduce(or_, conditions, F.lit(False)))


def mask_columns(
    df: DataFrame, policies: Sequence[ColumnPolicy], reader: str
) -> DataFrame:
    """Overwrite each protected column with its masked value, so that no unmasked copy remains."""
    applicable_policies = (
        policy for policy in policies if reader not in policy.unmasked_readers
    )
    return df.withColumns(
        {
            policy.column: policy.rule(F.col(policy.column))
            for policy in applicable_policies
        }
    )
