"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "version",
    "row",
    "node",
    "start",
    "line",
    "word",
    "position",
    "count",
    "found",
    "odd.name",
)


def documents(*texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_with_ids(*enumerate(texts))


def make_docs_with_ids(*rows: tuple[int | None, str | None]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df("doc_id long, text string", *rows)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column for each of :data:`CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    rows = result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).collect()
    assert set(map(tuple, rows)) == {CONFLICTING_COLUMN_NAMES}


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 5000
) -> list[str]:
    """Sample ``count`` random words from a synthetic vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
