"""Shared input conventions for the text operators, which take a DataFrame with an integer ``doc_id`` and a ``text``.

- A document is a distinct (id, text) pair. Duplicate rows count as one document, and each receives its result.
- Documents are ordered by id, nulls last. Different texts with the same id are ordered by their hash.
- Null text is treated as an empty string.
- Other columns pass through regardless of name, except that a result column replaces an input column of the same name.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["id", "version"]
MAX_ID = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, so the text is safe to pass to Python."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the two :data:`DOCUMENT_KEY` columns, which identify a document and define its sort order."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
    ]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the key and text, so intermediate columns cannot collide with input columns."""
    return docs.select(*key_columns(), sanitize_text().alias("text"))


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each input row into a ``row`` struct and select the intermediate ``columns`` alongside it."""
    return docs.select(F.struct("*").alias("row"), *columns)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Apply :func:`pack_rows` and left join ``findings``, which must have at most one row per document key."""
    return pack_rows(docs, *key_columns()).join(findings, DOCUMENT_KEY, "left")


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows` in order, replacing or appending the ``results`` columns."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its occurrence count as ``uses``."""
    return (
        docs.select(F.explode(extract_words(sanitize_text())).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )


def most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the top rows of a materialised :func:`word_counts` result, most frequent first.

    The cutoff comes from a histogram, because a sort with a limit would collect ``limit`` rows from every partition.
    """
    bucket_expr = F.floor(F.log2("uses") * 8)
    selected_buckets = []
    remaining = limit
    for bucket, count in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining >= 0:
            selected_buckets.append(bucket)
    return (
        counts.filter(bucket_expr.isin(selected_buckets))
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
