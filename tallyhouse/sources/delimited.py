"""CSV parsing that resolves columns by name from each file's header.

Spark's CSV reader maps columns by position, which silently misaligns data when a provider reorders
them. This module keeps the headers in a separate DataFrame and joins each line to its file's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import blank_to_null
from tallyhouse.functions.parsing import evaluate_once, split_csv
from tallyhouse.sources.mapping import Field

BYTE_ORDER_MARK = "\ufeff"

# Later files take precedence, then later lines within a file.
ARRIVAL_ORDER = ("modified_at", "file_name", "line_no")


def match_headers(headers_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace each file's ``header`` with the ``positions`` of the mapped fields and a list of ``missing`` fields."""
    source_names = F.lit([field.source for field in fields])
    header_names = split_csv(F.regexp_replace("header", f"\\A{BYTE_ORDER_MARK}", ""))
    mapping_cols = {
        "positions": F.transform(
            source_names, lambda name: F.array_position("header", name).cast("int") - 1
        ),
        "missing": F.array_except(source_names, "header"),
    }
    return (
        headers_df.withColumn("header", evaluate_once(header_names))
        .withColumns(mapping_cols)
        .drop("header")
    )


def split_records(
    lines_df: DataFrame, headers_df: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Split ``line`` into one string column per mapped field, using the output of :func:`match_headers`.

    Empty fields and missing trailing fields become null. Empty lines are skipped, as are files whose header is
    missing a mapped field.
    """
    valid_headers_df = headers_df.filter(F.size("missing") == 0).select(
        "file_name", "positions"
    )
    positions = F.col("positions")
    field_cols = {
        field.target: blank_to_null(F.get("line", positions[index]))
        for index, field in enumerate(fields)
    }
    return (
        lines_df.filter(F.col("line") != "")
        .join(valid_headers_df, "file_name")
        .withColumn("line", evaluate_once(split_csv("line")))
        .withColumns(field_cols)
        .drop("line", "positions")
    )
