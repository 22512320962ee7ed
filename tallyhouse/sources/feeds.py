"""Parsers for CSV and JSON feeds landed in the ``feed_lines`` table, which has one row per line of text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import evaluate_once, parse_json_object
from tallyhouse.sinks.folders import materialize
from tallyhouse.sources.delimited import ARRIVAL_ORDER, match_headers, split_records
from tallyhouse.sources.mapping import Field, cast_fields


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed from one provider, with its required columns, time zone and file name pattern."""

    name: str
    fields: Sequence[Field]
    zone: str = "UTC"
    file_pattern: str = "*.csv*"

    def records(self, feed_lines: DataFrame) -> DataFrame:
        """Parse the feed's valid files into typed records, including the arrival order columns.

        Headers are materialized first so Spark knows their size and broadcasts them instead of shuffling the lines.
        """
        lines_df = feed_lines.filter(F.col("feed") == self.name).select(
            *ARRIVAL_ORDER, "line"
        )
        headers_df = lines_df.filter(F.col("line_no") == 1).select(
            "file_name", F.col("line").alias("header")
        )
        headers_df = materialize(match_headers(headers_df, self.fields))
        return self.typed(
            split_records(
                lines_df.filter(F.col("line_no") > 1), headers_df, self.fields
            )
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast raw string columns to their declared types. Unparseable values become null."""
        return cast_fields(raw_df, self.fields, self.zone)


@dataclass(frozen=True)
class JsonFeed:
    """A JSON Lines feed from one provider."""

    name: str
    schema: str

    def records(self, feed_lines: DataFrame) -> DataFrame:
        """Return the parsed JSON fields and the arrival order columns, skipping malformed lines."""
        lines_df = feed_lines.filter(F.col("feed") == self.name)
        parsed_df = lines_df.withColumn(
            "record", evaluate_once(parse_json_object("line", self.schema))
        )
        return parsed_df.filter(F.col("record").isNotNull()).select(
            *ARRIVAL_ORDER, "record.*"
        )
