"""Parse typed values, JSON objects and CSV fields from strings. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.logic import ColumnOrName, as_column

DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"

# Matches a comma and the following field, quoted or unquoted. An unclosed quote extends to the end of the line.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?+[^,]*+|[^,]*+)'
QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"\z'

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_value(text: ColumnOrName, data_type: str, timezone: str = "UTC") -> Column:
    """Parse a string as ``data_type``.

    Booleans accept 1, 0, true or false (case-insensitive). Timestamps are interpreted in ``timezone``, which is a
    region name or an offset such as ``-06:00``.
    """
    text = as_column(text)
    if data_type == "boolean":
        return F.when(text.rlike(r"(?i)\A(1|true)\z"), True).when(
            text.rlike(r"(?i)\A(0|false)\z"), False
        )
    if data_type == "timestamp":
        return F.when(
            text.rlike(TIMESTAMP_PATTERN),
            F.concat(text, F.lit(f" {timezone}")).try_cast("timestamp"),
        )
    if data_type == "date":
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    return text.try_cast(data_type)


def parse_compact_date(value: ColumnOrName) -> Column:
    """Parse a date from a string or number in yyyymmdd format."""
    text = as_column(value).cast("string")
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.octet_length(text) == 8, iso_date.try_cast("date"))


def parse_json_object(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse a JSON object into a struct or map, returning null if any part of it is malformed.

    ``from_json`` alone would return a partial result with the fields parsed before the error.
    """
    return F.when(
        F.json_object_keys(text).isNotNull(), F.from_json(text, schema, STRICT_JSON)
    )


def split_csv(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields. A field with an unclosed quote becomes an empty string.

    Most lines contain no quotes and take a fast path that skips regex extraction.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, for use in ``select`` or ``withColumn``.

    Predicate pushdown inlines a projection's expressions into downstream filters, which would re-parse a
    line for every field that is tested. The generator acts as a pushdown barrier.
    """
    return F.explode(F.array(expr))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )
