"""Declarative mappings from source fields to named, typed columns."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.logic import is_set
from tallyhouse.functions.parsing import STRICT_JSON, parse_value


class Field(NamedTuple):
    """Mapping from a source field (a header, a column or a dotted JSON path) to a target column and data type."""

    source: str
    target: str
    data_type: str = "string"

    def read(self, text: Column, timezone: str = "UTC", strict: bool = False) -> Column:
        """Parse ``text`` as the field's data type. Invalid values become null, or fail the job in strict mode."""
        value = parse_value(text, self.data_type, timezone)
        if not strict:
            return value
        error_message = F.concat(
            F.lit(f"{self.source} does not read as {self.data_type}: "), text
        )
        return F.when(
            is_set(text) & value.isNull(), F.raise_error(error_message)
        ).otherwise(value)


def rename_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select, rename and cast the mapped columns of a source that is already typed."""
    return df.select(
        *(
            F.col(field.source).try_cast(field.data_type).alias(field.target)
            for field in fields
        )
    )


def cast_fields(
    df: DataFrame, fields: Sequence[Field], timezone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Cast a raw table's string columns to their declared types. Timestamps are local times in ``timezone``."""
    non_string_fields = [field for field in fields if field.data_type != "string"]
    return df.withColumns(
        {
            field.target: field.read(F.col(field.target), timezone, strict)
            for field in non_string_fields
        }
    )


def extract_json_fields(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add one string column per mapped path of a JSON payload. Objects and arrays remain JSON strings."""
    parsed_df = _with_parsed_payload(df, payload_col, _build_path_tree(fields))
    return parsed_df.withColumns(
        {field.target: _get_parsed_field(field) for field in fields}
    ).drop("_parsed")


def nest_json_fields(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add typed columns that mirror the mapped paths: ``a.b.c`` becomes field ``c`` of ``b`` of column ``a``.

    Missing, unparseable and mistyped fields become null leaves; their parent structs are never null.
    """

    def build_leaf_column(field: Field) -> Column:
        if field.data_type != "string":
            return field.read(_get_parsed_field(field))
        json_path = "$" + "".join(
            f"['{segment}']" for segment in field.source.split(".")
        )
        variant_type = F.schema_of_variant(
            F.try_variant_get(F.try_parse_json(payload_col), json_path, "variant")
        )
        return F.when(variant_type != "STRING", None).otherwise(
            _get_parsed_field(field)
        )

    tree = _build_path_tree(fields)
    return (
        _with_parsed_payload(df, payload_col, tree)
        .select("*", *_build_nested_columns(tree, build_leaf_column))
        .drop("_parsed")
    )


def _with_parsed_payload(df: DataFrame, payload_col: str, tree: dict) -> DataFrame:
    """Add ``_parsed``, which is null for malformed JSON. Only payloads flagged as corrupt are parsed a second time."""
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_trouble"}
    parsed_df = df.withColumn(
        "_parsed",
        F.from_json(
            payload_col,
            _build_string_schema(tree).add("_trouble", StringType()),
            options,
        ),
    )
    is_well_formed = (
        F.col("_parsed._trouble").isNull() | F.json_object_keys(payload_col).isNotNull()
    )
    return parsed_df.withColumn("_parsed", F.when(is_well_formed, F.col("_parsed")))


def _get_parsed_field(field: Field) -> Column:
    return F.col(
        ".".join(f"`{segment}`" for segment in ["_parsed", *field.source.split(".")])
    )


def _build_path_tree(fields: Sequence[Field]) -> dict:
    """Build a nested dictionary from the dotted source paths, with the fields as leaves."""
    tree: dict = {}
    for field in fields:
        *parents, leaf = field.source.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
            if isinstance(node, Field):
                raise ValueError(
                    f"{field.source} lies inside the mapped value {node.source}"
                )
        if leaf in node:
            raise ValueError(f"{field.source} overlaps another mapped path")
        node[leaf] = field
    return tree


def _build_string_schema(tree: dict) -> StructType:
    return StructType(
        [
            StructField(
                name,
                (
                    StringType()
                    if isinstance(child, Field)
                    else _build_string_schema(child)
                ),
            )
            for name, child in tree.items()
        ]
    )


def _build_nested_columns(
    tree: dict, build_leaf_column: Callable[[Field], Column]
) -> list[Column]:
    return [
        (
            build_leaf_column(child)
            if isinstance(child, Field)
            else F.struct(*_build_nested_columns(child, build_leaf_column))
        ).alias(name)
        for name, child in tree.items()
    ]
