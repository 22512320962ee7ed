"""Helpers for building small test inputs and collecting results as plain Python values."""

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

DAY, STAMP = "2025-01-15", "2025-01-15 12:00"

# Defaults for the columns a source always populates; tests can override them. "{n}" is replaced with the row number.
COLUMN_DEFAULTS = {
    "config_entries": {"tabname": "t001"},
    "hierarchy_nodes": {
        "node": "{n}",
        "hier_type": "FSV",
        "extract_date": "2025-07-01",
    },
    "business_partners": {"partner_id": "{n}", "koart": "D"},
    "material_master": {"matnr": "M", "mtart": "FERT", "meins": "ST"},
    "journal_lines": {
        **{
            "belnr": "{n}",
            "bukrs": "1000",
            "buzei": "{n}",
            "rldnr": "0L",
            "blart": "SA",
            "budat": DAY,
            "bldat": DAY,
        },
        **{
            "racct": "100",
            "glaccount_type": "X",
            "koart": "S",
            "shkzg": "S",
            "dmbtr": 0,
            "hwaer": "EUR",
        },
        "recordstamp": STAMP,
    },
    "sales_doc_log": {"log_id": "{n}", "recordstamp": STAMP, "landed_at": STAMP},
    "purchase_items": {
        **{
            "ebeln": "{n}",
            "ebelp": "10",
            "bukrs": "1000",
            "bsart": "NB",
            "pstyp": "0",
            "bedat": DAY,
        },
        **{"werks": "P", "menge": 1, "netpr": 1, "waers": "EUR"},
    },
    "stock_movements": {
        **{
            "mblnr": "{n}",
            "zeile": "1",
            "budat": DAY,
            "bukrs": "1000",
            "werks": "P",
            "bwart": "101",
            "shkzg": "S",
        },
        **{"menge": 1, "meins": "ST", "dmbtr": 0, "waers": "EUR", "recordstamp": STAMP},
    },
    "crm_records": {
        **{"id": "{n}", "object_name": "Lead", "is_deleted": False},
        **{"created_at": STAMP, "systemmodstamp": STAMP, "recordstamp": STAMP},
    },
    "web_events": {
        "property_id": 1,
        "event_date": "20250115",
        "event_timestamp": "{n}",
        "event_name": "page_view",
    },
    "ad_api_records": {
        "record_id": "{n}",
        "platform": "search",
        "report": "ad",
        "recordstamp": STAMP,
    },
    "ad_outcomes": {
        "outcome_id": "{n}",
        "platform": "search",
        "grain": "placement",
        "recordstamp": STAMP,
    },
    "feed_lines": {
        "file_name": "file",
        "line_no": "{n}",
        "feed": "email",
        "modified_at": STAMP,
        "line": "",
    },
}

# One company that reports in euros by calendar month.
COMPANY_CONFIG = [
    {"tabname": "t001", "bukrs": "1000", "waers": "EUR", "periv": "K4"},
    {"tabname": "t009", "periv": "K4", "xkale": "X"},
]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from source table rows. Dates, timestamps and decimals may be strings or numbers."""
    schema = _ddl_to_arrow_schema(SCHEMAS[table_name])
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(
            schema.names
        ), f"{table_name} has no column {set(row) - set(schema.names)}"
        defaults = {
            column: str(row_number) if value == "{n}" else value
            for column, value in COLUMN_DEFAULTS[table_name].items()
        }
        records.append(_coerce(defaults | dict(row), pa.struct(schema)))
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every source table to ``data_dir`` as Parquet."""
    assert set(tables) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def make_df(schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    records = [
        _coerce(
            dict(zip(arrow_schema.names, row, strict=True)), pa.struct(arrow_schema)
        )
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted row tuples, or bare values if one column is given. Dates become strings and decimals floats."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(_decimal_to_float, row.values())) for row in table.to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_exchange_rate(
    from_currency: str, to_currency: str, valid_from: str, rate: object
) -> dict:
    """Build an exchange rate row effective from ``valid_from``."""
    inverted_date = str(99_999_999 - int(valid_from.replace("-", "")))
    return {
        "tabname": "tcurr",
        "kurst": "M",
        "fcurr": from_currency,
        "tcurr": to_currency,
        "gdatu": inverted_date,
        "ukurs": rate,
    }


def factor(
    from_currency: str,
    to_currency: str,
    valid_from: str,
    ffact: int | None = 1,
    tfact: int | None = 1,
) -> dict:
    """Build a currency conversion factor row effective from ``valid_from``."""
    return make_exchange_rate(from_currency, to_currency, valid_from, None) | {
        "tabname": "tcurf",
        "ffact": ffact,
        "tfact": tfact,
    }


def make_product_node(
    node: str, level: int, name: str | None, extract_date: str = "2025-07-01"
) -> dict:
    """Build a product hierarchy node row."""
    texts = [{"spras": "E", "txt": name}]
    return {
        "hier_type": "PRODUCT",
        "node": node,
        "stufe": level,
        "texts": texts,
        "extract_date": extract_date,
    }


def make_feed_lines(
    feed: str, file_name: str, modified_at: str, *lines: str | dict
) -> list[dict]:
    """Build the ``feed_lines`` rows for one file, serializing dictionaries as JSON lines."""
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    file_metadata = {"feed": feed, "file_name": file_name, "modified_at": modified_at}
    return [
        file_metadata | {"line_no": line_no, "line": text}
        for line_no, text in zip(itertools.count(1), texts)
    ]


@cache
def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _coerce(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_integer(data_type):
        return int(value)
    if pa.types.is_date(data_type) and isinstance(value, str):
        return date.fromisoformat(value)
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def _decimal_to_float(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_decimal_to_float, value.values()))
    if isinstance(value, list):
        return [_decimal_to_float(item) for item in value]
    if isinstance(value, datetime):
        return str(value.astimezone(UTC).replace(tzinfo=None))
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value
