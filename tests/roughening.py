"""Generate deliberately corrupted copies of the sample tables. All corruption is synthetic and only for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import COLUMN_DEFAULTS

NULL_FRACTION = 0.04
DUPLICATE_FRACTION = 0.1

# Tables that may contain exact duplicate rows, and columns to leave intact in addition to those in COLUMN_DEFAULTS.
TABLES_ALLOWING_DUPLICATES = ("stock_movements", "web_events", "lineitem")
PROTECTED_COLUMNS = {
    "orders": ("o_orderkey",),
    "lineitem": ("l_orderkey",),
    "embeddings": ("vec_id", "embedding"),
    "config_entries": ("ring",),
}


def write_corrupted_copy(data_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Copy the tables, adding nulls at every nesting level, duplicate list items, duplicate rows and truncated JSON."""
    rng = random.Random(seed)
    for name in sorted({*COLUMN_DEFAULTS, *PROTECTED_COLUMNS}):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        protected_columns = {
            *COLUMN_DEFAULTS.get(name, ()),
            *PROTECTED_COLUMNS.get(name, ()),
        }
        rows = [_corrupt_row(row, protected_columns, seed) for row in table.to_pylist()]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, int(len(rows) * DUPLICATE_FRACTION))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _corrupt_row(row: dict, protected_columns: set[str], seed: int) -> dict:
    """Corrupt a row, seeding the RNG from its content so that exact duplicates in the source stay identical."""
    rng = random.Random(f"{seed} {row}")
    corrupted = {
        column: value if column in protected_columns else _corrupt_value(value, rng)
        for column, value in row.items()
    }
    for column in ("payload", "line", "custom_fields"):
        if (corrupted.get(column) or "").startswith(
            "{"
        ) and rng.random() < NULL_FRACTION:
            corrupted[column] = corrupted[column][
                : rng.randrange(len(corrupted[column]))
            ]
    return corrupted


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < NULL_FRACTION:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(item, rng) for name, item in value.items()}
    if isinstance(value, list):
        duplicates = [item for item in value if rng.random() < DUPLICATE_FRACTION]
        return [_corrupt_value(item, rng) for item in duplicates + value]
    return value
