"""Change data capture (CDC): derive a table's next state from change logs, extracts and snapshots.

Records are deduplicated with a ranking window. Spark applies the rank limit both before and
after the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column, decode, holds
from tallyhouse.operators.joins import join_lookup, union_all, filter_not_null

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DELETE = "D"
# Tie-breaker for changes with the same timestamp: delete > update > insert > any other flag.
OPERATION_PRECEDENCE = {DELETE: 3, "U": 2, "I": 1}


@dataclass(frozen=True)
class ChangeLog:
    """The key and control columns of a replicated table's change log.

    ``numbered_by`` names the key column with sequentially assigned values, if there is one.
    """

    keys: tuple[str, ...]
    stamp: str = "recordstamp"
    operation: str = "operation_flag"
    sequence: str | None = "log_id"
    arrival: str = "landed_at"
    numbered_by: str | None = None

    @property
    def control_columns(self) -> tuple[str, ...]:
        """The CDC metadata columns, which are not part of the payload."""
        return tuple(
            filter(None, (self.stamp, self.operation, self.sequence, self.arrival))
        )

    @property
    def precedence(self) -> list[ColumnOrName]:
        """The sort expressions that rank a key's changes; the highest value takes precedence."""
        order = [self.stamp, decode(self.operation, OPERATION_PRECEDENCE, 0)]
        return [*order, self.sequence] if self.sequence else order

    @property
    def is_delete(self) -> Column:
        """Whether a change is a delete. A null operation flag is treated as an upsert."""
        return F.col(self.operation).eqNullSafe(DELETE)


def keys_from_dictionary(dictionary: DataFrame, table: str) -> tuple[str, ...]:
    """Look up a table's key columns in the ERP's data dictionary (tabname, fieldname, keyflag)."""
    is_key = (F.lower("tabname") == table.lower()) & (F.col("keyflag") == "X")
    is_column = ~F.col("fieldname").startswith(".")
    names = (
        dictionary.filter(is_key & is_column)
        .select(F.lower("fieldname"))
        .distinct()
        .collect()
    )
    if not names:
        raise ValueError(f"The dictionary names no key for {table}")
    return tuple(sorted(name for (name,) in names))


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, by ``order`` descending with nulls last. Null keys compare as equal."""
    window = Window.partitionBy(*keys).orderBy(
        *(as_column(column).desc_nulls_last() for column in order)
    )
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_records_with_ties(
    rows: DataFrame, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Return all rows with their key's latest timestamp. Ties are unbounded, so this uses a join, not a window."""
    max_timestamps = rows.groupBy(*keys).agg(F.max(stamp).alias(stamp))
    return join_lookup(
        rows, max_timestamps, [*keys, stamp], "left_semi", match_nulls=True
    )


def get_latest_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest change per key, including deletes. Changes with a null key column are ignored."""
    return get_latest_records(
        filter_not_null(changes, log.keys), log.keys, log.precedence
    )


def current_state(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Reconstruct the current table from its change log, dropping deleted keys and control columns."""
    return (
        get_latest_changes(changes, log)
        .filter(~log.is_delete)
        .drop(*log.control_columns)
    )


def high_water_mark(rows: DataFrame | None, stamp: str) -> datetime | None:
    """Return a table's maximum timestamp, or None if the table is empty or missing."""
    micros = None if rows is None else rows.agg(F.unix_micros(F.max(stamp))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def replace_by_key(
    target: DataFrame | None,
    fresh: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Upsert the latest ``fresh`` row per key into ``target``, always overwriting matches. New columns are added."""
    dfs = [fresh.withColumn("_fresh", F.lit(True))] + (
        [] if target is None else [target]
    )
    return get_latest_records(union_all(dfs), keys, ["_fresh", *order]).drop("_fresh")


def upsert_latest(
    target: DataFrame | None,
    fresh: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Upsert ``fresh`` into ``target``, keeping the latest row per key by ``order``, regardless of batching."""
    return get_latest_records(
        fresh if target is None else target.unionByName(fresh), keys, order
    )


def merge_changes(
    target: DataFrame | None, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Apply each key's latest change (insert, update or delete) to ``target``, even if the stored row is newer."""
    merged = replace_by_key(
        target, filter_not_null(changes, log.keys), log.keys, log.precedence
    )
    return merged.filter(~log.is_delete).drop(log.operation, log.arrival)


def merge_keeping_tombstones(
    target: DataFrame | None, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Merge changes that may arrive out of order.

    Deletes are kept as tombstones, so that an older, late-arriving update cannot restore a deleted key.
    """
    return get_latest_changes(
        changes if target is None else union_all([target, changes]), log
    )


def diff_snapshot(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    modified_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Return the changes needed to sync ``target`` with ``source``, with deletes flagged by ``is_gone``.

    Includes source rows modified since the high-water mark minus ``lookback``, and keys no longer in the source.
    """
    upserts = source.withColumn("is_gone", F.lit(False))
    watermark = high_water_mark(target, modified_col)
    if watermark is None:
        return upserts
    deletes = (
        target.select(key)
        .join(source, key, "left_anti")
        .withColumn("is_gone", F.lit(True))
    )
    return union_all(
        [upserts.filter(F.col(modified_col) >= F.lit(watermark - lookback)), deletes]
    )


def apply_snapshot_changes(
    target: DataFrame | None, changes: DataFrame, key: str
) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff_snapshot` to ``target``."""
    return (
        replace_by_key(target, changes, [key]).filter(~holds("is_gone")).drop("is_gone")
    )


def merge_scd2_history(
    open_versions: DataFrame | None, snapshot: DataFrame, effective_at: Column
) -> DataFrame:
    """Merge a full snapshot into an SCD Type 2 history, returning the open and newly closed versions.

    Unchanged rows (compared null-safely) keep their ``valid_from``. Changed or deleted rows are closed with
    ``valid_to = effective_at``, and new or changed rows open a version at ``effective_at``.
    """
    dfs = [snapshot.withColumns({"valid_from": effective_at, "_present": F.lit(True)})]
    if open_versions is not None:
        dfs.append(open_versions.withColumn("_present", F.lit(False)))
    return (
        union_all(dfs)
        .groupBy(*snapshot.columns)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.when(~F.bool_or("_present"), effective_at).alias("valid_to"),
        )
    )
