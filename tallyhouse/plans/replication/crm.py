"""Incremental replication of CRM objects from the CRM's nightly extracts."""

import re
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.logic import holds
from tallyhouse.functions.parsing import parse_json_object
from tallyhouse.operators.changes import (
    apply_snapshot_changes,
    get_latest_records,
    replace_by_key,
    diff_snapshot,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.context import Context
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sinks.dataset import Dataset, Update, create_empty_df
from tallyhouse.sinks.folders import materialize
from tallyhouse.sinks.layout import ByPrefix, Layout
from tallyhouse.sinks.merge import merge_by_key
from tallyhouse.sources.mapping import Field, rename_fields
from tallyhouse.sources.tables import SCHEMAS

REPLICA = "crm_replicate_objects"
# Record IDs are sequential apart from their trailing checksum characters.
ID_CHECKSUM_LENGTH = 3

SYNCED_FIELDS = (
    Field("id", "id"),
    Field("object_name", "object_name"),
    Field("status", "status"),
    Field("amount", "amount", "double"),
    Field("systemmodstamp", "systemmodstamp", "timestamp"),
    Field("recordstamp", "recordstamp", "timestamp"),
)


def is_removed() -> Column:
    """Return whether a record version is flagged as deleted or archived."""
    return holds(F.col("is_deleted") | F.col("is_archived"))


def get_active_records(extracts: DataFrame, *object_names: str) -> DataFrame:
    """Return each record's latest version unless it is deleted or archived, optionally filtered to ``object_names``.

    Input without a ``recordstamp`` column comes from the replica, which already contains only active records.
    """
    records = (
        extracts.filter(F.col("object_name").isin(*object_names))
        if object_names
        else extracts
    )
    if "recordstamp" not in extracts.columns:
        return records
    return get_latest_records(records, ["id"], ["recordstamp"]).filter(~is_removed())


def with_custom_columns(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Flatten ``custom_fields`` into one string column per lowercase field name, using the first matching JSON key.

    Names that would collide with an existing column are prefixed with ``custom_``.
    """
    if not field_names:
        return records.drop("custom_fields")
    custom_fields = F.col("custom_fields")
    parsed = records.withColumn("custom_fields", _parse_custom_fields())
    parsed = parsed.withColumn(
        "_names", F.transform(F.map_keys(custom_fields), lambda name: F.lower(name))
    )
    existing_columns = {column.lower() for column in parsed.columns}
    custom_columns = (
        F.get(
            F.map_values(custom_fields),
            (F.array_position("_names", name) - 1).cast("int"),
        ).alias(
            f"custom_{name}"
            if name in existing_columns or not name[:1].isalnum()
            else name
        )
        for name in field_names
    )
    return parsed.select(*records.drop("custom_fields").columns, *custom_columns)


def replicate_extracts(
    dataset: Dataset, extracts: DataFrame, settings: Settings
) -> None:
    """Merge each object's extracts into its table in a single commit, starting from the last extract applied.

    That extract is reprocessed if more of its rows have landed since, so each object's watermark holds both the
    extract's timestamp and its row count.
    """
    batch, watermarks = extracts, dataset.progress("last_extracts") or {}
    for name, (micros, _) in watermarks.items():
        is_recent = F.col("recordstamp") >= F.timestamp_micros(F.lit(micros))
        batch = batch.filter((F.col("object_name") != name) | is_recent)
    extract_counts = batch.groupBy(
        "object_name", F.unix_micros("recordstamp").alias("micros")
    ).count()
    latest_extracts = extract_counts.groupBy("object_name").agg(
        F.max(F.array("micros", "count"))
    )
    exploded_fields = batch.select(
        "object_name",
        F.explode_outer(F.map_keys(_parse_custom_fields())).alias("field"),
    )
    field_names = exploded_fields.groupBy("object_name").agg(
        F.sort_array(F.collect_set(F.lower("field")))
    )
    batch_watermarks, fields = map(
        dict,
        run_concurrently(dataset.spark, [latest_extracts.collect, field_names.collect]),
    )
    changed_watermarks = {
        name: watermark
        for name, watermark in batch_watermarks.items()
        if watermark != watermarks.get(name)
    }
    with dataset.update() as update:
        write_tasks = (
            partial(_replicate_object, update, batch, name, fields[name], settings)
            for name in changed_watermarks
        )
        run_concurrently(dataset.spark, write_tasks)
        update.note_progress("last_extracts", watermarks | changed_watermarks)


def crm_records(context: Context) -> DataFrame:
    """Read the input to :func:`get_active_records`: the extracts, or the replica if ``from_replicas`` is set."""
    if not context.settings.from_replicas:
        return context.table("crm_records")
    dataset = context.dataset(REPLICA)
    if not dataset.version:
        raise KeyError(f"{dataset.path} holds no replica yet")
    empty_df = create_empty_df(
        context.spark, StructType.fromDDL(SCHEMAS["crm_records"])
    ).drop("custom_fields", "recordstamp")
    return union_all(
        [
            empty_df,
            *(dataset.read(name).select(empty_df.columns) for name in dataset.tables),
        ]
    )


def crm_replicate_objects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    custom_columns: Sequence[str] = ("tier__c", "score__c"),
) -> DataFrame:
    """Replicate each CRM object to its own table, with a column per custom field, and return all stored records.

    The result includes only the custom fields listed in ``custom_columns``.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset(REPLICA)
    extracts = context.whole_table("crm_records")
    replicate_extracts(dataset, extracts, settings)
    empty_df = with_custom_columns(extracts, custom_columns).limit(0)
    stored_records = union_all([empty_df, *map(dataset.read, dataset.tables)])
    return stored_records.select(
        "id", "object_name", "record_name", "status", "systemmodstamp", *custom_columns
    )


def crm_snapshot_sync(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    fields: Sequence[Field] = SYNCED_FIELDS,
    overlap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sync a table of selected CRM fields with the replica.

    Only records modified since the last sync are upserted. The ``overlap`` lookback window catches changes that the
    CRM timestamped just before that sync but committed after it.
    """
    context = Context(spark, data_dir, settings)
    dataset = context.dataset("crm_snapshot_sync")
    replica = get_active_records(context.table("crm_records"))
    changes = diff_snapshot(
        dataset.find("records"),
        rename_fields(replica, fields),
        "id",
        "systemmodstamp",
        overlap,
    )
    version_columns = changes.drop("id", "is_gone").columns
    merge_fn = partial(apply_snapshot_changes, key="id")
    with dataset.update() as update:
        merge_by_key(
            update,
            "records",
            materialize(changes),
            ["id"],
            _get_id_prefix_layout(settings),
            merge_fn,
            version_columns,
        )
    return dataset.read("records")


def _parse_custom_fields() -> Column:
    return parse_json_object("custom_fields", "map<string, string>")


def _get_id_prefix_layout(settings: Settings) -> Layout:
    return Layout(ByPrefix("id", settings.merge_key_digits + ID_CHECKSUM_LENGTH))


def _replicate_object(
    update: Update, batch: DataFrame, name: str, fields: list[str], settings: Settings
) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot be the name of a CRM object")
    if (
        settings.max_custom_fields is not None
        and len(fields) > settings.max_custom_fields
    ):
        raise ValueError(
            f"{name} has {len(fields)} custom fields, more than max_custom_fields allows"
        )

    def merge_records(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
        return replace_by_key(existing, incoming, ["id"], ["recordstamp"]).filter(
            ~is_removed()
        )

    object_records = with_custom_columns(
        batch.filter(F.col("object_name") == name), fields
    )
    merge_by_key(
        update,
        name,
        object_records,
        ["id"],
        _get_id_prefix_layout(settings),
        merge_records,
    )
