"""Tests for change data capture: record precedence, batch ordering and failure recovery."""

import random
from datetime import UTC, datetime
from functools import reduce

import pytest

from tallyhouse.operators.changes import (
    ChangeLog,
    current_state,
    keys_from_dictionary,
    get_latest_records_with_ties,
    merge_keeping_tombstones,
)
from tallyhouse.plans.replication.crm import crm_replicate_objects, crm_snapshot_sync
from tallyhouse.plans.replication.erp import (
    SALES_LOG,
    erp_cdc_current_view,
    erp_cdc_merge,
    erp_replicate_tables,
)
from tallyhouse.settings import Settings
from tests.builders import make_arrow_table, make_df, values


def make_change_record(key, flag, timestamp, quantity=1):
    return {
        "vbeln": key,
        "posnr": "10",
        "operation_flag": flag,
        "menge": quantity,
        "recordstamp": timestamp,
    }


def record(key, extracted_ts, modified_ts=None, **fields):
    return {
        "id": key,
        "recordstamp": extracted_ts,
        "systemmodstamp": modified_ts or extracted_ts,
        **fields,
    }


def test_current_view_handles_ties_deletes_and_null_keys(spark, sources):
    log = [
        *(
            make_change_record("deleted", flag, "2025-01-01")
            for flag in ("D", "U", "I")
        ),
        *(
            make_change_record("updated", flag, "2025-01-01", quantity)
            for flag, quantity in (("U", 1), ("I", 2), (None, 3))
        ),
        *(
            make_change_record("last sent", None, "2025-01-01", quantity)
            for quantity in (4, 5)
        ),
        make_change_record("revived", "I", "2025-01-02", 6),
        make_change_record("revived", "D", "2025-01-01"),
        make_change_record("lower case", "d", "2025-01-01", 7),
        make_change_record(None, "I", "2025-01-01"),
    ]
    current_df = erp_cdc_current_view(spark, sources(sales_doc_log=log))
    assert values(current_df, "vbeln", "menge") == [
        ("last sent", 5),
        ("lower case", 7),
        ("revived", 6),
        ("updated", 1),
    ]


def test_current_state_drops_only_control_columns(spark):
    log_df = spark.createDataFrame(make_arrow_table("sales_doc_log", []))
    assert set(log_df.columns) - set(current_state(log_df, SALES_LOG).columns) == set(
        SALES_LOG.control_columns
    )


def test_derives_key_columns_from_field_dictionary(spark):
    fields = [
        ("ITEMS", "DOC", "X"),
        ("ITEMS", ".INCLUDE", "X"),
        ("ITEMS", "QTY", ""),
        ("OTHER", "ID", "X"),
    ]
    dictionary_df = make_df("tabname string, fieldname string, keyflag string", *fields)
    assert keys_from_dictionary(dictionary_df, "items") == ("doc",)
    with pytest.raises(ValueError):
        keys_from_dictionary(dictionary_df, "unknown")


def test_replicates_tables_with_inferred_or_explicit_keys(
    spark, tmp_path, settings, stored
):
    schema = "doc string, part string, operation_flag string, recordstamp timestamp, log_id long"
    log_df = make_df(
        schema, ("a", "1", "I", "2025-01-01", 1), ("a", "2", "I", "2025-01-02", 2)
    )
    log_df.write.parquet(f"{tmp_path}/headers.parquet")
    log_df.drop("log_id").write.parquet(f"{tmp_path}/items.parquet")
    dictionary_df = make_df(
        "tabname string, fieldname string, keyflag string", ("HEADERS", "DOC", "X")
    )
    dictionary_df.write.parquet(f"{tmp_path}/field_dictionary.parquet")
    change_logs = {"headers": None, "items": ChangeLog(("doc", "part"), sequence=None)}
    report_df = erp_replicate_tables(spark, str(tmp_path), settings, change_logs)
    assert values(report_df, "table_name", "row_count") == [
        ("headers", 1),
        ("items", 2),
    ]
    assert values(stored("replica/headers").read("current_state"), "part") == ["2"]


def test_latest_records_include_ties(spark):
    df = make_df(
        "key string, stamp int, n int", (None, 2, 1), (None, 2, 2), (None, None, 3)
    )
    assert values(get_latest_records_with_ties(df, ["key"], "stamp"), "n") == [1, 2]


@pytest.mark.parametrize("seed", range(3))
def test_merge_with_tombstones_is_independent_of_batch_order(spark, seed):
    rng = random.Random(seed)
    flags = ["I", "U", "D", None]
    timestamps = ["2025-01-01", "2025-01-02", "2025-01-03"]
    changes = [
        make_change_record(
            str(rng.randrange(15)), rng.choice(flags), rng.choice(timestamps), n
        )
        for n in range(60)
    ]
    log = make_arrow_table("sales_doc_log", changes)
    batches = [
        spark.createDataFrame(log.take(list(range(start, start + 20))))
        for start in rng.sample([0, 20, 40], 3)
    ]
    merged_df = reduce(
        lambda target_df, batch_df: merge_keeping_tombstones(
            target_df, batch_df, SALES_LOG
        ),
        batches,
        None,
    )
    expected_df = current_state(spark.createDataFrame(log), SALES_LOG)
    assert values(merged_df.filter(~SALES_LOG.is_delete), "vbeln", "menge") == values(
        expected_df, "vbeln", "menge"
    )


def test_scheduled_merge_resumes_and_skips_changes_before_watermark(
    spark, sources, settings, stored, failing_write
):
    log = [
        make_change_record("a", "I", "2024-06-01", 1),
        make_change_record("b", "I", "2024-06-02", 2),
    ]
    erp_cdc_merge(spark, sources(sales_doc_log=log), settings)
    log += [
        make_change_record("a", None, "2024-06-02", 3),
        make_change_record("too late", "I", "2024-05-01"),
        make_change_record("b", "D", "2025-02-01"),
    ]
    data_dir = sources(sales_doc_log=log)
    with failing_write("current_state"), pytest.raises(InterruptedError):
        erp_cdc_merge(spark, data_dir, settings)
    assert values(stored("erp_cdc_merge").read("current_state"), "vbeln", "menge") == [
        ("a", 1),
        ("b", 2),
    ]
    for _ in range(2):
        assert values(erp_cdc_merge(spark, data_dir, settings), "vbeln", "menge") == [
            ("a", 3)
        ]


def test_replication_evolves_schema_per_object_and_resumes(
    spark, sources, settings, stored, failing_write
):
    extracts = [
        record("old", "2025-01-01"),
        record("gone", "2025-01-01", object_name="Case"),
    ]
    crm_replicate_objects(spark, sources(crm_records=extracts), settings)
    extracts += [
        record("gone", "2025-03-01", object_name="Case", is_archived=True),
        record(
            "first",
            "2025-03-01",
            custom_fields='{"TIER__C": "a", "Tier__c": "b", "Status": "c", "x.y": "d"}',
        ),
        record("broken", "2025-06-01", custom_fields='{"Tier__c": "e", "Score'),
    ]
    data_dir = sources(crm_records=extracts)
    with failing_write("Lead"), pytest.raises(InterruptedError):
        crm_replicate_objects(spark, data_dir, settings)
    assert values(stored("crm_replicate_objects").read("Case"), "id") == ["gone"]

    replicated_rows = values(
        crm_replicate_objects(spark, data_dir, settings), "id", "status", "tier__c"
    )
    assert replicated_rows == [
        ("broken", None, None),
        ("first", None, "a"),
        ("old", None, None),
    ]
    dataset = stored("crm_replicate_objects")
    assert set(dataset.read("Lead").columns) - set(dataset.read("Case").columns) == {
        "tier__c",
        "custom_status",
        "x.y",
    }
    crm_replicate_objects(spark, data_dir, settings)
    assert stored("crm_replicate_objects").version == dataset.version


def test_snapshot_sync_respects_lookback_window_boundary(spark, sources, settings):
    extracts = [
        record(key, "2025-06-01", "2025-05-31 12:00", status="old")
        for key in ("inside", "outside", "removed")
    ]
    crm_snapshot_sync(spark, sources(crm_records=extracts), settings)
    extracts += [
        record("inside", "2025-06-02", "2025-05-31 11:50", status="new"),
        record("outside", "2025-06-02", "2025-05-31 11:49:59", status="new"),
        record("never seen", "2025-06-02", "2025-05-01", status="new"),
        record("removed", "2025-06-02", "2025-05-01", is_deleted=True),
    ]
    synced_df = crm_snapshot_sync(spark, sources(crm_records=extracts), settings)
    assert values(synced_df, "id", "status") == [("inside", "new"), ("outside", "old")]


def test_merge_rewrites_only_changed_partitions_and_rerun_is_noop(
    spark, sources, settings, stored
):
    log = [
        make_change_record(f"{prefix}000001", "I", f"2025-01-0{prefix}")
        for prefix in range(1, 6)
    ]
    erp_cdc_merge(spark, sources(sales_doc_log=log), settings)
    before = stored("erp_cdc_merge").partition_writes("current_state")
    data_dir = sources(
        sales_doc_log=[
            *log,
            make_change_record("5000002", "I", "2025-02-01"),
            make_change_record("4000001", "D", "2025-02-02"),
        ]
    )
    for _ in range(2):
        assert values(erp_cdc_merge(spark, data_dir, settings), "vbeln") == [
            "1000001",
            "2000001",
            "3000001",
            "5000001",
            "5000002",
        ]
        assert stored("erp_cdc_merge").version == 2
    after = stored("erp_cdc_merge").partition_writes("current_state")
    assert [
        partition
        for partition in sorted(before)
        if before[partition] == after.get(partition)
    ] == ["1_", "2_", "3_"]


def test_new_payload_column_is_added_to_replica(spark, tmp_path, settings, stored):
    log_df = spark.createDataFrame(
        make_arrow_table(
            "sales_doc_log",
            [
                make_change_record("a", "I", "2025-01-01"),
                make_change_record("b", "I", "2025-01-02"),
            ],
        )
    )
    for batch_df in (
        log_df.filter("vbeln = 'a'"),
        log_df.filter("vbeln = 'b'").selectExpr("*", "'red' AS colour"),
    ):
        batch_df.write.parquet(f"{tmp_path}/sales_doc_log.parquet", mode="append")
        erp_replicate_tables(spark, str(tmp_path), settings)
    assert values(
        stored("replica/sales_doc_log").read("current_state"), "vbeln", "colour"
    ) == [("a", None), ("b", "red")]


def test_watermark_is_inclusive_and_tracked_per_object(spark, sources, settings):
    extracts = [
        record("lead", "2025-01-05"),
        record("case", "2025-01-01", object_name="Case"),
    ]
    crm_replicate_objects(spark, sources(crm_records=extracts), settings)
    extracts += [
        record("late case", "2025-01-03", object_name="Case"),
        record("tied lead", "2025-01-05"),
    ]
    replicated_df = crm_replicate_objects(
        spark, sources(crm_records=extracts), settings
    )
    assert values(replicated_df, "id") == ["case", "late case", "lead", "tied lead"]


def test_configured_custom_field_limit_applies_per_object(spark, sources):
    extracts = [record("a", "2025-01-01", custom_fields='{"x": "1", "y": "2"}')]
    data_dir = sources(
        crm_records=[
            *extracts,
            record("b", "2025-01-01", object_name="Case", custom_fields='{"z": "3"}'),
        ]
    )
    assert (
        crm_replicate_objects(spark, data_dir, Settings(max_custom_fields=2)).count()
        == 2
    )
    with pytest.raises(ValueError, match="Lead has 2 custom fields"):
        crm_replicate_objects(spark, data_dir, Settings(max_custom_fields=1))


def test_dry_run_matches_initial_load(spark, sources):
    log = [
        make_change_record("a", "I", "2024-06-01") | {"landed_at": "2024-06-01"},
        make_change_record("late", "I", "2024-05-01"),
    ]
    data_dir = sources(sales_doc_log=log)
    assert values(erp_cdc_merge(spark, data_dir), "vbeln") == ["a", "late"]
    assert values(
        erp_cdc_merge(
            spark, data_dir, Settings(arrived_before=datetime(2025, 1, 1, tzinfo=UTC))
        ),
        "vbeln",
    ) == ["a"]
