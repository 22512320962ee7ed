"""Tests for ingesting feed files and sharded exports. All file contents and addresses are synthetic."""

import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.marketing.ad_server import AD_LOG_FIELDS, ad_log_load
from tallyhouse.plans.marketing.email import EMAIL_FILES, email_events_load
from tallyhouse.plans.marketing.web import web_events_load
from tallyhouse.sources.files import (
    land_files,
    list_files,
    get_rejected_files,
    iter_pending_file_batches,
)
from tallyhouse.streaming.jobs import feed_stream_ingest
from tallyhouse.streaming.updates import TriggerConfig
from tests.builders import make_arrow_table, values

HEADER = "JobID,SubscriberKey,EventDate,IsUnique"


@pytest.fixture
def drop(tmp_path):
    landing_dir = tmp_path / "drop folder"
    landing_dir.mkdir()
    return str(landing_dir)


def write_feed_file(landing_dir, name, mtime, *lines):
    path = Path(landing_dir) / name
    content = "\r\n".join(lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    os.utime(path, (mtime, mtime))


def test_columns_are_matched_by_name_and_parsed_permissively(
    spark, drop, settings, stored, caplog
):
    write_feed_file(
        drop,
        "open_1.csv",
        1,
        f"\ufeff{HEADER}",
        '1,"a,""b""",2025-01-01 20:00:00.5,TRUE',
        "",
        "n/a,c",
        "1,d,never,1",
    )
    write_feed_file(
        drop,
        "sent_2 [a+b].csv.gz",
        2,
        "IsUnique,Extra,EventDate,SubscriberKey,JobID",
        "maybe,x,, e ,1",
        "1,x",
    )
    write_feed_file(
        drop,
        "sent_3.csv",
        3,
        "JobID,SubscriberKey,EventDate",
        "1,f,2025-01-01 00:00:00",
    )
    write_feed_file(drop, "sent_4.csv.gz", 4)
    write_feed_file(drop, "notes.txt", 5, HEADER, "1,g,,")
    assert values(email_events_load(spark, drop, settings)) == [
        ("open", 1, 'a,"b"', "2025-01-02 02:00:00.500000", True),
        ("sent", 1, " e ", None, None),
    ]
    assert "Refused 2 email file(s)" in caplog.text
    rejected_files = values(
        get_rejected_files(stored("email_events")), "file_name", "missing"
    )
    assert rejected_files == [
        ("sent_3.csv", ["IsUnique"]),
        ("sent_4.csv.gz", HEADER.split(",")),
    ]
    assert values(stored("email_events").read("raw"), "job_id") == [
        None,
        "1",
        "1",
        "1",
        "n/a",
    ]


def test_reruns_load_only_new_files_and_deduplicate_by_file_mtime(
    spark, drop, settings, stored, failing_write
):
    write_feed_file(drop, "sent_b.csv", 20, HEADER, "1,a,,0", "1,a,,1")
    email_events_load(spark, drop, settings)
    write_feed_file(drop, "sent_c.csv", 10, HEADER, "1,a,,0", "1,b,,0")
    with failing_write("sent"), pytest.raises(InterruptedError):
        email_events_load(spark, drop, settings)
    assert stored("email_events").read("raw").count() == 2
    for _ in range(2):
        assert values(
            email_events_load(spark, drop, settings), "subscriber_key", "is_unique"
        ) == [
            ("a", True),
            ("b", False),
        ]
        assert stored("email_events").read("raw").count() == 4


def test_load_preserves_special_characters(spark, drop):
    keys = [
        "#comment",
        "back\\slash\\",
        " padded\t",
        'mid"quote',
        "öü✨",
        "x" * 100_000,
    ]
    write_feed_file(
        drop,
        "sent_1.csv",
        1,
        "SubscriberKey,JobID,EventDate,IsUnique",
        *(f"{key},1" for key in keys),
    )
    assert values(email_events_load(spark, drop), "subscriber_key") == sorted(keys)


def test_line_order_is_preserved_across_file_splits(spark, drop):
    write_feed_file(
        drop,
        "sent_1.csv",
        1,
        HEADER,
        *(f"1,{n % 3},2025-01-01 00:{n // 60:02d}:{n % 60:02d}," for n in range(600)),
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    expected_times = [f"2025-01-01 06:09:{second}" for second in (57, 58, 59)]
    assert (
        values(email_events_load(small_split_session, drop), "event_time")
        == expected_times
    )


def test_large_gzip_file_is_parsed_in_parallel_and_preserves_line_order(
    spark, drop, settings, stored
):
    write_feed_file(drop, "sent_1.csv.gz", 1, HEADER, *["1,a,,0"] * 5000, "1,a,,1")
    small_split_session = spark.newSession()
    small_split_session.conf.set("parquet.block.size", "8000")
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    assert values(
        email_events_load(small_split_session, drop, settings), "is_unique"
    ) == [True]
    assert len(stored("email_events").read("raw").inputFiles()) > 1


def test_small_incremental_load_is_persisted_immediately(spark, drop, settings, stored):
    for name, job_id, count in (("sent_1.csv", 100, 5000), ("sent_2.csv", 200, 100)):
        write_feed_file(
            drop, name, 1, HEADER, *(f"{job_id},{i},," for i in range(count))
        )
        previous_dirs = stored("email_events").folders("sent")
        email_events_load(spark, drop, settings)
    assert stored("email_events").read("sent").count() == 5100
    assert set(previous_dirs) < set(stored("email_events").folders("sent"))


def test_corrected_and_modified_files_are_reloaded(spark, drop, settings, stored):
    write_feed_file(drop, "sent_1.csv", 1, "JobID,SubscriberKey", "1,a")
    write_feed_file(drop, "sent_2.csv", 1, HEADER, "1,b,,0")
    email_events_load(spark, drop, settings)
    write_feed_file(drop, "sent_1.csv", 2, HEADER, "1,a,,1")
    write_feed_file(drop, "sent_2.csv", 2, HEADER, "1,b,,1")
    assert values(
        email_events_load(spark, drop, settings), "subscriber_key", "is_unique"
    ) == [("a", True), ("b", True)]
    assert get_rejected_files(stored("email_events")).isEmpty()


def test_stream_restart_with_smaller_batches_ingests_all_files_and_blank_lines(
    spark, drop, settings, failing_write
):
    for i in range(3):
        write_feed_file(drop, f"sent_{i}.csv", 1, HEADER, "1,a,x,y", "  ", "")
    with failing_write("raw"), pytest.raises(Exception, match="stopped while writing"):
        feed_stream_ingest(spark, drop, settings)
    assert values(
        feed_stream_ingest(spark, drop, settings, TriggerConfig(files_per_batch=1)),
        "record_count",
    ) == [2, 2, 2]


def test_backlog_is_split_into_bounded_batches(spark, drop, stored):
    for i in range(3):
        write_feed_file(drop, f"sent_{i}.csv", 1, HEADER, f"{i},a,,")
    dataset, batch_sizes = stored("backlog"), []
    for paths in iter_pending_file_batches(
        dataset, list_files(spark, drop, "*"), per_load=2
    ):
        with dataset.update() as update:
            batch_sizes.append(land_files(update, paths, EMAIL_FILES).count())
    assert batch_sizes == [2, 1]


def test_deduplication_prioritizes_event_time_over_file_mtime(
    spark, drop, settings, stored
):
    def make_event(event_time, event_type, cost):
        return f"{event_time},{event_type},,seen,1,2,,,,,,{cost}"

    header = ",".join(field.source for field in AD_LOG_FIELDS)
    write_feed_file(
        drop,
        "log_account7_a.csv.gz",
        1,
        header,
        make_event(2_000_000, "VIEW", 1),
        make_event("", "HOVER", 2),
    )
    write_feed_file(
        drop,
        "log_account7_b.csv.gz",
        2,
        header,
        make_event(1_000_000, "VIEW", 3),
        make_event("", "VIEW", 4),
    )
    write_feed_file(drop, "log_account_c.csv.gz", 3, header, make_event(9, "VIEW", 5))
    events_df = ad_log_load(spark, drop, settings)
    assert values(events_df, "account_id", "event_type", "media_cost") == [
        (7, "HOVER", 2),
        (7, "VIEW", 1),
    ]
    assert values(stored("ad_log").read("impressions"), "event_time") == [
        "1970-01-01 00:00:02"
    ]


def test_stream_ingests_files_exactly_once_across_restarts(
    spark, drop, settings, failing_write
):
    write_feed_file(drop, "sent_1.csv", 1_750_000_000, HEADER, "1,a,x,y", "1,a,,")
    assert values(feed_stream_ingest(spark, drop, settings)) == [
        ("sent_1.csv", 2, 1, 1)
    ]
    write_feed_file(drop, "sent_2.csv", 1_000_000_000, HEADER, "1,a,x,y")
    write_feed_file(drop, "sent_3.csv", 1_750_000_000, "JobID", "1")
    with failing_write("raw"), pytest.raises(Exception, match="stopped while writing"):
        feed_stream_ingest(spark, drop, settings)
    assert values(feed_stream_ingest(spark, drop, settings)) == [
        ("sent_1.csv", 2, 1, 1),
        ("sent_2.csv", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "job", [ad_log_load, email_events_load, feed_stream_ingest, web_events_load]
)
def test_empty_directory_returns_empty_dataframe(spark, drop, job):
    assert job(spark, drop).collect() == []


@pytest.mark.parametrize("shard", ["site_{}/events_{}", "property_id={}/event_date={}"])
def test_property_id_and_date_are_derived_from_shard_path(spark, drop, shard):
    event_params = [
        {"key": "campaign", "value": {"int_value": 1}},
        {"key": "campaign", "value": {"string_value": "x"}},
    ]
    export_table = make_arrow_table(
        "web_events", [{"event_params": event_params}]
    ).drop_columns(["property_id", "event_date"])
    for property_id, event_date in ((41, "20250131"), (42, "20250201")):
        shard_dir = Path(drop) / shard.format(property_id, event_date)
        shard_dir.mkdir(parents=True)
        pq.write_table(export_table, shard_dir / "part.parquet")
    events = values(
        web_events_load(spark, drop),
        "property_id",
        "report_date",
        "value_usd",
        "campaign",
    )
    assert events == [(41, "2025-01-31", 0, None), (42, "2025-02-01", 0, None)]
