"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, ordering and restarts."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.definitions import sql_definition
from tallyhouse.plans.inventory.availability import stock_on_hand
from tallyhouse.plans.replication.erp import erp_cdc_current_view
from tallyhouse.sinks.folders import FileSystem
from tallyhouse.streaming.jobs import (
    erp_cdc_stream_merge,
    stock_on_hand_stream,
    web_daily_stream,
)
from tallyhouse.streaming.updates import TriggerConfig
from tests.builders import make_arrow_table, values
from tests.comparison import assert_matches_sql


@pytest.fixture
def streamed(spark, small_data, settings, tmp_path, monkeypatch):
    """Stream randomly ordered rows in three batches, crashing after the second commit so Spark replays that batch."""

    def run_stream(job, table_name):
        rows = pq.read_table(f"{small_data}/{table_name}.parquet")
        indices = random.Random(1).sample(range(len(rows)), len(rows))
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for batch_id in range(2):
            pq.write_table(
                rows.take(indices[batch_id::3]), input_dir / f"{batch_id}.parquet"
            )
        commit = FileSystem.create_text

        def commit_then_fail(fs, path, text):
            commit(fs, path, text)
            if int(Path(path).stem) == 2:
                raise InterruptedError("stopped after the commit")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped after the commit"
        ):
            patch.setattr(FileSystem, "create_text", commit_then_fail)
            job(spark, str(input_dir), settings, TriggerConfig(files_per_batch=1))
        pq.write_table(rows.take(indices[2::3]), input_dir / "2.parquet")
        return job(spark, str(input_dir), settings, TriggerConfig(files_per_batch=1))

    return run_stream


def test_cdc_stream_merge_matches_current_view(spark, small_data, streamed):
    columns = ("vbeln", "posnr", "vbtyp", "menge", "netpr")
    merged_df = streamed(erp_cdc_stream_merge, "sales_doc_log")
    assert values(merged_df, *columns) == values(
        erp_cdc_current_view(spark, small_data), *columns
    )


def test_streamed_stock_matches_batch_as_key_date_advances(
    spark, small_data, streamed, settings, tmp_path
):
    assert values(streamed(stock_on_hand_stream, "stock_movements")) == values(
        stock_on_hand(spark, small_data)
    )
    later_settings = replace(settings, key_date=date(2025, 7, 5))
    assert values(
        stock_on_hand_stream(spark, str(tmp_path / "arrivals"), later_settings)
    ) == values(stock_on_hand(spark, small_data, later_settings))


@pytest.mark.parametrize(
    ("job", "table", "batch_job"),
    [
        (erp_cdc_stream_merge, "sales_doc_log", erp_cdc_current_view),
        (stock_on_hand_stream, "stock_movements", stock_on_hand),
    ],
)
def test_small_batches_after_large_batch_are_applied(
    spark, small_data, tmp_path, job, table, batch_job
):
    rows = pq.read_table(f"{small_data}/{table}.parquet")
    for batch_id, batch_rows in enumerate([rows[10:], rows[:5], rows[5:10]]):
        pq.write_table(batch_rows, tmp_path / f"{batch_id}.parquet")
    result = job(spark, str(tmp_path), pace=TriggerConfig(files_per_batch=1))
    expected = batch_job(spark, small_data)
    common_columns = [column for column in result.columns if column in expected.columns]
    assert values(result, *common_columns) == values(expected, *common_columns)


def test_users_are_distinct_across_batches(small_data, streamed):
    assert_matches_sql(
        streamed(web_daily_stream, "web_events"),
        sql_definition("daily_event_totals"),
        small_data,
    )


def test_late_records_are_deduplicated_against_stored_table(
    spark, settings, stored, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for batch_id, doc_id in enumerate("abca"):
        pq.write_table(
            make_arrow_table("stock_movements", [{"mblnr": doc_id, "menge": 5}]),
            input_dir / f"{batch_id}.parquet",
        )
        stock = stock_on_hand_stream(spark, str(input_dir), settings)
    assert values(stock, "on_hand", "movements") == [(15, 3)]
    assert values(stored("stock_on_hand_stream").read("movements"), "mblnr") == [
        "a",
        "b",
        "c",
    ]
    assert not list(Path(settings.output_dir).glob("*/_checkpoint/state"))


@pytest.mark.parametrize(
    "job", [erp_cdc_stream_merge, stock_on_hand_stream, web_daily_stream]
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    assert job(spark, str(tmp_path)).collect() == []
