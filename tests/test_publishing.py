"""Tests for the reporting run, the duplicate key check, settings and the CLI."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import cli
from tallyhouse.catalog import discover_jobs
from tallyhouse.plans.definitions import sql_definition
from tallyhouse.plans.publishing.reporting_run import erp_reporting_run
from tallyhouse.plans.publishing.tables import (
    duplicate_key_check,
    reporting_table_refresh,
)
from tallyhouse.settings import Settings
from tests.builders import values
from tests.comparison import assert_matches_sql

MODELS = (
    "fiscal_calendar",
    "sales_items",
    "accounting_documents",
    "order_to_cash",
    "stock_monthly_snapshots",
)


def test_failed_model_blocks_downstream_models_until_rerun(
    spark, small_data, settings, stored, failing_write
):
    with failing_write("sales_items"), pytest.raises(
        ExceptionGroup, match="Not published: sales_items, order_to_cash"
    ):
        erp_reporting_run(spark, small_data, settings)
    assert [stored(model).version for model in MODELS] == [1, 0, 1, 0, 1]
    for _ in range(2):
        assert_matches_sql(
            erp_reporting_run(spark, small_data, settings),
            sql_definition("erp_reporting_run"),
            small_data,
        )
        assert [stored(model).version for model in MODELS] == [1] * 5


def test_missing_source_fails_run_before_writing(spark, tmp_path, settings):
    with pytest.raises(AnalysisException):
        erp_reporting_run(spark, str(tmp_path), settings)
    assert not Path(settings.output_dir).exists()


def test_full_refresh_drops_empty_month_partitions(spark, sources, settings, stored):
    lines = [
        {"koart": "D", "dmbtr": 5},
        {"koart": "D", "budat": "2025-02-01", "augdt": "2025-02-02"},
    ]
    assert values(
        reporting_table_refresh(spark, sources(journal_lines=lines), settings)
    ) == [("2025-01-01", 1, 5)]
    assert stored("journal_extract").partitions("journal_extract") == {"2025-01"}


def test_table_with_duplicate_keys_keeps_last_valid_version(
    spark, sources, settings, stored
):
    assert (
        duplicate_key_check(spark, sources(web_events=[{}]), settings).collect() == []
    )
    report = duplicate_key_check(
        spark,
        sources(web_events=[{"event_timestamp": 7}] * 3, journal_lines=[{}]),
        settings,
    )
    assert values(report) == [("web_events", "1", None, "7", "page_view", 3)]
    assert [
        stored("checked_tables").read(table).count()
        for table in ("web_events", "journal_lines")
    ] == [1, 1]


@pytest.mark.parametrize(
    "invalid",
    [
        {"key_date": "2025-07-01"},
        {"key_date": datetime(2025, 7, 1)},
        {"output_dir": " "},
        {"languages": "ED"},
        {"currencies": ("EUR", "EUR")},
        {"group_currency": "euro"},
        {"merge_buckets": 0},
    ],
)
def test_invalid_settings_are_rejected(invalid):
    with pytest.raises(ValueError):
        Settings(**invalid)


def test_date_spans_handle_leap_day():
    settings = Settings(
        key_date=date(2024, 2, 29), calendar_years=1, rate_history_years=1
    )
    assert settings.calendar_span == (date(2023, 1, 1), date(2025, 2, 28))
    assert settings.rate_span == (date(2023, 2, 28), date(2024, 2, 29))


def test_cli_writes_job_result(spark, small_data, settings, stored, tmp_path, capsys):
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(
        'key_date = 2020-01-01\nhierarchy_date = 2025-06-01\nlanguages = ["F"]\n'
    )
    options = [
        "--input",
        small_data,
        "--output",
        settings.output_dir,
        "--settings",
        str(settings_file),
        "--key-date",
        "2025-07-01",
    ]
    cli.main(["run", "material_master_localized", *options])
    result = stored("results/material_master_localized").read(
        "material_master_localized"
    )
    assert (
        set(values(result, "spras")) == {"F"}
        and not result.filter("size(categories) > 0").isEmpty()
    )
    assert f"{result.count()} rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("party_master --show 1", "a key date is required"),
        ("party_master --key-date 2025-07-01", "give --output"),
        ("no_such_report --key-date 2025-07-01 --show 1", "no such job"),
    ],
)
def test_cli_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments.split(), "--input", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_every_job_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in docs_text] == []


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
