"""End-to-end pipeline tests, from ingestion through stored tables to reports. All input files are synthetic."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.crm.leads import lead_funnel
from tallyhouse.plans.marketing.ad_server import AD_LOG_FIELDS
from tallyhouse.plans.publishing.marketing_run import REPORTS, marketing_reporting_run
from tallyhouse.plans.publishing.replica_run import replica_reporting_run
from tests.builders import make_arrow_table, values


def write_feed_file(folder, filename, *lines):
    folder.mkdir(exist_ok=True)
    (folder / filename).write_text("\n".join(lines))


def write_event_shard(folder, shard, part, *user_ids):
    (folder / "web_events" / shard).mkdir(parents=True, exist_ok=True)
    events = make_arrow_table(
        "web_events", [{"user_pseudo_id": user_id} for user_id in user_ids]
    )
    pq.write_table(
        events.drop_columns(["property_id", "event_date"]),
        folder / "web_events" / shard / f"{part}.parquet",
    )


def write_api_records(folder, *spends):
    records = [
        {
            "object_id": 1,
            "report_date": "2025-01-01",
            "payload": json.dumps({"metrics": {"spend": s}}),
        }
        for s in spends
    ]
    pq.write_table(
        make_arrow_table("ad_api_records", records), folder / "ad_api_records.parquet"
    )


def test_marketing_run_is_incremental_and_idempotent(
    spark, tmp_path, settings, stored, failing_write
):
    email_header = "JobID,SubscriberKey,EventDate,IsUnique"
    log_header = ",".join(field.source for field in AD_LOG_FIELDS)
    write_feed_file(
        tmp_path / "ad_log",
        "account1_a.csv",
        log_header,
        "5,VIEW,,seen,1,2,,,,,,2500000000",
    )
    write_feed_file(
        tmp_path / "ad_campaign", "campaigns.csv", "Campaign ID,Campaign", "1,Spring"
    )
    write_feed_file(tmp_path / "email", "sent_1.csv", email_header, "7,a,,", "7,b,,")
    write_feed_file(
        tmp_path / "email_job",
        "jobs.csv",
        "JobID,EmailName,SchedTime",
        "7,News,2025-01-03 23:00:00",
    )
    for shard in (
        "site_1/events_20250101",
        "site_1/events_20250102",
        "site_2/events_20250102",
    ):
        write_event_shard(tmp_path, shard, "first", "a")
    write_api_records(tmp_path, 10)
    assert values(marketing_reporting_run(spark, str(tmp_path), settings)) == [
        ("ad_insights_daily_nested", "2025-01-01", 1, 10),
        ("ad_log_daily", "1970-01-01", 1, 2.5),
        ("email_performance", "2025-01-03", 1, 2),
        ("web_daily", "2025-01-01", 1, 1),
        ("web_daily", "2025-01-02", 2, 2),
    ]
    unchanged_day_writes = stored("web_daily").partition_writes("web_daily")[
        "2025-01-01"
    ]

    write_feed_file(tmp_path / "email", "sent_2.csv", email_header, "7,b,,", "7,c,,")
    write_event_shard(tmp_path, "site_1/events_20250102", "second", "a", "b")
    write_api_records(tmp_path, 10, 12)
    with failing_write("sent"), pytest.raises(
        ExceptionGroup, match="Not published: email_events, email_performance"
    ):
        marketing_reporting_run(spark, str(tmp_path), settings)
    for _ in range(2):
        totals = values(marketing_reporting_run(spark, str(tmp_path), settings))
        assert [row[-1] for row in totals] == [12, 2.5, 3, 1, 3]
        assert [stored(report.name).version for report in REPORTS] == [1, 2, 2, 2]
    assert (
        stored("web_daily").partition_writes("web_daily")["2025-01-01"]
        == unchanged_day_writes
    )


def test_ad_totals_are_recomputed_only_for_campaigns_with_changed_events(
    spark, tmp_path, settings, stored
):
    def run_pipeline():
        marketing_reporting_run(
            spark, str(tmp_path), replace(settings, sources=("ad_server",))
        )
        report = stored("ad_log_daily")
        rows = values(
            report.read("ad_log_daily"), "campaign_name", "report_date", "media_cost"
        )
        return rows, report.partition_writes("totals")

    log_header = ",".join(field.source for field in AD_LOG_FIELDS)
    campaign_header = "Campaign ID,Campaign"
    views = ["5,VIEW,,a,101,2,,,,,,1000000000", "5,VIEW,,b,201,2,,,,,,2000000000"]
    write_feed_file(tmp_path / "ad_log", "account1_a.csv", log_header, *views)
    write_feed_file(
        tmp_path / "ad_campaign", "a.csv", campaign_header, "101,Autumn", "201,Spring"
    )
    rows, initial_writes = run_pipeline()
    assert rows == [("Autumn", "1970-01-01", 1), ("Spring", "1970-01-01", 2)]

    write_feed_file(
        tmp_path / "ad_log",
        "account1_b.csv",
        log_header,
        "86400000000,VIEW,,b,201,2,,,,,,3000000000",
    )
    rows, updated_writes = run_pipeline()
    assert rows == [("Autumn", "1970-01-01", 1), ("Spring", "1970-01-02", 3)]
    assert (
        updated_writes["1_"] == initial_writes["1_"]
        and updated_writes["2_"] != initial_writes["2_"]
    )

    write_feed_file(tmp_path / "ad_campaign", "b.csv", campaign_header, "101,Fall")
    assert run_pipeline() == (
        [("Fall", "1970-01-01", 1), ("Spring", "1970-01-02", 3)],
        updated_writes,
    )


def test_email_job_counts_start_at_zero_and_update_incrementally(
    spark, tmp_path, settings, stored
):
    def run_pipeline():
        marketing_reporting_run(
            spark, str(tmp_path), replace(settings, sources=("email",))
        )
        return values(
            stored("email_performance").read("email_performance"),
            "job_id",
            "sent",
            "delivered",
        )

    header = "JobID,SubscriberKey,EventDate,IsUnique"
    (tmp_path / "email").mkdir()
    write_feed_file(
        tmp_path / "email_job",
        "jobs.csv",
        "JobID,EmailName,SchedTime",
        "7,News,",
        "107,Offer,",
    )
    assert run_pipeline() == [(7, 0, 0), (107, 0, 0)]
    write_feed_file(
        tmp_path / "email", "sent_1.csv", header, "7,a,,", "107,a,,", "107,b,,"
    )
    assert run_pipeline() == [(7, 1, 1), (107, 2, 2)]
    unchanged_job_writes = stored("email_performance").partition_writes("totals")["_"]
    write_feed_file(tmp_path / "email", "bounce_1.csv", header, "107,b,,")
    assert run_pipeline() == [(7, 1, 1), (107, 2, 1)]
    assert (
        stored("email_performance").partition_writes("totals")["_"]
        == unchanged_job_writes
    )


def test_reports_refresh_from_replicas_only(
    spark, sources, tmp_path, settings, stored, failing_write
):
    def run_and_count_rows(data):
        return dict(
            values(
                replica_reporting_run(spark, data, settings).filter("row_count > 0"),
                "model",
                "row_count",
            )
        )

    order = {"vbeln": "1", "posnr": "10", "vbtyp": "C"}
    lead = {"id": "a"}
    assert run_and_count_rows(sources(sales_doc_log=[order], crm_records=[lead])) == {
        "sales_order_details": 1,
        "lead_funnel": 1,
        "activity_effectiveness": 1,
    }
    assert values(
        lead_funnel(
            spark, str(tmp_path / "nothing"), replace(settings, from_replicas=True)
        ),
        "leads",
    ) == [1]

    later_timestamp = {"recordstamp": "2025-02-01"}
    data = sources(
        sales_doc_log=[order, order | later_timestamp | {"operation_flag": "D"}],
        crm_records=[lead, lead | later_timestamp | {"is_deleted": True}],
    )
    with failing_write("Lead"), pytest.raises(
        ExceptionGroup, match="crm_replicate_objects, lead_funnel"
    ):
        run_and_count_rows(data)
    assert [
        stored(name).read(name).count()
        for name in ("sales_order_details", "lead_funnel")
    ] == [0, 1]
    assert run_and_count_rows(data) == {} and stored("sales_order_details").version == 2
