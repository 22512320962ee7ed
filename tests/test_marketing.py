"""Tests for web, advertising and email reports against hand-calculated results. Payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.marketing.ad_insights import (
    ad_action_totals,
    adgroup_media_ratios,
)
from tallyhouse.plans.marketing.ad_records import (
    ad_insights_load,
    ad_reload_ranges,
    criterion_stats_nested,
)
from tallyhouse.plans.marketing.ad_server import attribute_clicks
from tallyhouse.plans.marketing.email import email_performance
from tallyhouse.plans.marketing.targeting import targeting_texts
from tallyhouse.plans.marketing.web import (
    daily_sketches,
    estimate_users,
    web_period_users,
    web_session_summary,
)
from tallyhouse.sources.mapping import Field, nest_json_fields
from tests.builders import make_feed_lines, make_df, values


def make_api_record(payload, report="ad", object_id=1, **fields):
    payload_json = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "report": report,
        "object_id": object_id,
        "report_date": "2025-05-01",
        "payload": payload_json,
    } | fields


def test_restated_day_overwrites_only_its_partition(spark, sources, settings, stored):
    initial_records = [
        make_api_record({"metrics": {"spend": "1.5"}}),
        make_api_record({"metrics": {"cost_micros": 250}}, report_date="2025-05-02"),
    ]
    ad_insights_load(spark, sources(ad_api_records=initial_records), settings)
    unchanged_files = set(
        stored("ad_insights").read("ad_insights", ["2025-05-02"]).inputFiles()
    )
    data = sources(
        ad_api_records=[
            *initial_records,
            make_api_record(
                '{"metrics": {"spend": 9, "cli',
                country="UNKNOWN",
                recordstamp="2025-06-02",
            ),
        ]
    )
    for _ in range(2):
        loaded_df = ad_insights_load(spark, data, settings)
        assert values(loaded_df, "report_date", "country", "cost") == [
            ("2025-05-01", "UNKNOWN", None),
            ("2025-05-02", "UNKNOWN", 0.00025),
        ]
    assert unchanged_files < set(loaded_df.inputFiles())
    assert stored("ad_insights").read("raw").count() == 3


def test_strict_mode_fails_entire_load_on_invalid_value(
    spark, sources, settings, stored
):
    data = sources(
        ad_api_records=[
            make_api_record({"metrics": {"clicks": "n/a"}, "actions": [{"value": 1}]})
        ]
    )
    with pytest.raises(Exception, match="metrics.clicks does not read as long: n/a"):
        ad_insights_load(spark, data, settings, strict=True)
    assert stored("ad_insights").tables == []
    assert values(ad_insights_load(spark, data, settings), "clicks") == [None]
    assert json.loads(*values(stored("ad_insights").read("raw"), "actions")) == [
        {"value": 1}
    ]


def test_malformed_payloads_produce_non_null_structs_with_null_fields(spark, sources):
    api_records = [
        make_api_record(
            {"metrics": 5, "quality": {"score": "7", "page": {"rating": "GOOD"}}},
            "criterion",
        ),
        make_api_record("{", "criterion"),
    ]
    nested_df = criterion_stats_nested(spark, sources(ad_api_records=api_records))
    assert values(nested_df, "record_id", "metrics", "quality") == [
        (1, (None,) * 3, (7, ("GOOD",))),
        (2, (None,) * 3, (None, (None,))),
    ]


@pytest.mark.parametrize("paths", [("a", "a.b"), ("a.b", "a"), ("a", "a")])
def test_nest_json_fields_rejects_overlapping_paths(spark, paths):
    with pytest.raises(ValueError):
        nest_json_fields(
            make_df("payload string"), "payload", [Field(path, path) for path in paths]
        )


def test_actions_are_summed_by_type_and_reaction(spark, sources):
    actions = [
        {"action_type": "post_reaction", "value": "2"},
        {"action_type": "post_reaction", "action_reaction": "like", "value": 3},
        {"action_type": "like", "value": 5},
        {"action_type": "like", "value": "1.5"},
    ]
    totals_df = ad_action_totals(
        spark,
        sources(
            ad_api_records=[
                make_api_record({"actions": actions}),
                make_api_record({}, object_id=2),
            ]
        ),
    )
    assert values(totals_df, "record_id", "post_reactions", "likes", "page_likes") == [
        (1, 2, 3, 5),
        (2, 0, 0, 0),
    ]


def test_reach_is_non_additive_and_undefined_ratios_depend_on_platform(spark, sources):
    api_records = []
    for platform in ("social", "video"):
        api_records += [
            make_api_record(
                {"metrics": {"impressions": 30}},
                object_id=ad_id,
                adgroup_id=9,
                platform=platform,
            )
            for ad_id in (1, 2)
        ]
        api_records += [
            make_api_record(
                {"metrics": {"reach": reach}},
                "reach",
                9,
                placement=str(reach),
                platform=platform,
            )
            for reach in (15, 20)
        ]
    ratios_df = adgroup_media_ratios(spark, sources(ad_api_records=api_records))
    assert values(ratios_df, "platform", "frequency", "cost_per_click") == [
        ("social", 3, None),
        ("video", 3, 0),
    ]


def test_reload_ranges_exclude_finalized_dates(spark, sources):
    api_records = [
        make_api_record({}, campaign_id=1, report_date="2025-06-29"),
        make_api_record(
            {},
            campaign_id=2,
            report_date="2025-06-20",
            recordstamp="2025-06-30",
            platform="social",
        ),
        make_api_record(
            {},
            campaign_id=3,
            report_date="2025-01-01",
            recordstamp="2025-06-30",
            platform="social",
        ),
        make_api_record({}, campaign_id=4, report_date=None, platform="social"),
    ]
    start_dates = [
        start
        for _, start in values(
            ad_reload_ranges(spark, sources(ad_api_records=api_records)),
            "campaign_id",
            "load_from",
        )
    ]
    assert start_dates == ["2025-06-26", "2025-06-02", "2025-01-02", "2024-06-29"]


def test_targeting_text_includes_audiences_only_if_they_cover_all_impressions(
    spark, sources
):
    enabled = {"status": "ENABLED", "negative": False}
    criteria = [
        enabled | {"id": 1, "type": "AUDIENCE", "text": "/Sports/Hiking/"},
        enabled | {"id": 2, "type": "KEYWORD", "text": "boots"},
        enabled
        | {
            "id": 3,
            "type": "KEYWORD",
            "text": "paused",
            "status": "PAUSED",
            "negative": True,
        },
    ]
    api_records = [
        make_api_record({"criteria": criteria}, "adgroup", 9, platform=platform)
        for platform in ("all", "some")
    ]
    api_records += [
        make_api_record(
            {"metrics": {"impressions": 5}},
            "criterion",
            1,
            adgroup_id=9,
            platform=platform,
        )
        for platform in ("all", "some")
    ]
    api_records.append(
        make_api_record(
            {"metrics": {"impressions": 1}},
            "criterion",
            2,
            adgroup_id=9,
            platform="some",
        )
    )
    texts_df = targeting_texts(spark, sources(ad_api_records=api_records))
    assert values(texts_df, "platform", "group_text") == [
        ("all", "boots. Sports, Hiking"),
        ("some", "boots"),
    ]


def test_attribute_clicks_avoids_join_explosion_on_skewed_impression_id(spark):
    events_df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'VIEW', 'CLICK') AS event_type",
        "'hot' || (id div 1000000) AS impression_id",
        "timestamp'2025-01-01 12:00' AS event_time",
        *(f"1L AS {name}" for name in ("campaign_id", "ad_id", "country", "viewable")),
        "2000000000 AS media_cost",
    )
    assert values(attribute_clicks(events_df), "clicks", "viewable", "click_cost") == [
        (10**10, 10**10, 2 * 10**10)
    ]


def test_delivered_is_zero_when_bounces_exceed_sends(spark, sources):
    header = "JobID,SubscriberKey,EventDate,IsUnique"
    lines = [
        *make_feed_lines(
            "email_job",
            "job_1.csv",
            "2025-01-01",
            "JobID,EmailName,SchedTime",
            "1,News,2025-01-01 23:00:00",
        ),
        *make_feed_lines(
            "email", "sent_1.csv", "2025-01-01", header, "1,a,,", "1,a,,", "2,a,,"
        ),
        *make_feed_lines(
            "email", "bounce_1.csv", "2025-01-01", header, "1,a,,", "1,b,,"
        ),
    ]
    report_df = email_performance(spark, sources(feed_lines=lines))
    assert values(
        report_df, "sched_date", "sent", "delivered", "open_rate", "bounce_rate"
    ) == [
        ("2025-01-01", 1, 0, None, 200),
    ]


def test_counts_distinct_users_per_period(spark, sources):
    events = [
        {"user_pseudo_id": "u", "event_date": day}
        for day in ("20250131", "20250201", "20250202")
    ] + [{}]
    assert values(
        web_period_users(spark, sources(web_events=events)),
        "grain",
        "period_start",
        "viewers",
    ) == [
        ("month", "2025-01-01", 1),
        ("month", "2025-02-01", 1),
        ("week", "2025-01-12", 0),
        ("week", "2025-01-26", 1),
        ("week", "2025-02-02", 1),
    ]


def test_sessions_split_at_midnight_but_not_on_inactivity(spark, sources):
    event_times = [
        ("20250101", 0),
        ("20250101", 7_200_999_999),
        ("20250102", 7_300_000_000),
    ]
    events = [
        {"event_date": day, "event_timestamp": micros} for day, micros in event_times
    ]
    sessions_df = web_session_summary(spark, sources(web_events=events))
    assert values(sessions_df, "report_date", "sessions", "users", "total_seconds") == [
        ("2025-01-01", 1, 0, 7200),
        ("2025-01-02", 1, 0, 0),
    ]


def test_merged_sketches_estimate_distinct_users_across_days(spark):
    events_df = spark.range(120_000).select(
        F.lit(1).alias("property_id"),
        (20250106 + F.floor(F.col("id") / 40_000)).cast("string").alias("event_date"),
        (F.col("id") % 50_000).cast("string").alias("user_pseudo_id"),
        F.when(F.col("id") < 3, "purchase").otherwise("page_view").alias("event_name"),
    )
    sketches_df = daily_sketches(events_df)
    assert max(len(row.users) for row in sketches_df.collect()) < 17_000
    for row in estimate_users(sketches_df).collect():
        assert row.users_estimate == pytest.approx(
            40_000 if row.grain == "day" else 50_000, rel=0.05
        )
        assert row.buyers_estimate == (
            0 if row.grain == "day" and row.period_start.day > 6 else 3
        )


def test_user_estimates_are_independent_of_row_order_and_duplicates(spark):
    def get_estimates(ids_df):
        events_df = ids_df.selectExpr(
            "1 AS property_id",
            "'20250106' AS event_date",
            "'' AS event_name",
            "string(id) AS user_pseudo_id",
        )
        return values(estimate_users(daily_sketches(events_df)), "users_estimate")

    unique_ids_df = spark.range(30_000, numPartitions=1)
    assert (
        get_estimates(unique_ids_df)
        == get_estimates(spark.range(29_999, -1, -1, numPartitions=1))
        == get_estimates(unique_ids_df.union(unique_ids_df))
    )
