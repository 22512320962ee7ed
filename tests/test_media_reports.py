"""Tests for web and advertising reports against hand-calculated results. Payloads and files are synthetic."""

import json

import pytest

from tallyhouse.plans.marketing.ad_insights import (
    campaign_conversions,
    keyword_daily,
    placement_performance,
)
from tallyhouse.plans.marketing.ad_records import (
    ad_insights_load,
    criterion_stats_nested,
)
from tallyhouse.plans.marketing.ad_server import AD_LOG_FIELDS, ad_log_daily
from tallyhouse.plans.marketing.web import web_daily
from tallyhouse.plans.matching.review import ads_vs_sales_weekly
from tests.builders import factor, make_feed_lines, make_exchange_rate, values

USD_RATE_CONFIG = [
    make_exchange_rate("EUR", "USD", "2025-01-01", 1.5),
    factor("EUR", "USD", "2020-01-01"),
]


def make_api_record(payload, **fields):
    default_ids = {"object_id": 1, "campaign_id": 2, "adgroup_id": 3}
    return (
        default_ids
        | {"report_date": "2025-06-04", "payload": json.dumps(payload)}
        | fields
    )


def test_loads_late_arriving_api_records(spark, sources, settings, stored):
    api_records = [
        make_api_record({}, recordstamp="2025-06-05 06:00"),
        make_api_record({}, platform="social", recordstamp="2025-06-05 05:00"),
    ]
    for available_records in (api_records[:1], api_records, api_records):
        loaded_df = ad_insights_load(
            spark, sources(ad_api_records=available_records), settings
        )
    assert (
        values(loaded_df, "platform") == ["search", "social"]
        and stored("ad_insights").version == 2
    )


def test_non_string_json_ratings_are_null(spark, sources):
    api_records = [
        make_api_record({"quality": {"page": {"rating": rating}}}, report="criterion")
        for rating in ("7", 7, {"a": 1}, True)
    ]
    nested_df = criterion_stats_nested(spark, sources(ad_api_records=api_records))
    assert values(nested_df, "record_id", "quality.page.rating") == [
        (1, "7"),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_placement_performance_uses_latest_outcome(spark, sources):
    ad_payload = {
        "metrics": {"impressions": 500, "spend": 6},
        "actions": [{"action_type": "post_engagement", "value": 15}],
    }
    adgroup_payload = {
        "targeting": {
            "custom_audiences": [{"name": name} for name in ("b", "a", "b", None)]
        }
    }
    api_records = [
        make_api_record(ad_payload, country="DE"),
        make_api_record(ad_payload, country="FR"),
        make_api_record(adgroup_payload, report="adgroup", object_id=3),
    ]
    video_views = [
        {"progress": progress, "views": views}
        for progress, views in ((95, 30), (50, 99), (95, 10))
    ]
    outcome_key = {"adgroup_id": 3, "report_date": "2025-06-04"}
    outcomes = [
        outcome_key | {"reach": 1},
        outcome_key | {"reach": 400, "watched": video_views},
    ]
    report_df = placement_performance(
        spark,
        sources(
            ad_api_records=[*api_records, make_api_record({}, platform="video")],
            ad_outcomes=outcomes,
        ),
    )
    assert values(report_df.drop("adgroup_id", "placement", "report_date")) == [
        ("search", "a | b", 1000, 12, 30, 0, 400, 40, 2.5, 4, 0, 7.5, 0.3, 0.4, 12, 30),
        ("video", "", *[0] * 14),
    ]


def test_cost_per_conversion_is_weighted_by_quantity(spark, sources):
    conversions = [{"quantity": 3, "unit_cost": 2}, {"quantity": 1, "unit_cost": 6}]
    outcome = {
        "grain": "campaign",
        "campaign_id": 2,
        "report_date": "2025-06-04",
        "conversions": conversions,
    }
    api_records = [
        make_api_record({"metrics": {"clicks": 8}}, country=country)
        for country in ("DE", "FR")
    ]
    report_df = campaign_conversions(
        spark, sources(ad_api_records=api_records, ad_outcomes=[outcome] * 2)
    )
    assert values(
        report_df, "conversions", "conversion_rate", "cost_per_conversion", "frequency"
    ) == [(4, 25, 3, None)]


def test_keyword_daily_excludes_non_keyword_criteria(spark, sources):
    adgroup_payload = {
        "criteria": [
            {"id": 1, "type": "KEYWORD", "text": "tent"},
            {"id": 9, "type": "AUDIENCE"},
        ]
    }
    metrics_payload = {"metrics": {"clicks": "2", "cost_micros": 1_500_000}}
    api_records = [
        make_api_record(metrics_payload, report="criterion", **fields)
        for fields in ({}, {}, {"country": "DE"}, {"object_id": 9})
    ]
    report_df = keyword_daily(
        spark,
        sources(
            ad_api_records=[
                *api_records,
                make_api_record(adgroup_payload, report="adgroup", object_id=3),
            ]
        ),
    )
    assert values(report_df, "keyword", "clicks", "cost") == [("tent", 4, 3)]


def test_ad_log_daily_deduplicates_events_and_drops_unknown_campaigns(spark, sources):
    events = ["VIEW,,i,1,2,DE,,,1,1,500000000"] * 2 + [
        "CLICK,,i,1,2,DE,,,1,1,250000000",
        "CONVERSION,POSTVIEW,i,1,2,DE",
    ]
    header = ",".join(field.source for field in AD_LOG_FIELDS)
    lines = make_feed_lines(
        "ad_log",
        "account1",
        "2025-01-01",
        header,
        *(f"5,{event}" for event in [*events, "VIEW,,i,9,2"]),
    )
    lines += make_feed_lines(
        "ad_campaign", "c", "2025-01-01", "Campaign ID,Campaign", "1,Old", "1,Spring"
    )
    columns = (
        "campaign_name",
        "viewable",
        "billable",
        "clicks",
        "post_click",
        "post_view",
        "media_cost",
    )
    assert values(ad_log_daily(spark, sources(feed_lines=lines)), *columns) == [
        ("Spring", 1, 1, 1, 0, 1, 0.75)
    ]


def test_web_daily_counts_events_and_distinct_users_separately(spark, sources):
    purchase = {
        "event_name": "purchase",
        "user_pseudo_id": "a",
        "ecommerce": {"total_item_quantity": 3, "purchase_revenue": 10},
    }
    events = [
        *({"user_pseudo_id": user} for user in ("a", "a", "b", None)),
        purchase,
        purchase,
    ]
    columns = (
        "page_views",
        "viewers",
        "buyers",
        "order_value",
        "item_price",
        "purchases_per_buyer",
        "seconds_on_page",
    )
    assert values(web_daily(spark, sources(web_events=events)), *columns) == [
        (4, 2, 1, 10, pytest.approx(10 / 3), 2, None)
    ]
