"""Tests for CRM reports, restricted exports and identity resolution. All personal data is synthetic."""

import hashlib

import pytest

from tallyhouse.functions import masking
from tallyhouse.operators.access import ColumnPolicy, RowPolicy
from tallyhouse.plans.crm.activities import activity_effectiveness, sales_activities
from tallyhouse.plans.crm.identity import (
    audience_identities,
    derive_match_keys,
    enqueue_inputs,
    resolve_segments,
    segment_report,
)
from tallyhouse.plans.crm.leads import lead_funnel, masked_lead_export
from tallyhouse.plans.crm.opportunities import opportunity_overview
from tests.builders import factor, make_df, make_exchange_rate, values


def test_activity_before_lead_creation_gives_negative_response_time(spark, sources):
    tasks = [
        {"object_name": "Task", "who_id": "lead", "created_at": ts}
        for ts in ("2025-01-15 09:01", "2025-01-20")
    ]
    deleted_event = {
        "object_name": "Event",
        "who_id": "lead",
        "created_at": "2024-01-01",
        "is_deleted": True,
    }
    funnel_df = lead_funnel(
        spark,
        sources(crm_records=[{"id": "lead"}, {"id": "ignored"}, *tasks, deleted_event]),
    )
    assert values(funnel_df, "leads", "answered", "response_hours") == [(2, 1, -2)]


def test_future_opportunities_use_latest_exchange_rate(
    spark, sources, settings, stored
):
    deal = {
        "object_name": "Opportunity",
        "amount": 10.0,
        "probability": 50.0,
        "close_date": "2031-01-01",
    }
    deals = [
        deal | {"is_closed": False},
        deal | {"is_closed": True, "is_won": True},
        deal | {"is_closed": True},
    ]
    rates = [
        make_exchange_rate("USD", "EUR", "2025-01-01", 2),
        factor("USD", "EUR", "2025-01-01"),
    ]
    overview_df = opportunity_overview(
        spark, sources(crm_records=deals, config_entries=rates), settings
    )
    assert values(
        overview_df,
        "total_count",
        "open_value",
        "won_value",
        "lost_count",
        "expected_value",
    ) == [(3, 20, 20, 0, 30)]
    assert (
        values(
            stored("corporate_exchange_rates").read("corporate_exchange_rates"),
            "rate_date",
        )[-1]
        == "2045-07-31"
    )


def test_event_status_is_derived_from_dates(spark, sources):
    date_ranges = [
        ("2025-06-01", "2025-06-30"),
        ("2025-07-01", "2025-07-01"),
        ("2025-07-02", None),
        (None, None),
    ]
    events = [
        {"object_name": "Event", "activity_date": start, "end_date": end}
        for start, end in date_ranges
    ]
    statuses = [
        status
        for _, status in values(
            sales_activities(spark, sources(crm_records=events)),
            "activity_id",
            "status",
        )
    ]
    assert statuses == ["Completed", "In Progress", "Not Started", "In Progress"]


def test_activity_is_attributed_to_lead_only_without_opportunity(spark, sources):
    completed_task = {"object_name": "Task", "status": "Completed", "who_id": "lead"}
    records = [
        {"id": "lead"},
        {"id": "deal", "object_name": "Opportunity"},
        {"id": "firm", "object_name": "Account"},
    ]
    records += [
        completed_task | {"what_id": "deal"},
        completed_task | {"what_id": "firm"},
        completed_task,
    ]
    result_df = activity_effectiveness(spark, sources(crm_records=records))
    assert values(result_df, "object_name", "touched_count", "activity_count") == [
        ("Lead", 1, 2),
        ("Opportunity", 1, 1),
    ]


def test_export_applies_row_and_column_policies_per_reader(spark, sources, settings):
    data_dir = sources(
        crm_records=[
            {"country": "DE", "email": "kim@firm.example"},
            {"country": "US"},
            {},
        ]
    )
    policies = {
        "row_policies": [RowPolicy(["sales", "audit"], "country = 'DE'")],
        "column_policies": [
            ColumnPolicy("email", masking.email_domain, unmasked_readers=["audit"])
        ],
    }
    exports = {
        reader: masked_lead_export(spark, data_dir, settings, reader, **policies)
        for reader in ("sales", "audit", "guest")
    }
    assert [values(export_df, "email") for export_df in exports.values()] == [
        ["XXXXX@firm.example"],
        ["kim@firm.example"],
        [],
    ]
    assert "kim" not in str(
        spark.read.parquet(*exports["sales"].inputFiles()).collect()
    )


def test_match_key_uses_first_rule_with_all_fields_present(spark):
    leads_df = make_df(
        "lead_id string, segment_name string, name string, email string, phone string, postal_code string",
        ("1", "s", " Dr. Ö\u00a0", " A@B.example", None, None),
        ("2", "s", " Dr. Ö\u00a0", " A@B.example", None, None),
        ("3", "s", "Kim", None, "n/a", "123"),
        ("4", "s", None, None, "+1 (555) 01", None),
        ("5", "s", None, None, None, "123"),
    )
    hash_inputs = [("2", 1, "dr ö a@b.example"), ("3", 2, "kim "), ("4", 5, "155501")]
    expected = [
        (lead_id, rule_no, hashlib.sha1(text.encode()).hexdigest())
        for lead_id, rule_no, text in hash_inputs
    ]
    assert values(derive_match_keys(leads_df), "lead_id", "rule_no", "match_key") == [
        *expected,
        ("5", None, None),
    ]


def test_segment_resolution_commits_results_and_input_status_atomically(
    spark, stored, failing_write
):
    def make_inputs(segment, count):
        return make_df(
            "lead_id string, segment_name string, match_key string",
            *((str(n), segment, str(n % 4)) for n in range(count)),
        )

    dataset = stored("identity")
    directory_df = make_df(
        "match_key string, identity string", ("0", "x"), ("1", "x"), ("2", "y")
    )
    enqueue_inputs(
        dataset, make_inputs("large", 100).unionByName(make_inputs("small", 99))
    )
    with failing_write("inputs"), pytest.raises(InterruptedError):
        resolve_segments(dataset, directory_df)
    assert values(segment_report(stored("identity"))) == [
        ("large", 100, 0, 0),
        ("small", 99, 0, 0),
    ]

    resolve_segments(dataset, directory_df)
    assert values(segment_report(dataset)) == [
        ("large", 100, 100, 2),
        ("small", 99, 0, 0),
    ]

    enqueue_inputs(
        dataset, make_inputs("large", 100).unionByName(make_inputs("small", 100))
    )
    resolve_segments(dataset, make_df("match_key string, identity string", ("3", "z")))
    assert values(segment_report(dataset)) == [
        ("large", 100, 100, 2),
        ("small", 100, 100, 1),
    ]


def test_leads_are_resolved_against_identity_directory(spark, sources, settings):
    data_dir = sources(
        crm_records=[
            {"industry": "Media", "phone": str(number)} for number in range(100)
        ]
    )
    known_identity = (hashlib.sha1(b"7").hexdigest(), "someone")
    make_df("match_key string, identity string", known_identity).write.parquet(
        f"{data_dir}/identity_directory.parquet"
    )
    for _ in range(2):
        assert values(audience_identities(spark, data_dir, settings)) == [
            ("Media", 100, 100, 1)
        ]
