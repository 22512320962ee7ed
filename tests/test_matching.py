"""Tests for matching ads to products. Campaign names and matcher responses are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.operators.numbering import with_batch, with_compact_id
from tallyhouse.plans.definitions import sql_definition
from tallyhouse.plans.marketing.targeting import targeting_texts
from tallyhouse.plans.matching.adgroups import adgroup_category_matching
from tallyhouse.plans.matching.mapping_run import campaign_mapping_run
from tallyhouse.plans.matching.review import mapping_review
from tests.builders import make_feed_lines, make_product_node, values

PRODUCTS = [
    make_product_node("1", 1, "Camping"),
    make_product_node("11", 2, "Dome tents"),
    make_product_node("2", 1, "Garden hoses"),
]


def ad(campaign, name="", **fields):
    payload = json.dumps(
        {"campaign": {"name": name}, "metrics": {"clicks": fields.pop("clicks", 0)}}
    )
    return {
        "object_id": campaign,
        "campaign_id": campaign,
        "report_date": "2025-06-01",
        "payload": payload,
    } | fields


def reply(*matches):
    return {
        "matches": [
            {
                "campaign_id": campaign_id,
                "category_id": category_id,
                "reason": "too vague",
            }
            for campaign_id, category_id in matches
        ]
    }


def test_numbering_is_compact_and_independent_of_partitioning(spark):
    batched_rows = values(
        with_batch(spark.range(3000, numPartitions=7), ["id"], 50, per_bucket=500)
    )
    assert batched_rows == values(
        with_batch(spark.range(3000, numPartitions=2), ["id"], 50, per_bucket=500)
    )
    batch_sizes = Counter(batch for _, batch, _ in batched_rows)
    assert (
        all(batch_sizes[batch] == size <= 50 for _, batch, size in batched_rows)
        and len(batch_sizes) <= 3000 / 50 + 6
    )
    compact_ids = values(
        with_compact_id(spark.range(3000), ["id"], "number", per_bucket=500), "number"
    )
    assert len(set(compact_ids)) == 3000 and max(compact_ids) < 3600


def test_mapping_review_compares_versions_before_resolving_conflicts(spark, sources):
    header = "AdGroupID,Sign,Category"
    tents_mapping = "Positive,Camping/Dome tents"
    lines = make_feed_lines(
        "review", "oldest.csv", "2025-01-01", header, f"2,{tents_mapping}"
    )
    lines += make_feed_lines(
        "review",
        "old.csv",
        "2025-02-01",
        header,
        "1,Negative,Camping",
        f"1,{tents_mapping}",
        f"3,{tents_mapping}",
    )
    lines += make_feed_lines(
        "review",
        "new1.csv",
        "2025-03-01 08:00",
        header,
        f"1,{tents_mapping}",
        f"2,{tents_mapping}",
        "2,Positive,Typo",
    )
    lines += make_feed_lines(
        "review",
        "new2.csv",
        "2025-03-01 09:00",
        header,
        f"1,{tents_mapping}",
        "1,Negative,Camping",
    )
    review_df = mapping_review(
        spark, sources(feed_lines=lines, hierarchy_nodes=PRODUCTS)
    )
    assert values(review_df) == [(1, ["11"], [], 1, False), (2, ["11"], [], 0, True)]
