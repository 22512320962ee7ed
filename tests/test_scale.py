"""Tests that check Spark's executed plans for the optimizations needed on large and skewed data."""

import random
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.changes import get_latest_records
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.definitions import sql_definition
from tallyhouse.plans.finance.journal import accounting_documents
from tallyhouse.plans.finance.receivables import receivables_aging
from tallyhouse.plans.marketing.ad_records import latest_ads
from tallyhouse.plans.marketing.ad_server import AD_EVENTS
from tallyhouse.plans.sales.orders import sales_fulfillment
from tallyhouse.sinks.layout import ByHash, ByValue, Layout
from tallyhouse.sources.tables import read_table
from tests.builders import COMPANY_CONFIG
from tests.comparison import assert_matches_sql


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds, so kilobytes of data count as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


def make_skewed_df(spark) -> DataFrame:
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_applies_to_aggregated_lookup(strained):
    lookup_df = strained.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    assert "skew=true" in get_final_plan(
        join_lookup(make_skewed_df(strained), lookup_df, ["key"])
    )


def test_skewed_key_is_partially_deduplicated_before_shuffle(strained):
    plan = get_final_plan(
        get_latest_records(make_skewed_df(strained), ["key"], ["payload"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_partition_is_written_by_multiple_tasks(strained, tmp_path):
    df = make_skewed_df(strained).withColumn("key", F.least("key", F.lit(1)))
    Layout(ByValue("key")).write(df, str(tmp_path / "table"))
    assert len(list((tmp_path / "table" / "key=0").glob("*.parquet"))) > 1


def test_keyed_merge_is_written_with_single_shuffle(strained, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_final_plan(writer._df)),
    )
    Layout(ByHash(("key",), 4)).write(
        get_latest_records(make_skewed_df(strained), ["key"], ["payload"]), "unused"
    )
    assert plans[0].count("Exchange") == 1


def test_lookups_are_broadcast_only_within_size_limit(
    strained, small_data, monkeypatch
):
    def shuffles_journal(df: DataFrame) -> bool:
        return bool(re.search(r"hashpartitioning\((hwaer|bukrs)", get_final_plan(df)))

    assert not shuffles_journal(accounting_documents(strained, small_data))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", joins.ROW_BYTES)
    documents = accounting_documents(strained, small_data)
    assert shuffles_journal(documents) and "Broadcast" not in get_final_plan(documents)
    assert_matches_sql(documents, sql_definition("accounting_documents"), small_data)


def test_scan_uses_predicate_pushdown_and_column_pruning(strained, small_data):
    strained.conf.set("spark.sql.maxMetadataStringLength", "2000")
    (scan,) = (
        line
        for line in get_final_plan(receivables_aging(strained, small_data)).splitlines()
        if "journal_lines" in line
    )
    assert (
        "EqualTo(koart,D)" in scan
        and "EqualTo(rldnr,0L)" in scan
        and "LessThan(budat,2025-07-01)" in scan
    )
    assert "sgtxt" not in scan and "racct" not in scan


def test_sales_fulfillment_uses_single_scan_without_joins(spark, small_data):
    plan = get_final_plan(sales_fulfillment(spark, small_data))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "arktx" not in plan


def test_csv_line_is_parsed_once(spark, small_data):
    assert (
        get_final_plan(
            AD_EVENTS.events(read_table(spark, small_data, "feed_lines"))
        ).count("regexp_extract_all")
        == 1
    )


def test_large_config_table_does_not_cause_journal_shuffle(strained, sources):
    rng = random.Random(1)
    holidays = [
        {"tabname": "holiday", "ltext": rng.randbytes(500).hex()} for _ in range(5000)
    ]
    documents = accounting_documents(
        strained, sources(config_entries=COMPANY_CONFIG + holidays, journal_lines=[{}])
    )
    assert (
        "hashpartitioning" not in get_final_plan(documents)
        and documents.first().fiscal_period == 1
    )


def test_ad_payload_is_parsed_once(spark, small_data):
    ads = latest_ads(read_table(spark, small_data, "ad_api_records"))
    assert (
        len(re.findall(r"from_json\(|JsonToStructsEvaluator\(", get_final_plan(ads)))
        == 1
    )
