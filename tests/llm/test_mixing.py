"""Tests for source mixing: hand-computed source targets and systematic sampling guarantees."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tallyhouse.llm.queries import source_mix
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def make_sized_docs(*rows):
    return make_df(
        SCHEMA,
        *((doc_id, source, "w " * size) for doc_id, (source, size) in enumerate(rows)),
    )


def make_weights_df(**weight_by_source):
    return make_df("source string, weight double", *weight_by_source.items())


def test_weights_cycle_through_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "s10", "s2", "￿", "😀", None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weight_by_source = dict(
            values(
                assign_cyclic_weights(
                    make_sized_docs(*((source, 1) for source in sources * 2)), (1, 2, 3)
                )
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [weight_by_source[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_docs(("a", 500), ("b", 100), ("c", 10), ("d", 390))
    plan = plan_mix(docs, make_weights_df(a=1, b=2, c=3, d=1))
    assert values(plan, "source", "source_size", "target") == [
        ("a", 500, 335),
        ("b", 100, 300),
        ("c", 10, 30),
        ("d", 390, 335),
    ]
    assert values(plan.filter("source IN ('b', 'c')"), "copies") == [3, 3]


def test_copy_counts_track_cumulative_expectation_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = make_sized_docs(
        *((rng.choice("aaabc"), int(rng.paretovariate(1.2))) for _ in range(3000))
    )
    columns = ("source", "size", "doc_id", "copies", "source_size", "target")
    plan, repartitioned_plan = (
        values(plan_mix(docs.repartition(n), make_weights_df(a=1, b=2, c=3)), *columns)
        for n in (1, 7)
    )
    assert (
        plan
        == repartitioned_plan
        != values(plan_mix(docs, make_weights_df(a=1, b=2, c=3), seed=1), *columns)
    )
    for source in "abc":
        _, sizes, _, copies, (total, *_), (target, *_) = zip(
            *(row for row in plan if row[0] == source), strict=True
        )
        assert set(copies) == {math.floor(target / total), math.ceil(target / total)}
        cumulative_error_by_size = dict(
            zip(
                sizes,
                accumulate(count - target / total for count in copies),
                strict=True,
            )
        )
        assert max(map(abs, cumulative_error_by_size.values())) < 1
        assert abs(
            sum(size * count for size, count in zip(sizes, copies, strict=True))
            - target
        ) < max(sizes)


def test_mix_replicates_rows_unchanged_according_to_plan(spark):
    docs = with_conflicting_columns(
        make_sized_docs(*[("a", 5)] * 30, *[("b", 5)] * 10)
    ).withColumn("copies", F.lit("own"))
    mixed_df = mix_sources(docs, make_weights_df(a=1, b=1))
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    assert Counter(values(mixed_df, "source")) == {"a": 20, "b": 20}
    assert Counter(values(mixed_df, "doc_id")) == +Counter(
        dict(values(plan_mix(docs, make_weights_df(a=1, b=1)), "doc_id", "copies"))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, None),
        (2, "empty", ""),
        (3, "unweighted", "w " * 200_000),
    ]
    weights_df = make_df(
        "source string, weight double",
        (None, 1.0),
        ("empty", 5.0),
        ("unweighted", None),
    )
    plan = plan_mix(with_conflicting_columns(make_df(SCHEMA, *rows)), weights_df)
    assert values(plan, "doc_id", "size", "target", "copies") == [
        *[(None, 0, 12, 3), (1, 2, 12, 3), (1, 2, 12, 3)],
        *[(2, 0, 0, 0), (3, 200_000, 0, 0)],
    ]
    assert_conflicting_columns_preserved(plan)
    assert (
        mix_sources(
            make_sized_docs(), assign_cyclic_weights(make_sized_docs(), (1, 2))
        ).collect()
        == []
    )


def test_report_allocates_all_words_without_python_udfs(spark, medium_data):
    report_df = source_mix(spark, medium_data)
    source_stats = (
        report_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.sum("size"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    assert all(
        size == total and abs(sampled_size - target) < max_size
        for total, target, sampled_size, size, max_size in source_stats
    )
    assert not any(
        node in report_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Arrow", "RDD")
    )
