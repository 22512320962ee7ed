"""Compare job output with reference SQL definitions and check query plans for unscalable patterns."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.catalog import discover_jobs
from tallyhouse.plans.definitions import has_definition, sql_definition
from tests.comparison import assert_matches_sql
from tests.roughening import write_corrupted_copy

JOBS = {name: job for name, job in discover_jobs().items() if has_definition(name)}

# Matches joins without an equi-join key, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\((\S+ [AD]|spec)"
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan


def check(name: str, session: SparkSession, data_dir: str) -> None:
    result_df = JOBS[name](session, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, sql_definition(name), data_dir)


@pytest.fixture(scope="module")
def outcomes(
    spark, small_data, tmp_path_factory, request
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates runtime on small inputs."""
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    non_utc_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    non_utc_session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    corrupted_data_dir = write_corrupted_copy(
        small_data, tmp_path_factory.mktemp("rough")
    )
    setups = {
        "sample": (spark, small_data),
        "roughened": (non_utc_session, corrupted_data_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_definition
    ]
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, folder: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, folder)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (case["name"], case["data"]): pool.submit(
                check, case["name"], *setups[case["data"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "roughened"])
def test_job_matches_definition(outcomes, name, data):
    """The corrupted tables are read in a non-UTC session with automatic broadcast joins disabled."""
    outcomes[name, data].result()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3) a JOIN range(3) b ON a.id < b.id",
        "SELECT row_number() OVER (ORDER BY id) FROM range(3)",
        "SELECT sum(id) OVER () FROM range(3)",
    ],
)
def test_detects_unscalable_plans(spark, statement):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(statement))
