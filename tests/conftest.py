"""Shared fixtures for the Spark session and the tests' input and output directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import Settings, build_session
from tallyhouse.sinks.dataset import Dataset
from tallyhouse.sinks.layout import Layout
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
    }
    return build_session(local_cores=8, options=options)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Return settings with a per-test output directory, so a second job run resumes from the first."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def stored(spark: SparkSession, settings: Settings) -> Callable[[str], Dataset]:
    """Return a function that reopens a dataset in the test's output directory, as an independent reader would."""
    return lambda name: Dataset(spark, f"{settings.output_dir}/{name}")


@pytest.fixture
def sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes rows as source tables to a new directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture
def failing_write(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that simulates a killed job by raising after a table's n-th write completes."""

    @contextmanager
    def inject_write_failure(table: str, nth: int = 1) -> Iterator[None]:
        original_write, written_paths = Layout.write, []

        def write_and_fail(layout: Layout, df: DataFrame, path: str) -> None:
            original_write(layout, df, path)
            if Path(path).parent.name == table:
                written_paths.append(path)
                if len(written_paths) == nth:
                    raise InterruptedError(f"stopped while writing {table}")

        with monkeypatch.context() as patch:
            patch.setattr(Layout, "write", write_and_fail)
            yield

    return inject_write_failure
