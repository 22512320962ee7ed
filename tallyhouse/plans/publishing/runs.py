"""Shared orchestration for scheduled runs: loading inputs, publishing tables and resuming after an interruption.

Each table is published to its own dataset, along with the run name and the versions of its upstream datasets.
A restarted run uses this metadata to skip tables that are already up to date.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.plans.context import Context
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.dataset import Dataset, Update


@dataclass(frozen=True)
class Load:
    """An incremental load into a dataset. The dataset tracks its own progress, so the load is idempotent."""

    name: str
    load: Callable[[Context, Dataset], object]
    needs: tuple[str, ...] = ()

    def publish(self, context: Context, run_name: str) -> None:
        """Load any new input, regardless of ``run_name``."""
        self.load(context, context.dataset(self.name))


@dataclass(frozen=True)
class Model:
    """An output table, defined by its write function, reconciliation control totals and upstream datasets."""

    name: str
    write: Callable[[Context, Update], object]
    control_totals: tuple[str, ...]
    needs: tuple[str, ...] = ()

    def publish(self, context: Context, run_name: str) -> None:
        """Write the table in a single commit, unless this run already built it from the same input versions."""
        dataset = context.dataset(self.name)
        lineage = [
            run_name,
            *(context.dataset(dependency).version for dependency in self.needs),
        ]
        if dataset.progress("run") != lineage:
            with dataset.update() as update:
                self.write(context, update)
                update.note_progress("run", lineage)

    def stored(self, context: Context) -> DataFrame:
        """Read the latest published version of the table."""
        return context.dataset(self.name).read(self.name)


def publish_stages(
    context: Context, stages: Sequence[Sequence[Load | Model]], run_name: str | None
) -> None:
    """Publish the stages in order, running the steps within each stage concurrently.

    Unnamed runs with identical settings count as the same run. When a step fails, only its downstream steps are
    skipped. All failures are raised together at the end.
    """
    # Resolve the output directory here so that a trial run's new directory is set before worker threads access it.
    settings = replace(context.settings, output_dir=context.output_dir)
    run_name = run_name or repr(settings)
    published: set[str] = set()
    failures: list[Exception] = []

    def publish_step(step: Load | Model) -> None:
        try:
            step.publish(context, run_name)
            published.add(step.name)
        except Exception as exc:
            exc.add_note(f"while publishing {step.name}")
            failures.append(exc)

    for stage in stages:
        run_concurrently(
            context.spark,
            [
                partial(publish_step, step)
                for step in stage
                if published.issuperset(step.needs)
            ],
        )
    if failures:
        unpublished = [
            step.name
            for stage in stages
            for step in stage
            if step.name not in published
        ]
        raise ExceptionGroup(f"Not published: {', '.join(unpublished)}", failures)


def publish_enabled_sources(
    context: Context,
    loads: Mapping[str, Sequence[Load]],
    reports: Sequence[Model],
    run_name: str | None,
) -> list[Model]:
    """Run the ``loads`` of the enabled source systems, then publish and return the reports that depend only on them."""
    enabled_loads = [
        load for source in context.settings.sources for load in loads.get(source, ())
    ]
    if not enabled_loads:
        raise ValueError(f"None of the sources {list(loads)} is enabled")
    runnable_reports = [
        report
        for report in reports
        if {load.name for load in enabled_loads}.issuperset(report.needs)
    ]
    publish_stages(context, [enabled_loads, runnable_reports], run_name)
    return runnable_reports
