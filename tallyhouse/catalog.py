"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take ``(spark, folder, settings)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if (
                    not name.startswith("_")
                    and parameters[:1] == ["spark"]
                    and parameters[2:3] == ["settings"]
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
