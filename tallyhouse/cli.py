"""Command-line interface: ``python -m tallyhouse list`` and ``python -m tallyhouse run JOB ...``."""

import argparse
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from tallyhouse.catalog import discover_jobs, get_job_summary
from tallyhouse.session import build_session
from tallyhouse.settings import Settings
from tallyhouse.sinks.dataset import Dataset


def load_settings(path: Path | None, **overrides: object) -> Settings:
    """Load :class:`Settings` from a TOML file keyed by field name. Non-None ``overrides`` take precedence."""
    config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    config |= {name: value for name, value in overrides.items() if value is not None}
    if "key_date" not in config:
        raise ValueError("a key date is required")
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run the selected jobs sequentially."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build reporting tables with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run jobs and store their results")
    run_parser.add_argument("jobs", nargs="+", metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="the folder of source tables, or a loader's drop folder",
    )
    run_parser.add_argument("--output", help="the folder for stored tables")
    run_parser.add_argument(
        "--key-date",
        type=date.fromisoformat,
        help="the day to report on, as yyyy-mm-dd",
    )
    run_parser.add_argument(
        "--settings", type=Path, help="a TOML file with further settings"
    )
    run_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of under spark-submit",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        metavar="ROWS",
        help="print the first rows instead of storing the result",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(f"{name:30} {get_job_summary(job)}" for name, job in jobs.items())
        )
        return
    if unknown_jobs := [name for name in args.jobs if name not in jobs]:
        parser.error(f"no such job: {', '.join(unknown_jobs)} (see the command list)")
    try:
        settings = load_settings(
            args.settings, output_dir=args.output, key_date=args.key_date
        )
    except (OSError, TypeError, ValueError) as exc:
        parser.error(f"invalid settings: {exc}")
    if not settings.output_dir and not args.show:
        parser.error("give --output to store results, or --show to print them")

    spark = build_session(args.local_cores)
    for name in args.jobs:
        result_df = jobs[name](spark, args.input, settings)
        if args.show:
            result_df.show(args.show)
        else:
            dataset = Dataset(spark, f"{settings.output_dir}/results/{name}")
            print(
                f"{name}: {dataset.publish(name, result_df).count()} rows in {dataset.path}"
            )
