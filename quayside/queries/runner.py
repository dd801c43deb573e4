"""Command-line runner for the built-in jobs: `python -m quayside.queries JOB DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    buckets,
    catalogs,
    comparisons,
    loads,
    source_setup,
    tasks,
    warehouse,
)
from quayside.session import build_session, log_to_console
from quayside.storage.scratch import release_scratch

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> list[Job]:
    """Return the public functions defined in the job modules."""
    return [
        function
        for module in (
            loads,
            source_setup,
            warehouse,
            comparisons,
            catalogs,
            tasks,
            buckets,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _build_parser(program: str, jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    run_named_job("quayside.queries", all_jobs(), argv, spark)


def run_named_job(
    program: str,
    jobs: Sequence[Job],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run the job named on the command line, then show its result or write it to Parquet."""
    args = _build_parser(program, jobs).parse_args(argv)
    log_to_console()
    try:
        result_df = args.job(spark or build_session(), args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
    finally:
        release_scratch()
