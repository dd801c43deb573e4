"""Command-line entry point for corpus jobs: `python -m quayside.llm JOB DATA_DIR`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.queries.runner import run_named_job

JOBS = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.page_main_text,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.license_labels,
    queries.curriculum_mix,
    queries.token_stream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    run_named_job("quayside.llm", JOBS, argv, spark)


if __name__ == "__main__":
    main()
