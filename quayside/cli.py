"""Command-line interface: `python -m quayside COMMAND SETTINGS`. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from quayside.operators.listings import compute_folder_totals
from quayside.plans.clearing import (
    DELETE_LIST,
    clear_target,
    write_delete_list_for_folders,
    write_stale_file_delete_list,
)
from quayside.plans.ingestion import FAILURE, SUCCESS, Ingestion
from quayside.plans.verification import repair_copies, verify_copies
from quayside.redaction import describe_error
from quayside.session import build_session, log_to_console
from quayside.settings import Settings
from quayside.sources.catalog import CatalogDatabase
from quayside.storage.folders import Folder
from quayside.storage.objects import list_files
from quayside.storage.scratch import release_scratch
from quayside.vocabulary import START_TYPES

log = logging.getLogger(__name__)


def ingest(ingestion: Ingestion, arguments: argparse.Namespace) -> int:
    """Set up the source and run a full load of the selected tables. SIGTERM stops the run in a resumable state."""
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        exit_code = ingestion.run(
            arguments.start_type,
            None,
            lambda _: stop_event.is_set(),
            arguments.take_over,
        )
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    status(ingestion, arguments)
    return exit_code


def increment(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Incrementally load the rows that are newer than each table's bookmark."""
    ingestion.declare_source()
    runs = ingestion.load_new_rows()
    for name, run in runs.items():
        _print_json({"table": str(name), **asdict(run)})
    return SUCCESS if all(run.succeeded for run in runs.values()) else FAILURE


def status(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Show the last run and its table statistics. Fails unless that run loaded every table."""
    run = ingestion.target.journal.last_run()
    if run is None:
        _print_json({"task_status": "ready"})
        return FAILURE
    run_info = {
        name: getattr(run, name)
        for name in ("run_no", "start_type", "task_status", "stop_reason", "is_alive")
    }
    errors = {
        str(name): run.tables[name].error_text for name in run.in_state("errored")
    }
    _print_json({**run_info, **run.statistics, "errors": errors})
    return SUCCESS if run.succeeded else FAILURE


def verify(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Compare every copy with its source table by row count and checksum. Fails on any mismatch."""
    ingestion.declare_source()
    report = verify_copies(ingestion.task())
    _print_rows(report)
    return SUCCESS if report.filter("verdict != 'matches'").isEmpty() else FAILURE


def repair(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Compare every copy with its source table and reload the tables that differ."""
    ingestion.declare_source()
    _print_rows(repair_copies(ingestion.task()))
    return SUCCESS


def files(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Show the file count and total bytes for each folder in the target."""
    base = ingestion.target.folder
    keys = {
        "bucket_name": lit(""),
        "object_key": concat(lit(f"{base.name}/"), "object_key"),
    }
    _print_rows(
        compute_folder_totals(list_files(base).withColumns(keys), base.name)
        .drop("bucket_name")
        .orderBy("folder")
    )
    return SUCCESS


def crawl(ingestion: Ingestion, arguments: argparse.Namespace) -> int:
    """Publish the source tables to a catalog database."""
    ingestion.declare_source()
    _print_json(ingestion.crawl(arguments.refresh))
    return SUCCESS


def publish(ingestion: Ingestion, arguments: argparse.Namespace) -> int:
    """Publish pending loads to a SQL warehouse to sync its tables with the copies."""
    for name, row_count in ingestion.publish(arguments.append).items():
        _print_json({"table": str(name), "rows_inserted": row_count})
    return SUCCESS


def clear(ingestion: Ingestion, arguments: argparse.Namespace) -> int:
    """Reset the task state and drop all copies, so that the next run starts from scratch."""
    if arguments.source:
        ingestion.clear_source()
        if isinstance(source := ingestion.source, CatalogDatabase):
            stale_folders = source.leftovers(ingestion.settings.seed.name)
            _print_delete_list_summary(
                source.location,
                write_delete_list_for_folders(source.location, stale_folders),
            )
    _print_delete_list_summary(ingestion.target.folder, clear_target(ingestion.target))
    return SUCCESS


def leftovers(ingestion: Ingestion, _: argparse.Namespace) -> int:
    """Write a delete list of stale files from superseded, failed or cleared loads."""
    _print_delete_list_summary(
        ingestion.target.folder, write_stale_file_delete_list(ingestion.target)
    )
    return SUCCESS


def _print_json(record: dict[str, Any]) -> None:
    print(json.dumps(record, default=str))


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict())


def _print_delete_list_summary(base: Folder, requests_df: DataFrame | None) -> None:
    if requests_df is None:
        _print_json({"files_to_delete": 0})
        return
    totals = requests_df.selectExpr(
        "sum(object_count) AS files_to_delete", "sum(total_bytes) AS bytes_to_delete"
    )
    _print_json(
        {**totals.fillna(0).first().asDict(), "delete_list": (base / DELETE_LIST).path}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Copy database tables to files with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for command in (
        ingest,
        increment,
        status,
        verify,
        repair,
        files,
        crawl,
        publish,
        clear,
        leftovers,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].add_argument(
            "settings", help="the path of the deployment's JSON settings"
        )
        commands[command].set_defaults(command=command)
    commands[ingest].add_argument(
        "--start-type",
        choices=START_TYPES,
        help="by default it follows from the last run",
    )
    commands[ingest].add_argument(
        "--take-over", action="store_true", help="don't wait for a run that seems alive"
    )
    commands[crawl].add_argument(
        "--refresh", action="store_true", help="copy unchanged tables again too"
    )
    commands[publish].add_argument(
        "--append", action="store_true", help="keep the rows that the tables have"
    )
    commands[clear].add_argument(
        "--source", action="store_true", help="empty the seeded source table too"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, writing results to stdout as JSON lines and progress to the log."""
    arguments = _build_parser().parse_args(argv)
    log_to_console()
    spark = spark or build_session()
    secrets = []
    try:
        ingestion = Ingestion(spark, Settings.read(spark, arguments.settings))
        secrets = ingestion.secrets
        return arguments.command(ingestion, arguments)
    except Exception as error:
        log.error(
            "%s failed: %s", arguments.command.__name__, describe_error(error, secrets)
        )
        return FAILURE
    finally:
        release_scratch()
