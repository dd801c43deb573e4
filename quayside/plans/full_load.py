"""Start, reload or resume a full load, which copies every table selected by a mapping to files."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.errors import InvalidStartTypeError, WriteConflictError
from quayside.functions.names import TableName, quoted
from quayside.functions.stamps import stamp, utc_now
from quayside.plans.journal import Run, RunRecorder, TableStatus
from quayside.plans.mapping import TableMapping
from quayside.plans.target import Target
from quayside.redaction import describe_error
from quayside.session import MAX_CONCURRENT_JOBS, with_scheduler_pool, run_concurrently
from quayside.sources.base import Source
from quayside.storage.formats import CSV, FileFormat
from quayside.vocabulary import FINISHED_STOP_REASON, RELOAD, RESUME, START, START_TYPES

log = logging.getLogger(__name__)

STOP_CHECK_SECONDS = 0.5
HEARTBEAT_SECONDS = 30.0

StopCondition = Callable[[Run], bool]


@dataclass(frozen=True)
class LoadTask:
    """Loads each table in one Spark job that streams rows from the source into files without a shuffle.

    `transform` is applied to every table before writing, `stamp_column` adds the load's start time to
    each row, and `partition_by` partitions the output by those columns, at the cost of a shuffle.

    Functions can't be compared, so a transformed load can resume only with an unchanged `transform_version`.
    A target table is cleared when the mapping no longer selects it. A table missing from the source is
    retained unless `withdraw_vanished` is set.
    """

    source: Source
    mapping: TableMapping
    target: Target
    file_format: FileFormat = CSV
    transform: Callable[[DataFrame], DataFrame] | None = None
    stamp_column: str | None = None
    partition_by: Sequence[str] = ()
    concurrent_tables: int = MAX_CONCURRENT_JOBS
    transform_version: str | None = None
    withdraw_vanished: bool = False
    heartbeat_seconds: float = HEARTBEAT_SECONDS

    @property
    def settings(self) -> dict[str, Any]:
        """The settings that must be unchanged for a stopped run to be resumed."""
        return {
            "mapping": self.mapping.text,
            "source": self.source.identity,
            "target": self.target.folder.uri,
            "file_format": self.file_format.name,
            "transform": (
                {"version": self.transform_version} if self.transform else None
            ),
            "stamp_column": self.stamp_column,
            "partition_by": list(self.partition_by),
        }

    def run(
        self,
        start_type: str | None = None,
        started_at: datetime | None = None,
        stop_when: StopCondition | None = None,
        take_over: bool = False,
    ) -> Run:
        """Load the selected tables. A table that fails is recorded as errored while the others continue.

        Without a `start_type`, a new task runs an initial load, a stopped or killed task resumes, and a
        task that has finished, failed or changed its settings reloads. Once `stop_when` returns true,
        in-flight writes are cancelled and no more tables are started.

        If another run is active and `take_over` is not set, that run is polled and returned once it ends
        or `stop_when` returns true. In that case a new run starts only if the active one dies.
        """
        last_run = self.target.journal.last_run()
        if last_run and last_run.is_alive and not take_over:
            log.info("run %d is under way; waiting for it", last_run.run_no)
            for last_run in self.target.journal.watch():
                if last_run and (
                    last_run.has_ended or (stop_when and stop_when(last_run))
                ):
                    last_run.watched = True
                    return last_run

        source_tables = self.source.tables()
        selected = self.mapping.select(source_tables)
        run = self._next_run(
            last_run, self._start_type(start_type, last_run, selected), started_at
        )
        if run.start_type == RESUME:
            _carry_over_loaded_tables(run, last_run, selected)
        try:
            recorder = self._begin(run, selected)
        except WriteConflictError:
            return self.run(start_type, started_at, stop_when)
        return self._carry_out(recorder, source_tables, stop_when)

    def reload_tables(self, names: Collection[TableName]) -> Run:
        """Reload only the given tables after a successful run, carrying all others over into the new run."""
        last_run = self.target.journal.last_run()
        source_tables = self.source.tables()
        if (
            last_run is None
            or not last_run.succeeded
            or last_run.settings != self.settings
        ):
            raise InvalidStartTypeError(
                "single tables can be reloaded only after a finished run with these settings"
            )
        run = self._next_run(last_run, RELOAD)
        selected = self.mapping.select(source_tables)
        _carry_over_loaded_tables(run, last_run, set(selected) - set(names))
        return self._carry_out(self._begin(run, selected), source_tables, None)

    def _next_run(
        self, last_run: Run | None, start_type: str, started_at: datetime | None = None
    ) -> Run:
        return Run(
            last_run.run_no + 1 if last_run else 1,
            start_type,
            (started_at or utc_now()).isoformat(),
            self.settings,
        )

    def _begin(self, run: Run, selected: list[TableName]) -> RunRecorder:
        self.target.prepare()
        queued = [name for name in selected if name not in run.tables]
        return self.target.journal.begin(run, queued, self.heartbeat_seconds)

    def _carry_out(
        self,
        recorder: RunRecorder,
        source_tables: list[TableName],
        stop_when: StopCondition | None,
    ) -> Run:
        run = recorder.run
        with recorder.heartbeat():
            self._load_queued(recorder, stop_when)
            if run.run_no > 1 and run.counts["loaded"] == len(run.tables):
                self._withdraw_all_but(list(run.tables), source_tables)

        if run.in_state("queued", "loading"):
            recorder.ended("stopped", "stopped on request")
        elif errored := run.in_state("errored"):
            recorder.ended(
                "failed", f"{len(errored)} of {len(run.tables)} tables errored"
            )
        else:
            recorder.ended("stopped", FINISHED_STOP_REASON)
        log.info(
            "run %d (%s) ended at %d%%: %s",
            run.run_no,
            run.start_type,
            run.progress_percent,
            run.stop_reason,
        )
        return run

    def transformed(self, df: DataFrame) -> DataFrame:
        return self.transform(df) if self.transform else df

    def stamped(self, df: DataFrame, load_timestamp: str) -> DataFrame:
        return (
            df.withColumn(self.stamp_column, stamp(load_timestamp))
            if self.stamp_column
            else df
        )

    def _start_type(
        self,
        requested_type: str | None,
        last_run: Run | None,
        selected: list[TableName],
    ) -> str:
        comparable = self.transform is None or self.transform_version is not None
        resumable = (
            comparable
            and last_run is not None
            and not last_run.succeeded
            and last_run.settings == self.settings
        )
        # If failed runs resumed automatically, one persistently failing table would leave all others stale.
        interrupted = resumable and last_run.task_status != "failed"
        start_type = requested_type or (
            START if last_run is None else RESUME if interrupted else RELOAD
        )
        if start_type not in START_TYPES:
            raise InvalidStartTypeError(
                f"{start_type!r} is none of {', '.join(START_TYPES)}"
            )
        if start_type == RESUME and not resumable:
            raise InvalidStartTypeError(
                "there is no unfinished run with these settings to resume"
            )
        if start_type == START and any(
            self.target.table(name).exists() for name in selected
        ):
            raise InvalidStartTypeError(
                f"{self.target.folder.path} is loaded already; reload or clear it"
            )
        return start_type

    def _load_queued(
        self, recorder: RunRecorder, stop_when: StopCondition | None
    ) -> None:
        spark = self.target.folder.spark
        run = recorder.run
        job_tag = f"quayside-{uuid.uuid4().hex}"
        stop_event = threading.Event()

        def should_stop() -> bool:
            if stop_when and stop_when(run):
                stop_event.set()
            return stop_event.is_set()

        def load_table(name: TableName) -> None:
            if should_stop():
                return
            spark.sparkContext.addJobTag(job_tag)
            recorder.table_changed(name, TableStatus("loading"))
            try:
                status = TableStatus("loaded", self._copy(name, run))
            except Exception as error:
                if should_stop():
                    return
                status = TableStatus(
                    "errored", error_text=describe_error(error, self.source.secrets)
                )
            recorder.table_changed(name, status)
            log.info(
                "%s %s, run at %d%%", name, status.table_state, run.progress_percent
            )

        with ThreadPoolExecutor(
            self.concurrent_tables, thread_name_prefix="quayside"
        ) as pool:
            futures = [
                pool.submit(with_scheduler_pool(spark, load_table), name)
                for name in run.in_state("queued")
            ]
            try:
                while wait(futures, STOP_CHECK_SECONDS).not_done:
                    if should_stop():
                        spark.sparkContext.cancelJobsWithTag(job_tag)
            finally:
                # Prevent the pool from starting queued tables after an interrupt.
                stop_event.set()
        for future in futures:
            future.result()

    def _copy(self, name: TableName, run: Run) -> int:
        table = self.target.table(name, self.file_format, self.partition_by)
        with self.source.opened(name) as df:
            df = self.stamped(self.transformed(df), run.load_stamp)
            if self.partition_by:
                # Without a rebalance, every task would write a file to every partition. Spark splits large partitions.
                df = df.hint(
                    "rebalance", *[col(quoted(column)) for column in self.partition_by]
                )
            write_result = table.replace(df, loaded_in_run=run.run_no)
        table.discard_leftovers()
        return write_result.row_count

    def _withdraw_all_but(
        self, selected: list[TableName], source_tables: list[TableName]
    ) -> None:
        """Clear target tables that were loaded by earlier runs but are no longer selected."""

        def clear_if_loaded(name: TableName) -> None:
            table = self.target.table(name)
            if "loaded_in_run" in table.version().notes:
                table.clear()

        unselected = set(self.target.tables()) - set(selected)
        tables_to_clear = (
            unselected if self.withdraw_vanished else unselected & set(source_tables)
        )
        run_concurrently(self.target.folder.spark, clear_if_loaded, tables_to_clear)


def _carry_over_loaded_tables(
    run: Run, last_run: Run, names: Collection[TableName]
) -> None:
    """Mark the tables in `names` that `last_run` loaded as loaded in `run`, and reuse their load timestamp."""
    run.load_stamp = last_run.load_stamp
    run.update(
        {
            name: last_run.tables[name]
            for name in set(last_run.in_state("loaded")) & set(names)
        }
    )
