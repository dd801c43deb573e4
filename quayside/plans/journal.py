"""Journal of a task's progress, persisted in its target so that any later process can resume the task.

Each table state change is written as a small, sequentially numbered record. The first and last records
of a run hold a full snapshot of its tables, so records only need replaying if the process was killed.

A running task also writes periodic heartbeat records. Each holds a liveness deadline, which lets
other processes distinguish a long-running task from a dead one.
"""

from __future__ import annotations

import threading
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from quayside.errors import LoadFailedError, WriteConflictError
from quayside.functions.names import TableName
from quayside.functions.stamps import utc_now
from quayside.storage.documents import DocumentLog, ResettableFolder
from quayside.storage.folders import Folder
from quayside.vocabulary import FINISHED_STOP_REASON, TABLE_STATES

RECORD_SCHEMA = """
    position bigint, run_no int, recorded_at timestamp_ntz, task_status string, stop_reason string,
    task_stats struct<progress_percent: int, tables_loaded: int, tables_loading: int,
                      tables_queued: int, tables_errored: int>,
    changes array<struct<schema_name: string, table_name: string, table_state: string,
                         rows_loaded: bigint, error_text: string>>"""

# A run is considered dead after this many missed heartbeats. The timeout must allow for clock skew.
MAX_MISSED_HEARTBEATS = 5
MAX_POLL_INTERVAL_SECONDS = 15


class TableStatus(NamedTuple):
    table_state: str
    rows_loaded: int | None = None
    error_text: str | None = None


@dataclass
class Run:
    """State of a single task run. A resumed run also lists the tables that were already loaded.

    `watched` is true if the run was already in progress rather than started by the caller.
    """

    run_no: int
    start_type: str
    load_stamp: str
    settings: dict[str, Any]
    task_status: str = "running"
    stop_reason: str | None = None
    alive_until: datetime = field(default=datetime.min, compare=False)
    watched: bool = field(default=False, compare=False)
    tables: dict[TableName, TableStatus] = field(default_factory=dict, init=False)
    counts: Counter[str] = field(default_factory=Counter, init=False)

    def update(self, changes: Mapping[TableName, TableStatus]) -> None:
        for name, status in changes.items():
            if name in self.tables:
                self.counts[self.tables[name].table_state] -= 1
            self.tables[name] = status
            self.counts[status.table_state] += 1

    def in_state(self, *states: str) -> list[TableName]:
        return [
            name for name, status in self.tables.items() if status.table_state in states
        ]

    @property
    def progress_percent(self) -> int:
        """Percentage of the selected tables that have been loaded."""
        return 100 * self.counts["loaded"] // len(self.tables)

    @property
    def statistics(self) -> dict[str, int]:
        """Table counts by state, plus the progress percentage."""
        state_counts = {f"tables_{state}": self.counts[state] for state in TABLE_STATES}
        return {**state_counts, "progress_percent": self.progress_percent}

    @property
    def has_ended(self) -> bool:
        return self.task_status != "running"

    @property
    def is_alive(self) -> bool:
        return not self.has_ended and utc_now() < self.alive_until

    @property
    def succeeded(self) -> bool:
        return self.task_status == "stopped" and FINISHED_STOP_REASON in (
            self.stop_reason or ""
        )

    def raise_unless_succeeded(self) -> None:
        if not self.succeeded:
            errors = [
                f"{name}: {self.tables[name].error_text}"
                for name in self.in_state("errored")
            ]
            raise LoadFailedError(
                "\n".join(
                    [
                        f"run {self.run_no} {self.task_status}: {self.stop_reason}",
                        *errors,
                    ]
                )
            )


def _serialize_table_statuses(
    statuses: Mapping[TableName, TableStatus],
) -> list[dict[str, Any]]:
    return [
        {"schema_name": name.schema, "table_name": name.table, **status._asdict()}
        for name, status in statuses.items()
    ]


def _deserialize_table_statuses(
    entries: Iterable[dict[str, Any]],
) -> dict[TableName, TableStatus]:
    return {
        TableName(entry["schema_name"], entry["table_name"]): TableStatus(
            *map(entry.get, TableStatus._fields)
        )
        for entry in entries
    }


class RunRecorder:
    """Thread-safe recorder that updates a `Run` and persists each change.

    If another process starts a run of the same task, the next write raises `WriteConflictError`.
    """

    def __init__(
        self,
        record_log: DocumentLog,
        run: Run,
        queued_tables: Iterable[TableName],
        heartbeat_seconds: float,
    ):
        self.run = run
        self._heartbeat_seconds = heartbeat_seconds
        self._records = record_log
        self._lock = threading.Lock()
        self._next = record_log.last_number() + 1
        if self._next > 1 and record_log.read(self._next - 1)["run_no"] >= run.run_no:
            raise WriteConflictError(f"run {run.run_no} was begun by another process")
        self._store(dict.fromkeys(queued_tables, TableStatus("queued")), whole=True)

    @contextmanager
    def heartbeat(self) -> Iterator[None]:
        """Write periodic heartbeats while the context is active, so other processes know the run is alive."""
        stop_event = threading.Event()

        def write_heartbeats() -> None:
            while not stop_event.wait(self._heartbeat_seconds):
                self._store({})

        with ThreadPoolExecutor(1, thread_name_prefix="quayside-heartbeat") as pool:
            heartbeat_future = pool.submit(write_heartbeats)
            try:
                yield
            finally:
                stop_event.set()
        heartbeat_future.result()

    def table_changed(self, name: TableName, status: TableStatus) -> None:
        self._store({name: status})

    def ended(self, task_status: str, stop_reason: str) -> None:
        self.run.task_status, self.run.stop_reason = task_status, stop_reason
        self._store({}, whole=True)

    def _store(
        self, changes: Mapping[TableName, TableStatus], whole: bool = False
    ) -> None:
        run = self.run
        with self._lock:
            run.update(changes)
            run.alive_until = utc_now() + timedelta(
                seconds=MAX_MISSED_HEARTBEATS * self._heartbeat_seconds
            )
            record = {
                "position": self._next,
                "run_no": run.run_no,
                "recorded_at": utc_now().isoformat(),
                "alive_until": run.alive_until.isoformat(),
                "task_status": run.task_status,
                "stop_reason": run.stop_reason,
                "task_stats": run.statistics,
                "changes": _serialize_table_statuses(changes),
            }
            if whole:
                start_metadata = {
                    "start_type": run.start_type,
                    "load_stamp": run.load_stamp,
                    "settings": run.settings,
                }
                record |= {
                    "start": start_metadata,
                    "tables": _serialize_table_statuses(run.tables),
                }
            self._records.write(self._next, record)
            self._next += 1


class TaskJournal:
    """Run history of a task. Holds a few small metadata records per table and run, never table data."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._current = ResettableFolder(folder)

    def _records(self) -> DocumentLog:
        return DocumentLog(self._current.find() or self._folder)

    def last_run(self) -> Run | None:
        """Return the latest run's last recorded state. If its process was killed, the status is still `running`."""
        record_log = self._records()
        latest = record_log.latest()
        if latest is None:
            return None
        records = [latest]
        while "tables" not in records[-1]:
            records.append(record_log.read(records[-1]["position"] - 1))
        snapshot, *deltas = reversed(records)
        run = Run(
            latest["run_no"],
            **snapshot["start"],
            task_status=latest["task_status"],
            stop_reason=latest["stop_reason"],
        )
        run.update(
            _deserialize_table_statuses(
                [
                    *snapshot["tables"],
                    *(change for record in deltas for change in record["changes"]),
                ]
            )
        )
        run.alive_until = datetime.fromisoformat(
            latest.get("alive_until", latest["recorded_at"])
        )
        return run

    def watch(self) -> Iterator[Run | None]:
        """Poll the latest run with exponential backoff, yielding each result, until it is no longer alive."""
        poll_interval = 0.1
        while (run := self.last_run()) and run.is_alive:
            yield run
            time.sleep(poll_interval)
            poll_interval = min(1.5 * poll_interval, MAX_POLL_INTERVAL_SECONDS)
        yield run

    def begin(
        self, run: Run, queued_tables: Iterable[TableName], heartbeat_seconds: float
    ) -> RunRecorder:
        """Start recording a run. Raises `WriteConflictError` if another process claimed its run number first."""
        return RunRecorder(
            DocumentLog(self._current.find_or_create()),
            run,
            queued_tables,
            heartbeat_seconds,
        )

    def forget(self) -> None:
        """Reset the journal so that the task's next run is treated as its first."""
        if self._records().last_number():
            self._current.renew()

    def leftovers(self) -> list[Folder]:
        """Return the folders of stale records that another process wrote for tasks that have been reset."""
        return self._current.leftovers()

    def polls(self, task_id: int = 0) -> DataFrame:
        """Return the task status after each change, in the schema expected by `quayside.operators.task_logs`."""
        columns = [
            "run_no",
            "recorded_at AS polled_at",
            "task_status",
            "stop_reason",
            "task_stats",
        ]
        return (
            self._records()
            .to_frame(RECORD_SCHEMA)
            .selectExpr(f"{task_id}L AS task_id", *columns)
        )

    def events(self, task_id: int = 0) -> DataFrame:
        """Return all table state transitions, in the schema expected by `quayside.operators.task_logs`."""
        changes_df = (
            self._records()
            .to_frame(RECORD_SCHEMA)
            .selectExpr("*", "posexplode(changes) AS (place, change)")
        )
        event_id_expr = "shiftleft(position, 32) + place AS event_id"
        return changes_df.selectExpr(
            event_id_expr,
            f"{task_id}L AS task_id",
            "run_no",
            "recorded_at AS event_at",
            "change.*",
        )
