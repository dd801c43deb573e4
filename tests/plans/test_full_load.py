import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pytest

from quayside.errors import (
    LoadFailedError,
    CopyNotFoundError,
    InvalidStartTypeError,
    WriteConflictError,
)
from quayside.functions.names import TableName
from quayside.operators.task_logs import (
    audit_run_statistics,
    get_progress_high_watermarks,
    get_run_outcomes,
    find_tables_to_resume,
)
from quayside.plans.journal import Run, TableStatus
from quayside.plans.mapping import TableMapping
from quayside.storage.formats import PARQUET
from quayside.storage.tables import Version
from quayside.vocabulary import RELOAD, RESUME, START
from tests.helpers import to_multiset, with_failing_row, find_files

A = TableName("dbo", "a")
B = TableName("dbo", "b")


def after_one_table(run):
    return run.counts["loaded"] >= 1


def test_initial_run_loads_and_records_every_table(spark, task_over):
    task = replace(task_over(a=spark.range(3), b=spark.range(0)), concurrent_tables=2)
    run = task.run()
    assert (run.run_no, run.start_type, run.succeeded, run.progress_percent) == (
        1,
        START,
        True,
        100,
    )
    assert run.tables == {A: TableStatus("loaded", 3), B: TableStatus("loaded", 0)}
    assert task.target.journal.last_run() == run
    assert task.target.read(B).columns == ["id"]


@pytest.mark.parametrize("start_type", [START, RESUME, "restart"])
def test_completed_task_can_only_be_reloaded(spark, task_over, start_type):
    task = task_over(a=spark.range(3))
    task.run()
    files_before = find_files(task.target.folder, "*")
    with pytest.raises(InvalidStartTypeError):
        task.run(start_type)
    assert find_files(task.target.folder, "*") == files_before


def test_reload_overwrites_data_and_removes_dropped_tables(spark, task_over):
    task_over(a=spark.range(3), b=spark.range(3)).run()
    task = replace(
        task_over(a=spark.range(2).selectExpr("id", "'new' AS note")),
        withdraw_vanished=True,
    )
    old_files = find_files(task.target.folder, "*.csv")
    assert task.run().start_type == RELOAD
    assert to_multiset(task.target.read(A)) == to_multiset([(0, "new"), (1, "new")])
    assert not task.target.table(B).exists()
    assert not any(file.exists() for file in old_files)


def test_table_failure_fails_run_but_other_tables_still_load(spark, task_over):
    task = task_over(a=with_failing_row(spark.range(9)), b=spark.range(3))
    run = task.run()
    assert (run.task_status, run.in_state("errored"), run.progress_percent) == (
        "failed",
        [A],
        50,
    )
    assert task.target.read(B).count() == 3
    with pytest.raises(CopyNotFoundError):
        task.target.read(A)
    with pytest.raises(LoadFailedError, match="connection lost"):
        run.raise_unless_succeeded()


def test_failed_reload_preserves_existing_data_and_can_be_retried(spark, task_over):
    task = task_over(a=spark.range(3))
    task.run()
    assert (
        not task_over(a=with_failing_row(spark.range(9).selectExpr("id", "id AS more")))
        .run()
        .succeeded
    )
    assert to_multiset(task.target.read(A)) == to_multiset(spark.range(3))
    assert task_over(a=spark.range(9)).run(RELOAD).succeeded
    assert task.target.read(A).count() == 9


def test_failed_run_reloads_unless_resume_is_requested(spark, task_over):
    task = task_over(a=with_failing_row(spark.range(1)), b=spark.range(1))
    assert [task.run().start_type for _ in range(2)] == [START, RELOAD]
    assert task_over(a=spark.range(1), b=spark.range(1)).run(RESUME).succeeded
    assert [
        task.target.table(name).version().notes["loaded_in_run"] for name in (A, B)
    ] == [3, 2]


def test_resume_loads_only_pending_tables_with_original_timestamp(spark, task_over):
    started_at = datetime(2024, 3, 10, 2, 30)
    initial_task = replace(
        task_over(a=spark.range(1), b=spark.range(1)), stamp_column="loaded_at"
    )
    assert initial_task.run(started_at=started_at, stop_when=after_one_table).in_state(
        "queued"
    ) == [B]
    loaded_files = find_files(initial_task.target.folder / "dbo" / "a", "*")

    # The run would fail if it re-read the table that is already loaded.
    run = replace(
        task_over(a=with_failing_row(spark.range(1)), b=spark.range(1)),
        stamp_column="loaded_at",
    ).run()
    assert (run.run_no, run.start_type, run.succeeded) == (2, RESUME, True)
    assert find_files(initial_task.target.folder / "dbo" / "a", "*") == loaded_files
    assert (
        to_multiset(initial_task.target.read(A))
        == to_multiset(initial_task.target.read(B))
        == to_multiset([(0, started_at)])
    )


@pytest.mark.parametrize(
    "change", [{"mapping": TableMapping.of("a", "b")}, {"file_format": PARQUET}]
)
def test_changed_settings_force_reload(spark, task_over, change):
    task = task_over(a=spark.range(1), b=spark.range(1))
    task.run(stop_when=after_one_table)
    with pytest.raises(InvalidStartTypeError):
        replace(task, **change).run(RESUME)
    assert replace(task, **change).run().start_type == RELOAD
    assert task.target.table(A).version().notes == {"loaded_in_run": 2}


def test_stop_cancels_in_progress_write(spark, task_over):
    task = task_over(
        a=spark.range(0, 10**13, numPartitions=1).filter("xxhash64(id) = 0")
    )
    run = task.run(
        stop_when=lambda _: bool(find_files(task.target.folder, "_temporary"))
    )
    assert (run.task_status, run.succeeded, run.in_state("loading")) == (
        "stopped",
        False,
        [A],
    )
    assert not task.target.table(A).exists()


def test_interrupt_leaves_remaining_tables_queued(spark, task_over):
    interrupted = threading.Event()

    def interrupt(_):
        if threading.current_thread() is threading.main_thread():
            interrupted.set()
            raise KeyboardInterrupt
        return False

    def wait_for_interrupt(df):
        interrupted.wait()
        return df

    task = replace(
        task_over(a=spark.range(1), b=spark.range(1)), transform=wait_for_interrupt
    )
    with pytest.raises(KeyboardInterrupt):
        task.run(stop_when=interrupt)
    assert task.target.journal.last_run().in_state("queued") == [B]


def test_run_resumes_after_process_is_killed(spark, task_over, restart_process):
    task = task_over(a=spark.range(1), b=spark.range(5))
    recorder = task.target.journal.begin(
        Run(1, START, "2024-01-01T00:00:00", task.settings), [A, B], 0.5
    )
    task.target.table(A).replace(spark.range(1), loaded_in_run=1)
    recorder.table_changed(A, TableStatus("loaded", 1))
    recorder.table_changed(B, TableStatus("loading"))
    uncommitted_write = task.target.table(B).stage(Version(), spark.range(2))
    restart_process()

    assert task.target.journal.last_run() == recorder.run
    assert task.run().start_type == RESUME
    assert to_multiset(task.target.read(B)) == to_multiset(spark.range(5))
    assert [stale_folder.name for stale_folder in task.target.table(B).leftovers()] == [
        uncommitted_write.folder
    ]
    with pytest.raises(WriteConflictError):
        recorder.table_changed(B, TableStatus("loaded", 2))


def test_table_names_with_special_characters_get_distinct_folders(spark, task_over):
    names = ["..", "_task", "a/b", "a b.[1]*", "%41"]
    task = replace(
        task_over(
            **{name: spark.range(row_count) for row_count, name in enumerate(names)}
        ),
        concurrent_tables=8,
    )
    task.run().raise_unless_succeeded()
    row_counts = {
        name.table: task.target.read(name).count() for name in task.target.tables()
    }
    assert row_counts == {name: row_count for row_count, name in enumerate(names)}


def test_task_log_reports_can_be_built_from_journal(spark, task_over):
    task = task_over(a=spark.range(4), b=spark.range(1), c=spark.range(1))
    task.run(stop_when=after_one_table)
    journal = task.target.journal
    assert to_multiset(
        find_tables_to_resume(journal.polls(), journal.events()).select("table_name")
    ) == to_multiset([("b",), ("c",)])
    task.run()
    polls, events = journal.polls(), journal.events()
    assert to_multiset(
        get_run_outcomes(polls).select("run_no", "succeeded")
    ) == to_multiset([(1, False), (2, True)])
    assert to_multiset(
        get_progress_high_watermarks(polls)
        .filter("run_no = 2")
        .select("progress_percent")
    ) == to_multiset([(33,), (66,), (100,)])
    assert to_multiset(
        audit_run_statistics(events, polls).select("total_rows", "agrees")
    ) == to_multiset([(4, True), (2, True)])
    assert events.select("event_id").distinct().count() == events.count()


def test_partitioned_load_file_count_depends_on_data_size_not_task_count(
    spark, task_over
):
    df = spark.range(0, 700, numPartitions=4).selectExpr("id", "id % 7 AS month")
    task = replace(task_over(a=df), file_format=PARQUET, partition_by=["month"])
    task.run().raise_unless_succeeded()
    assert len(find_files(task.target.folder, "*.parquet")) == 7


def test_table_missing_from_source_is_retained_in_target(spark, task_over):
    task_over(a=spark.range(3), b=spark.range(3)).run()
    task = task_over(a=spark.range(2))
    assert task.run().succeeded and task.target.read(B).count() == 3


@pytest.mark.parametrize(
    ("before", "after", "start_type"),
    [(None, None, RELOAD), ("1", "2", RELOAD), ("1", "1", RESUME)],
)
def test_resume_requires_matching_transform_version(
    spark, task_over, before, after, start_type
):
    task = replace(
        task_over(a=spark.range(1), b=spark.range(1)), transform=lambda df: df
    )
    replace(task, transform_version=before).run(stop_when=after_one_table)
    assert replace(task, transform_version=after).run().start_type == start_type


def test_concurrent_starts_monitor_the_active_run(spark, task_over):
    def slow_transform(df):
        time.sleep(3)
        return df

    def run_task(_):
        return replace(
            task_over(a=spark.range(3)), transform=slow_transform, heartbeat_seconds=0.4
        ).run()

    with ThreadPoolExecutor(3) as pool:
        runs = list(pool.map(run_task, range(3)))
    assert sorted(run.watched for run in runs) == [False, True, True]
    assert all(run.run_no == 1 and run.succeeded for run in runs)


def test_run_with_unexpired_heartbeat_requires_explicit_takeover(spark, task_over):
    task = task_over(a=spark.range(1))
    task.target.journal.begin(
        Run(1, START, "2024-01-01T00:00:00", task.settings), [A], 3600
    )
    assert task.run(stop_when=lambda _: True).watched
    assert task.run(take_over=True).start_type == RESUME
