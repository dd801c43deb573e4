from dataclasses import replace
from pathlib import Path

import pytest

from quayside.errors import WriteConflictError
from quayside.functions.names import TableName
from quayside.plans.clearing import clear_target, write_stale_file_delete_list
from quayside.plans.journal import TableStatus
from quayside.plans.target import Target
from quayside.vocabulary import MARKER_FILE, RESUME, START
from tests.helpers import find_files

A = TableName("dbo", "a")


def get_delete_request_paths(target, requests_df):
    return {
        Path(target.folder.path, key)
        for request in requests_df.collect()
        for key in request.object_keys
    }


def test_clear_target_keeps_base_folder_and_resets_run_history(spark, task_over):
    task = task_over(a=spark.range(20))
    task.run()
    assert clear_target(task.target) is None
    assert clear_target(task.target) is None
    assert not find_files(task.target.folder, "*.csv") and task.target.folder.holds(
        MARKER_FILE
    )
    assert task.target.journal.last_run() is None
    run = task.run()
    assert (run.run_no, run.start_type, task.target.read(A).count()) == (1, START, 20)


def test_clear_target_is_noop_for_non_target_folder(folder):
    (folder / "photos" / "2024").write_text("kept.jpg", "")
    files_before = find_files(folder, "*")
    assert clear_target(Target(folder)) is None
    assert find_files(folder, "*") == files_before


def test_files_from_previous_process_are_added_to_delete_list(
    spark, task_over, restart_process
):
    task = task_over(a=spark.range(20))
    task.run()
    landed_files = set(find_files(task.target.folder, "*.csv"))
    restart_process()
    assert landed_files <= get_delete_request_paths(
        task.target, clear_target(task.target)
    )
    assert not task.target.table(A).exists()


def test_delete_list_excludes_current_version(spark, task_over, restart_process):
    task = task_over(a=spark.range(20))
    task.run()
    replaced_files = set(find_files(task.target.folder, "*.csv"))
    restart_process()
    task.run()
    paths_to_delete = get_delete_request_paths(
        task.target, write_stale_file_delete_list(task.target)
    )
    assert {file for file in paths_to_delete if file.suffix == ".csv"} == replaced_files


def test_staged_write_is_not_stale_while_it_can_commit(
    spark, task_over, restart_process
):
    task = task_over(a=spark.range(1))
    task.run()
    table = task.target.table(A)
    base_version = table.version()
    staged = table.stage(base_version, spark.range(5))
    restart_process()
    assert write_stale_file_delete_list(task.target) is None
    assert set(find_files(table.location(staged), "*.csv")) <= get_delete_request_paths(
        task.target, clear_target(task.target)
    )
    with pytest.raises(WriteConflictError):
        table.commit(base_version, [staged])


def start_uncommitted_reload(task, df, heartbeat_seconds):
    """Complete one run, then start another and stage its files. Return the table, base version and staged write."""
    recorder = task.target.journal.begin(
        replace(task.run(), run_no=2, task_status="running"), [A], heartbeat_seconds
    )
    recorder.run.stop_reason = None
    recorder.table_changed(A, TableStatus("loading"))
    table = task.target.table(A)
    return table, table.version(), table.stage(table.version(), df)


def test_killed_reload_files_are_listed_for_deletion_and_cannot_be_committed(
    spark, task_over, restart_process
):
    task = task_over(a=spark.range(20))
    table, base_version, staged = start_uncommitted_reload(
        task, spark.range(5), heartbeat_seconds=0
    )
    restart_process()
    paths_to_delete = get_delete_request_paths(
        task.target, write_stale_file_delete_list(task.target)
    )
    assert {file for file in paths_to_delete if file.suffix == ".csv"} == set(
        find_files(table.location(staged), "*.csv")
    )
    assert (table.read().count(), table.version().notes) == (20, base_version.notes)
    with pytest.raises(WriteConflictError):
        table.commit(base_version, [staged])
    resumed_run = task.run()
    assert (
        resumed_run.start_type,
        resumed_run.succeeded,
        table.version().notes["loaded_in_run"],
    ) == (RESUME, True, 3)


def test_cleanup_skips_active_reload(spark, task_over):
    task = task_over(a=spark.range(20))
    table, base_version, staged = start_uncommitted_reload(
        task, spark.range(5), heartbeat_seconds=600
    )
    assert write_stale_file_delete_list(task.target) is None
    assert table.commit(base_version, [staged]).row_count == 5
