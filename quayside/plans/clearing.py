"""Reset a target and write delete lists for files that the library doesn't remove itself.

A process deletes only the folders it created. Files from earlier processes are hidden from readers
immediately and then added to a delete list for the storage system's bulk delete operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.operators.listings import build_delete_batches
from quayside.plans.target import Target
from quayside.session import run_concurrently
from quayside.storage.folders import Folder
from quayside.storage.objects import list_files
from quayside.storage.tables import StoredTable

DELETE_LIST = "_delete_list"


def write_delete_list(objects_df: DataFrame, folder: Folder) -> DataFrame:
    """Write the object keys as size-limited delete batches and return the batches."""
    table = StoredTable(folder)
    table.replace(build_delete_batches(objects_df))
    return table.read()


def clear_target(target: Target) -> DataFrame | None:
    """Reset the task's journal and clear every table, keeping the base folder. The next run is an initial load.

    Returns the delete list of the remaining files, if any. This operation is idempotent.
    """
    # Reset the journal first; otherwise a resumed run would treat cleared tables as loaded.
    target.journal.forget()
    run_concurrently(
        target.folder.spark, lambda name: target.table(name).clear(), target.tables()
    )
    return write_stale_file_delete_list(target)


def write_stale_file_delete_list(target: Target) -> DataFrame | None:
    """Write a delete list of files from replaced, failed and cleared loads; return None if there are none.

    The list never includes files of a live table or of a write that can still commit. Pending writes of
    a run presumed dead are fenced off first, in case the run is only slow. The list's bucket_name is the
    target's base folder, and its keys are relative to that folder.
    """
    last_run = target.journal.last_run()
    if last_run and not (last_run.has_ended or last_run.is_alive):
        for name in last_run.in_state("loading"):
            target.table(name).abandon_pending()
    stale_per_table = run_concurrently(
        target.folder.spark,
        lambda name: target.table(name).leftovers(),
        target.tables(),
    )
    stale_folders = [
        *target.journal.leftovers(),
        *(folder for folders in stale_per_table for folder in folders),
    ]
    return write_delete_list_for_folders(target.folder, stale_folders)


def write_delete_list_for_folders(
    base: Folder, folders: Sequence[Folder]
) -> DataFrame | None:
    """Write a delete list under `base` for all files in the given subfolders; return None if `folders` is empty."""
    if not folders:
        StoredTable(base / DELETE_LIST).clear()
        return None
    files_df = list_files(
        base, [folder.path.removeprefix(f"{base.path}/") for folder in folders]
    )
    return write_delete_list(
        files_df.withColumn("bucket_name", lit(base.uri)), base / DELETE_LIST
    )
