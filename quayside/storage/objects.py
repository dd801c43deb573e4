"""List, read, write and delete files in bulk using Spark jobs.

Spark's built-in file sources skip empty and hidden files and hold the entire listing on the driver,
so they can't be used to audit or clear a target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.errors import UnownedFolderError
from quayside.storage import file_tasks
from quayside.storage.folders import Folder
from quayside.storage.scratch import materialize
from quayside.storage.tables import union_all

# After this many list requests, a task defers its remaining subfolders to the next job.
REQUESTS_PER_TASK = 32


def _repartition_across_cores(keys_df: DataFrame) -> DataFrame:
    """Repartition keys across all cores. File operations are latency-bound, so even small inputs benefit."""
    return keys_df.repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism, "object_key"
    )


def _run_per_partition(df: DataFrame, func: Callable) -> None:
    df.mapInArrow(func, "object_key string").write.format("noop").mode("append").save()


def relative_object_key(folder: Folder, path_column: str) -> Column:
    """Convert a path column from Spark's binaryFile source to an `object_key` relative to `folder`."""
    return expr(f"substring({path_column}, {len(folder.uri) + 2}) AS object_key")


def list_files(
    folder: Folder,
    subfolders: Sequence[str] = ("",),
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """List files recursively into a snapshot of object_key (relative to `folder`), size_bytes and modified_at.

    Each task stops recursing at its request limit and returns its unvisited folders, which the next job
    redistributes. A small tree therefore takes one job, and a large one at most one job per level.
    """
    walk = partial(file_tasks.walk, folder.uri, requests_per_task)
    schema = from_arrow_schema(file_tasks.ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    root_keys = explode(lit(list(subfolders)).cast("array<string>")).alias("object_key")
    pending_df = folder.spark.range(1, numPartitions=1).select(root_keys)
    if len(subfolders) > 1:
        pending_df = _repartition_across_cores(pending_df)
    listings = []
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(walk, schema).observe(
            observation, expr("count_if(unvisited) AS folders")
        )
        listings.append(materialize(entries_df, "listing"))
        if not observation.get["folders"]:
            return union_all(listings).where("unvisited IS NULL").drop("unvisited")
        pending_df = _repartition_across_cores(
            listings[-1].where("unvisited").select("object_key")
        )


def read_objects(folder: Folder) -> DataFrame:
    """Read a folder's files as rows of object_key, modified_at and file_text."""
    keys_df = _repartition_across_cores(
        list_files(folder).select("object_key", "modified_at")
    )
    schema = "object_key string, modified_at timestamp_ntz, content binary"
    contents_df = keys_df.mapInArrow(partial(file_tasks.read_texts, folder.uri), schema)
    return contents_df.selectExpr(
        "object_key", "modified_at", "make_valid_utf8(string(content)) AS file_text"
    )


def write_objects(objects_df: DataFrame, parent: Folder) -> Folder:
    """Write rows of object_key and file_text as files in a new subfolder of `parent`."""
    folder = parent.new_folder("objects-")
    _run_per_partition(
        objects_df.select("object_key", "file_text"),
        partial(file_tasks.write_texts, folder.uri),
    )
    return folder


def clear_folder(folder: Folder) -> DataFrame:
    """Empty a folder that this process created and return a listing of the deleted files. The folder is kept."""
    if not folder.made_here:
        raise UnownedFolderError(
            f"{folder.path} wasn't made by this process; write a delete list for it instead"
        )
    files_df = list_files(folder)
    _run_per_partition(
        _repartition_across_cores(files_df.select("object_key")),
        partial(file_tasks.delete_files, folder.uri),
    )
    folder.discard_contents()
    return files_df
