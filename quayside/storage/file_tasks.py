"""File operations that run inside Spark tasks on Arrow record batches.

This module imports nothing from the library and is pickled by value with each task, so the library
doesn't need to be installed on executors.
"""

from __future__ import annotations

import os
import posixpath
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "unvisited": pa.bool_(),
    }
)

# Page size of object store list requests.
ENTRIES_PER_REQUEST = 1000

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3"}


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _join_path(root: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"the key {key!r} doesn't name a file inside its folder")
    return f"{root}/{key}"


def _iter_local_entries(folder: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield folder entries, skipping Hadoop checksum files. Symlinks count as files, so they aren't traversed."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            name = entry.name
            if (
                name.startswith(".")
                and name.endswith(".crc")
                and os.path.isfile(f"{folder}/{name[1:-4]}")
            ):
                continue
            # A concurrent load may have renamed the file since it was listed.
            with suppress(FileNotFoundError):
                status = entry.stat(follow_symlinks=entry.is_file())
                yield name, status.st_size, status.st_mtime_ns, entry.is_dir(
                    follow_symlinks=False
                )


def _iter_remote_entries(
    fs: pyarrow.fs.FileSystem, folder: str
) -> Iterator[tuple[str, int, int, bool]]:
    for entry in fs.get_file_info(
        pyarrow.fs.FileSelector(folder, allow_not_found=True)
    ):
        yield entry.base_name, entry.size or 0, entry.mtime_ns or 0, entry.type == pyarrow.fs.FileType.Directory


def _list_folder(fs: pyarrow.fs.FileSystem, root: str, folder: str) -> Iterator[dict]:
    """Yield a folder's direct children as `ENTRY_SCHEMA` rows, marking subfolders as `unvisited`."""
    path = f"{root}/{folder}"
    entries = (
        _iter_local_entries(path)
        if fs.type_name == "local"
        else _iter_remote_entries(fs, path)
    )
    for name, size, modified_ns, is_folder in entries:
        metadata = (
            {"unvisited": True}
            if is_folder
            else {"size_bytes": size, "modified_at": modified_ns // 1000}
        )
        yield {"object_key": posixpath.join(folder, name), **metadata}


def walk(uri: str, budget: int, batches: Batches) -> Batches:
    """List every folder in the `object_key` column, then recurse until `budget` list requests have been made.

    Subfolders that aren't reached are returned as `unvisited`.
    """
    fs, root = open_store(uri)
    assigned_folders = [
        key for batch in batches for key in batch["object_key"].to_pylist()
    ]
    subfolders: list[str] = []
    while assigned_folders or (subfolders and budget > 0):
        entries = _list_folder(fs, root, (assigned_folders or subfolders).pop())
        budget -= 1
        while page := list(islice(entries, ENTRIES_PER_REQUEST)):
            budget -= len(page) // ENTRIES_PER_REQUEST
            subfolders += [
                entry["object_key"] for entry in page if "unvisited" in entry
            ]
            yield pa.RecordBatch.from_pylist(
                [entry for entry in page if "unvisited" not in entry], ENTRY_SCHEMA
            )
    yield pa.RecordBatch.from_pylist(
        [{"object_key": key, "unvisited": True} for key in subfolders], ENTRY_SCHEMA
    )


def write_texts(uri: str, batches: Batches) -> Batches:
    """Write each `file_text` to its `object_key`. A retried task overwrites the same files."""
    fs, root = open_store(uri)
    for batch in batches:
        paths = [_join_path(root, key) for key in batch["object_key"].to_pylist()]
        for folder in {path.rpartition("/")[0] for path in paths}:
            fs.create_dir(folder)
        for path, text in zip(paths, batch["file_text"]):
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(text.as_buffer())
        yield batch.select(["object_key"])


def read_texts(uri: str, batches: Batches) -> Batches:
    """Read each file's bytes into a `content` column, one file at a time."""
    fs, root = open_store(uri)
    for batch in batches:
        for index, key in enumerate(batch["object_key"].to_pylist()):
            with fs.open_input_stream(
                _join_path(root, key), compression=None
            ) as stream:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )


def delete_files(uri: str, batches: Batches) -> Batches:
    """Delete each `object_key`. Missing files are ignored, as an earlier task attempt may have deleted them."""
    fs, root = open_store(uri)
    for batch in batches:
        for key in batch["object_key"].to_pylist():
            try:
                fs.delete_file(_join_path(root, key))
            except FileNotFoundError:
                continue
        yield batch


def read_footers(
    uri: str, columns: Sequence[str], schema: pa.Schema, batches: Batches
) -> Batches:
    """Read the statistics for `columns` from each Parquet footer, producing one row per row group."""
    fs, root = open_store(uri)
    for batch in batches:
        rows = []
        for key in batch["object_key"].to_pylist():
            footer = pyarrow.parquet.read_metadata(_join_path(root, key), filesystem=fs)
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                chunks = {
                    chunk.path_in_schema: chunk
                    for chunk in map(row_group.column, range(row_group.num_columns))
                }
                column_stats = {
                    name: _get_column_chunk_statistics(chunks[name], key)
                    for name in columns
                }
                rows.append(
                    {
                        "object_key": key,
                        "row_count": row_group.num_rows,
                        "ranges": column_stats,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _get_column_chunk_statistics(
    chunk: pyarrow.parquet.ColumnChunkMetaData, key: str
) -> dict:
    stats = chunk.statistics
    if stats is None or not (stats.has_min_max or stats.null_count == chunk.num_values):
        raise ValueError(f"{key} has no statistics for {chunk.path_in_schema}")
    return {"nulls": stats.null_count, "min": stats.min, "max": stats.max}
