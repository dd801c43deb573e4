"""Binary file I/O for tasks, in a folder shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from quayside.errors import WriteConflictError
from quayside.storage.file_tasks import open_store
from quayside.storage.folders import Folder

BUFFER_BYTES = 1 << 20


def require_empty_folder(folder: Folder) -> None:
    """Raise if the folder is not empty, so output never overwrites or mixes with existing files."""
    if not folder.is_empty():
        raise WriteConflictError(f"{folder.path} is not empty")


@contextmanager
def new_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    store, root = open_store(uri)
    parent_dir = f"{root}/{name}".rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    store.create_dir(parent_dir)
    with store.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    store.move(temp_path, f"{root}/{name}")


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    store, root = open_store(uri)
    return store.open_input_file(f"{root}/{name}")
