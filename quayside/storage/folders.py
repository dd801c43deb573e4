"""Folder operations on any Hadoop file system.

Deletion is deliberately restricted to uniquely named folders that this process created, so an
incorrect path in a setting or a stored document can never destroy data.
"""

from __future__ import annotations

import os
import uuid
from contextlib import closing, suppress
from functools import cached_property
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from quayside.errors import WriteConflictError

_made_here: dict[str, Folder] = {}


class Folder:
    """A file system path that may not exist yet. `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._location).toString()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._location).isFile()

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty, without listing all of its contents."""
        return not (
            self.exists() and self._fs.listStatusIterator(self._location).hasNext()
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists((self / name)._location)

    def _entries(self) -> list[JavaObject]:
        return list(self._fs.listStatus(self._location)) if self.exists() else []

    def names(self) -> list[str]:
        """Return the sorted names of direct children. Intended for tables or loads, not large file listings."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[Folder]:
        names = [
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        ]
        return [self / name for name in sorted(names)]

    def read_text(self, name: str) -> str:
        return read_text_file(self.spark, (self / name).path)

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        target_path = (self / name)._location
        temp_path = (self / f".draft-{uuid.uuid4().hex}")._location
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        committed = self._claim(temp_path, target_path)
        self._fs.delete(temp_path, False)
        if not committed:
            raise WriteConflictError(
                f"{self.path}/{name} was created by another writer"
            )

    def _claim(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        """Commit the temp file unless the target exists. Locally, prefer a hard link, as a rename would overwrite."""
        if self._fs.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(
                    *[
                        self._fs.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target_path)
                    ]
                )
                return True
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def new_folder(self, prefix: str) -> Folder:
        """Create an empty subfolder with a unique name. Only folders created this way can be deleted."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        if not self._fs.mkdirs(folder._location):
            raise OSError(f"can't create {folder.path}")
        _made_here[folder.path] = folder
        return folder

    @property
    def made_here(self) -> bool:
        """Whether this process created the folder with `new_folder`."""
        return self.path in _made_here

    def discard(self) -> None:
        """Delete the folder if this process created it; otherwise do nothing."""
        owned_folder = _made_here.pop(self.path, None)
        if owned_folder is not None:
            owned_folder._fs.delete(owned_folder._location, True)

    def discard_contents(self) -> None:
        """Delete the folder's contents if this process created it; otherwise do nothing."""
        owned_folder = _made_here.get(self.path)
        for entry in owned_folder._entries() if owned_folder else []:
            owned_folder._fs.delete(entry.getPath(), True)


def escape_path_segment(name: str) -> str:
    """Percent-encode a name as a single path segment, preventing hidden names, globbing and path traversal."""
    escaped = quote(name, safe="")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a mapping or a job's settings."""
    file = Folder(spark, path)
    if not file.exists():
        raise FileNotFoundError(path)
    with closing(file._fs.open(file._location)) as stream:
        return bytes(stream.readAllBytes()).decode()
