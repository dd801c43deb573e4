"""Small, immutable JSON documents that store job state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame

from quayside.session import create_small_df
from quayside.storage.folders import Folder


class DocumentLog:
    """An append-only log of JSON documents in one folder, numbered from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"

    def last_number(self) -> int:
        """Return the latest number, or 0 if empty. Numbers are contiguous, so exponential search avoids a listing."""
        last, step = self._known, 1
        while step:
            if self.folder.holds(self._name(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        self._known = last
        return last

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self.folder.read_text(self._name(number)))

    def latest(self) -> dict[str, Any] | None:
        number = self.last_number()
        return self.read(number) if number else None

    def write(self, number: int, document: dict[str, Any]) -> None:
        """Write a document. Raises `WriteConflictError` if one with this number already exists."""
        self.folder.write_text(self._name(number), json.dumps(document))

    def append(self, document: dict[str, Any]) -> None:
        self.write(self.last_number() + 1, document)

    def to_frame(self, schema: str) -> DataFrame:
        """Return a DataFrame with one row per document."""
        if not self.last_number():
            return create_small_df(self.folder.spark, [], schema)
        return self.folder.spark.read.schema(schema).json(self.folder.path)


def parse_document_number(prefix: str, folder: Folder) -> int:
    """Return the number of the document intended to reference a folder named `<prefix><number>-<unique>`."""
    return int(folder.name.removeprefix(prefix).partition("-")[0])


class ResettableFolder:
    """A working folder that can be atomically swapped for an empty one."""

    PREFIX = "generation-"

    def __init__(self, root: Folder):
        self._home = root
        self._generations = DocumentLog(root / "_generations")

    def find(self) -> Folder | None:
        latest = self._generations.latest()
        return self._home / latest["folder"] if latest else None

    def find_or_create(self) -> Folder:
        """Return the current generation or create the first. Raises `WriteConflictError` on concurrent creation."""
        return self.find() or self._create(1)

    def renew(self) -> Folder:
        old_folder = self.find()
        new_folder = self._create(self._generations.last_number() + 1)
        if old_folder:
            old_folder.discard()
        return new_folder

    def _create(self, number: int) -> Folder:
        new_folder = self._home.new_folder(f"{self.PREFIX}{number}-")
        self._generations.write(number, {"folder": new_folder.name})
        return new_folder

    def leftovers(self) -> list[Folder]:
        """Return stale generation folders that were not deleted because another process created them."""
        current_number = self._generations.last_number()
        generations = [
            folder
            for folder in self._home.subfolders()
            if folder.name.startswith(self.PREFIX)
        ]
        return [
            folder
            for folder in generations
            if parse_document_number(self.PREFIX, folder) < current_number
        ]
