"""Versioned, file-based tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new folder, and a small manifest then lists the folders that make up the table:

    TABLE/quayside_load=v<number>-<unique>/part-*   written once by a Spark job, for that version
    TABLE/_versions/<number>.json                   readers use the highest version number

At worst, a failed job leaves an orphaned folder that no version references.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quayside.errors import CopyNotFoundError
from quayside.functions.names import normalize_schema, schema_from_json
from quayside.storage.documents import DocumentLog, parse_document_number
from quayside.storage.folders import Folder
from quayside.storage.formats import FORMATS, PARQUET, FileFormat

# Hive-style name=value naming lets Spark read several partitioned loads in one scan.
LOAD_PREFIX = "quayside_load=v"


@dataclass(frozen=True)
class Load:
    """Metadata for the output of a single write."""

    folder: str
    row_count: int
    file_format: str
    schema_json: str
    partition_by: tuple[str, ...]
    dialect_json: str = "{}"
    compacted_up_to: str | None = None

    @property
    def last_write(self) -> str:
        """The folder name of the latest write included in this load. Stable across compaction."""
        return self.compacted_up_to or self.folder

    def has_schema(self, schema: StructType) -> bool:
        """Return whether the load matches `schema` in column names, types and order."""
        return schema_from_json(self.schema_json) == normalize_schema(schema)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its loads and the writer's commit metadata (`notes`)."""

    number: int = 0
    loads: tuple[Load, ...] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return sum(load.row_count for load in self.loads)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


class StoredTable:
    """A versioned table that supports concurrent readers and one writer at a time.

    `file_format` and `partition_by` apply only to new writes; each load records its own settings.
    """

    def __init__(
        self,
        folder: Folder,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self._versions = DocumentLog(folder / "_versions")

    def version(self) -> Version:
        number = self._versions.last_number()
        if not number:
            return Version()
        manifest = self._versions.read(number)
        loads = [
            Load(**load | {"partition_by": tuple(load["partition_by"])})
            for load in manifest["loads"]
        ]
        return Version(number, tuple(loads), manifest["notes"])

    def exists(self) -> bool:
        """Return whether the current version has any loads, even if they contain no rows."""
        return bool(self.version().loads)

    def read(self) -> DataFrame:
        return self.read_loads(self.version().loads)

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads, using one scan per combination of format, dialect, schema and partitioning."""
        if not loads:
            raise CopyNotFoundError(f"{self.folder.path} holds no complete copy")
        loads_by_layout = defaultdict(list)
        for load in loads:
            loads_by_layout[
                load.file_format, load.dialect_json, load.schema_json, load.partition_by
            ].append(load)
        return union_all([self._scan(group) for group in loads_by_layout.values()])

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        first_load = loads[0]
        paths = [self.location(load).path for load in loads]
        reader = FORMATS[first_load.file_format](**json.loads(first_load.dialect_json))
        schema = schema_from_json(first_load.schema_json)
        return reader.read(
            self.folder.spark,
            paths,
            schema,
            first_load.partition_by,
            basePath=self.folder.path,
        )

    def location(self, load: Load) -> Folder:
        return self.folder / load.folder

    def stage(self, base: Version, rows: DataFrame) -> Load:
        """Write and count `rows` in one pass for the version after `base`. Readers can't see them until commit."""
        folder = self.folder.new_folder(f"{LOAD_PREFIX}{base.number + 1}-")
        observation = Observation()
        try:
            observed_df = rows.observe(observation, expr("count(1) AS row_count"))
            self.file_format.write(observed_df, folder.path, self.partition_by)
        except Exception:
            folder.discard()
            raise
        layout = (
            normalize_schema(rows.schema).json(),
            self.partition_by,
            json.dumps(self.file_format.dialect),
        )
        return Load(
            folder.name, observation.get["row_count"], self.file_format.name, *layout
        )

    def commit(self, base: Version, loads: Sequence[Load], **notes: Any) -> Version:
        """Commit `loads`, retained from `base` or staged against it, as the next version. Fails if `base` is stale."""
        version = Version(base.number + 1, tuple(loads), notes)
        self._versions.write(
            version.number, {"loads": [asdict(load) for load in loads], "notes": notes}
        )
        for replaced_load in set(base.loads) - set(loads):
            self.location(replaced_load).discard()
        return version

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        base = self.version()
        return self.commit(base, [*base.loads, self.stage(base, rows)], **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> Version:
        """Overwrite the table. `rows` may be derived from the table itself."""
        base = self.version()
        return self.commit(base, [self.stage(base, rows)], **notes)

    def compact(self, start: int = 0, stop: int | None = None) -> Version:
        """Compact a range of appended loads into one, preserving rows and commit metadata."""
        base = self.version()
        loads = list(base.loads)
        compacted_load = self.stage(base, self.read_loads(loads[start:stop]))
        loads[start:stop] = [
            replace(compacted_load, compacted_up_to=loads[start:stop][-1].last_write)
        ]
        return self.commit(base, loads, **base.notes)

    def clear(self) -> None:
        """Commit a version with no loads or commit metadata. In-flight writes can't commit afterwards."""
        base = self.version()
        if base.loads or base.notes or self._load_folders():
            self.commit(base, [])
            self.discard_leftovers()

    def abandon_pending(self) -> None:
        """Orphan all pending writes so that they can no longer commit, leaving the table's contents unchanged."""
        base = self.version()
        if any(
            parse_document_number(LOAD_PREFIX, folder) > base.number
            for folder in self._load_folders()
        ):
            self.commit(base, base.loads, **base.notes)

    def has_files(self) -> bool:
        """Return whether the table has any data files in storage, referenced or not."""
        return not all(folder.is_empty() for folder in self._load_folders())

    def leftovers(self) -> list[Folder]:
        """Return the orphaned folders of replaced and failed loads, which no future version can reference.

        Folders staged for the next version are excluded because their writes may still be running.
        """
        current = self.version()
        referenced = {load.folder for load in current.loads}
        unreferenced = [
            folder for folder in self._load_folders() if folder.name not in referenced
        ]
        return [
            folder
            for folder in unreferenced
            if parse_document_number(LOAD_PREFIX, folder) <= current.number
        ]

    def discard_leftovers(self) -> None:
        """Delete the orphaned folders that this process created."""
        for folder in self.leftovers():
            folder.discard()

    def _load_folders(self) -> list[Folder]:
        return [
            folder
            for folder in self.folder.subfolders()
            if folder.name.startswith(LOAD_PREFIX)
        ]
