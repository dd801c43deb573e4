"""A task's target folder, with table data in `BASE/SCHEMA/TABLE/` and the journal in `BASE/_task/`."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from quayside.functions.names import TableName
from quayside.plans.journal import TaskJournal
from quayside.storage.folders import Folder, escape_path_segment
from quayside.storage.formats import CSV, FileFormat
from quayside.storage.tables import StoredTable
from quayside.vocabulary import MARKER_FILE


class Target:
    """A self-contained load target. The folder holds all data and metadata, so readers only need its path."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.journal = TaskJournal(folder / "_task")

    def prepare(self) -> None:
        """Create the base folder if it does not exist. On object stores this requires a marker file."""
        if not self.folder.holds(MARKER_FILE):
            self.folder.write_text(MARKER_FILE, "")

    def table(
        self,
        name: TableName,
        file_format: FileFormat = CSV,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a target table. Format and partitioning only apply to writes; reads use the stored metadata."""
        return StoredTable(
            self.folder
            / escape_path_segment(name.schema)
            / escape_path_segment(name.table),
            file_format,
            partition_by,
        )

    def read(self, name: TableName) -> DataFrame:
        """Read the latest complete copy of a table, with the column types it had at load time."""
        return self.table(name).read()

    def tables(self) -> list[TableName]:
        """List the tables that have a folder, including those without a complete copy."""
        schemas = [
            folder
            for folder in self.folder.subfolders()
            if not folder.name.startswith("_")
        ]
        return [
            TableName(unquote(schema.name), unquote(table.name))
            for schema in schemas
            for table in schema.subfolders()
        ]
