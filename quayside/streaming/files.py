"""Append-only file streams. Spark's file sink commits each batch exactly once, across crashes and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.names import normalize_schema, schema_from_json
from quayside.plans.warehouse import (
    SECTION_COLUMN,
    parse_into_sections,
    get_quarantined_records,
    rows_of,
)
from quayside.storage.folders import Folder
from quayside.storage.formats import CSV, PARQUET, FileFormat
from quayside.storage.objects import relative_object_key
from quayside.streaming.triggers import with_checkpoint_and_trigger

SCHEMA_FILE = "schema.json"


class StreamingCopy:
    """A streaming copy of an append-only table, stored with its schema and checkpoint in one folder."""

    def __init__(
        self,
        folder: Folder,
        file_format: FileFormat = CSV,
        partition_by: tuple[str, ...] = (),
    ):
        self._folder = folder
        self._data = (folder / "data").path
        self._format = file_format
        self._partition_by = partition_by

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. See `with_checkpoint_and_trigger` for trigger behavior."""
        schema = normalize_schema(df.schema)
        if not self._folder.holds(SCHEMA_FILE):
            self._folder.write_text(SCHEMA_FILE, schema.json())
        elif schema != self._schema():
            raise ValueError(
                f"the stream's columns differ from those of the copy in {self._folder.path}"
            )
        writer = self._format.encode(df).writeStream.format(self._format.name)
        writer = writer.options(**self._format.write_options(schema)).partitionBy(
            *self._partition_by
        )
        return with_checkpoint_and_trigger(
            writer, self._folder, trigger_interval
        ).start(self._data)

    def _schema(self) -> StructType:
        return schema_from_json(self._folder.read_text(SCHEMA_FILE))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._format.read(self._folder.spark, [self._data], self._schema())


class StreamingWarehouseTable:
    """A typed table ingested from a stream of landed files, with invalid records quarantined."""

    def __init__(self, folder: Folder, schema: StructType):
        self._sections = StreamingCopy(folder, PARQUET, (SECTION_COLUMN,))
        self._schema = schema

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self._sections.start(
            parse_into_sections(files_df, self._schema), trigger_interval
        )

    def rows(self) -> DataFrame:
        return rows_of(self._sections.read())

    def quarantine(self) -> DataFrame:
        return get_quarantined_records(self._sections.read())


def read_object_stream(folder: Folder, bytes_per_batch: int = 100 * 2**30) -> DataFrame:
    """Stream files from a folder and its subfolders as rows of object_key, modified_at and file_text."""
    files_df = (
        folder.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        # The default maxFileAge would skip files more than a week older than the latest one.
        .options(
            recursiveFileLookup="true",
            maxBytesPerTrigger=bytes_per_batch,
            maxFileAge="36500d",
        )
        .load(folder.path)
    )
    return files_df.select(
        relative_object_key(folder, "path"),
        expr(
            "convert_timezone(current_timezone(), 'UTC', modificationTime) AS modified_at"
        ),
        expr("make_valid_utf8(string(content)) AS file_text"),
    )
