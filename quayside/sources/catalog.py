"""A database of Parquet tables in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.functions.names import TableName, quoted, sql_string_literal
from quayside.sources.base import DEFAULT_SCHEMA, Database
from quayside.storage.documents import ResettableFolder
from quayside.storage.folders import Folder, escape_path_segment


class CatalogDatabase(Database):
    """A single schema of external tables stored under `location`.

    The data files persist independently of the catalog, so a session without a metastore recovers a
    table's rows by recreating the table.
    """

    def __init__(
        self, database: str, location: Folder, schema_name: str = DEFAULT_SCHEMA
    ):
        self._spark = location.spark
        self._database = quoted(database)
        self.location = location
        self._schema_name = schema_name

    @property
    def identity(self) -> str:
        return self.location.path

    def _identifier(self, name: TableName) -> str:
        return f"{self._database}.{quoted(name.table)}"

    def _files(self, name: TableName) -> ResettableFolder:
        return ResettableFolder(self.location / escape_path_segment(name.table))

    def tables(self) -> list[TableName]:
        rows = self._spark.sql(f"SHOW TABLES IN {self._database}").collect()
        return [
            TableName(self._schema_name, row.tableName)
            for row in rows
            if not row.isTemporary
        ]

    def has_table(self, name: TableName) -> bool:
        return self._spark.catalog.tableExists(self._identifier(name))

    def read(self, name: TableName) -> DataFrame:
        return self._spark.table(self._identifier(name))

    def create_if_missing(self, name: TableName, schema: StructType) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {sql_string_literal(self.location.uri)}"
        )
        if not self.has_table(name):
            table = self._identifier(name)
            location = sql_string_literal(self._files(name).find_or_create().uri)
            self._spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
            )

    def is_empty(self, name: TableName) -> bool:
        return self.read(name).isEmpty()

    def append(self, name: TableName, df: DataFrame) -> None:
        df.selectExpr(*map(quoted, self.read(name).columns)).write.insertInto(
            self._identifier(name)
        )

    def clear(self, name: TableName) -> None:
        """Truncate the table by pointing it at an empty folder, a single operation regardless of file count."""
        location = sql_string_literal(self._files(name).renew().uri)
        self._spark.sql(f"ALTER TABLE {self._identifier(name)} SET LOCATION {location}")

    def leftovers(self, name: TableName) -> list[Folder]:
        """Return folders written by another process and orphaned by truncation. They are safe to delete."""
        return self._files(name).leftovers()
