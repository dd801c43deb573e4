"""Base interfaces for the sources and databases used by loads."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.functions.names import TableName

DEFAULT_SCHEMA = "dbo"


class Source(ABC):
    """A set of named tables."""

    @property
    @abstractmethod
    def identity(self) -> str:
        """An identifier for this database. It is stored with each run, so it must not contain credentials."""

    @abstractmethod
    def tables(self) -> list[TableName]:
        """Return the table names in load order."""

    @abstractmethod
    def read(self, name: TableName) -> DataFrame:
        """Read all rows of a table."""

    def read_for_increment(
        self, name: TableName, column: str, bookmark: str
    ) -> DataFrame:
        """Read all rows, optimised for an incremental load in which the caller filters on `column` > `bookmark`."""
        return self.read(name)

    def schema(self, name: TableName) -> StructType:
        return self.read(name).schema

    @contextmanager
    def opened(self, name: TableName) -> Iterator[DataFrame]:
        """Yield the DataFrame to load. It is valid only within the `with` block."""
        yield self.read(name)

    @property
    def secrets(self) -> list[str]:
        """Values that must be redacted from logs and run records."""
        return []


class Database(Source):
    """A writable source whose tables can be created, appended to and truncated."""

    @abstractmethod
    def create_if_missing(self, name: TableName, schema: StructType) -> None:
        """Create an empty table; do nothing if it already exists."""

    @abstractmethod
    def is_empty(self, name: TableName) -> bool:
        """Return whether the table has no rows."""

    @abstractmethod
    def append(self, name: TableName, df: DataFrame) -> None:
        """Insert the rows atomically, matching columns by name."""

    @abstractmethod
    def clear(self, name: TableName) -> None:
        """Truncate the table, keeping its definition."""


class DataFrameSource(Source):
    """A source that exposes DataFrames as named tables, for loading anything that Spark can read."""

    def __init__(
        self,
        identity: str,
        dfs: Mapping[str, DataFrame],
        schema_name: str = DEFAULT_SCHEMA,
    ):
        self._identity = identity
        self._frames = {TableName(schema_name, table): df for table, df in dfs.items()}

    @property
    def identity(self) -> str:
        return self._identity

    def tables(self) -> list[TableName]:
        return list(self._frames)

    def read(self, name: TableName) -> DataFrame:
        return self._frames[name]
