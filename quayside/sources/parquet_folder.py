"""A source that reads a database export: a folder with one `NAME.parquet` per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.names import TableName
from quayside.operators.skew import repartition_if_small
from quayside.sources.base import DEFAULT_SCHEMA, Source
from quayside.storage.folders import Folder

SUFFIX = ".parquet"


class ParquetFolder(Source):
    """Exposes each `NAME.parquet` as a table or, if given, only the tables that `stored_as` maps to a NAME."""

    def __init__(
        self,
        folder: Folder,
        stored_as: Mapping[str, str] | None = None,
        schema_name: str = DEFAULT_SCHEMA,
    ):
        self._folder = folder
        self._stored_as = dict(stored_as or {})
        self._schema_name = schema_name

    @property
    def identity(self) -> str:
        return self._folder.path

    def tables(self) -> list[TableName]:
        tables = self._stored_as or [
            n.removesuffix(SUFFIX) for n in self._folder.names() if n.endswith(SUFFIX)
        ]
        return [TableName(self._schema_name, table) for table in tables]

    def read(self, name: TableName) -> DataFrame:
        location = self._folder / (self._stored_as.get(name.table, name.table) + SUFFIX)
        df = self._folder.spark.read.parquet(location.path)
        if not location.is_file():
            return df
        # Repartition a small single-file table; otherwise one core would serialise it and later read it back.
        return repartition_if_small(df, expr("_metadata.row_index DIV 64"))
