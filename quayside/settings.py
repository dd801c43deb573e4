"""Deployment settings: the source, mapping, target and optional sections."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from quayside.errors import SettingsError
from quayside.functions.names import TableName
from quayside.session import MAX_CONCURRENT_JOBS
from quayside.sources.base import DEFAULT_SCHEMA, Source
from quayside.sources.catalog import CatalogDatabase
from quayside.sources.endpoint import WAREHOUSE_CREDENTIALS
from quayside.sources.jdbc import JdbcDatabase
from quayside.sources.parquet_folder import ParquetFolder
from quayside.storage.folders import Folder, read_text_file
from quayside.storage.formats import FORMATS, Csv, FileFormat


@dataclass(frozen=True)
class SeedSettings:
    """Settings for creating a source table and, if it is empty, seeding it from the Parquet path `rows`."""

    table: str
    rows: str
    stamp_column: str | None = None
    schema: str = DEFAULT_SCHEMA

    @property
    def name(self) -> TableName:
        return TableName(self.schema, self.table)


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for selecting source tables to register in the catalog, backed by copies in `folder`.

    `database` is the name of the source in the include and exclude patterns.
    """

    database: str
    catalog_db: str
    folder: str
    include_path: str = "%"
    exclusions: Sequence[str] = ()


@dataclass(frozen=True)
class Settings:
    """Top-level deployment settings. `mapping`, `target` and `state` are paths.

    `source` holds the source `kind` and its arguments. `warehouse` holds `JdbcDatabase` arguments.
    """

    source: dict[str, Any] = field(repr=False)
    mapping: str
    target: str
    state: str
    file_format: str = "csv"
    rows_per_file: int | None = None
    null_token: str | None = None
    compression: str = "none"
    stamp_column: str | None = None
    concurrent_tables: int = MAX_CONCURRENT_JOBS
    withdraw_vanished: bool = False
    bookmark_column: str | dict[str, str] | None = None
    seed: SeedSettings | None = None
    crawl: CrawlSettings | None = None
    warehouse: dict[str, Any] | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise SettingsError(f"file_format must be one of {', '.join(FORMATS)}")
        if self.compression not in Csv.COMPRESSIONS:
            raise SettingsError(
                f"compression must be one of {', '.join(Csv.COMPRESSIONS)}"
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Settings:
        """Load settings from a JSON file whose keys match the fields of this class."""
        sections = {"seed": SeedSettings, "crawl": CrawlSettings}
        try:
            config = json.loads(read_text_file(spark, path))
            return cls(
                **config
                | {
                    key: model(**config[key])
                    for key, model in sections.items()
                    if key in config
                }
            )
        except (json.JSONDecodeError, TypeError) as error:
            raise SettingsError(f"{path} can't be used: {error}") from error

    def open_format(self) -> FileFormat:
        if self.file_format == Csv.name:
            return Csv(self.rows_per_file, self.null_token, self.compression)
        return FORMATS[self.file_format](self.rows_per_file)

    def open_source(self, spark: SparkSession) -> Source:
        match self.source:
            case {"kind": "jdbc", "url": url, **arguments}:
                return JdbcDatabase(spark, url, **arguments)
            case {"kind": "parquet", "path": path, **arguments}:
                return ParquetFolder(Folder(spark, path), **arguments)
            case {"kind": "catalog", "database": database, "path": path, **arguments}:
                return CatalogDatabase(database, Folder(spark, path), **arguments)
        raise SettingsError(
            "a source is of kind jdbc (with url), parquet (path) or catalog (database and path)"
        )

    def open_warehouse(self, spark: SparkSession) -> JdbcDatabase | None:
        if self.warehouse is None:
            return None
        return JdbcDatabase(
            spark, **{"credentials": WAREHOUSE_CREDENTIALS, **self.warehouse}
        )
