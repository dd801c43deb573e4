"""Register copies of a source's tables in the Spark catalog so that they can be queried by name."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.errors import WriteConflictError
from quayside.functions.names import (
    TableName,
    normalize_schema,
    quoted,
    schema_from_json,
    sql_string_literal,
)
from quayside.functions.patterns import name_matches
from quayside.plans.target import Target
from quayside.session import run_concurrently
from quayside.sources.base import DEFAULT_SCHEMA, Source
from quayside.storage.folders import Folder
from quayside.storage.formats import PARQUET
from quayside.storage.tables import Load

# Table properties: the load that backs a catalog table, and a flag for tables the crawl no longer finds.
LOAD_PROPERTY = "quayside.load"
DEPRECATED_PROPERTY = "quayside.deprecated"


def catalog_name(name: TableName) -> str:
    """Return a table's catalog name, which can't preserve a schema qualifier, case or punctuation.

    If any of these would be lost, a hash suffix prevents name collisions.
    """
    if name.schema == DEFAULT_SCHEMA and re.fullmatch("[a-z0-9_]+", name.table):
        return name.table
    digest = hashlib.sha256("\0".join(name).encode()).hexdigest()[:8]
    return re.sub("[^a-z0-9_]", "_", f"{name.schema}_{name.table}_{digest}".lower())


@dataclass(frozen=True)
class Crawler:
    """Registers a source's tables in the Spark database `catalog_db`, backed by copies in `target`.

    A table is included if `DATABASE/TABLE` matches `include_path` and none of `exclusions`.
    """

    catalog_db: str
    target: Target
    include_path: str
    exclusions: Sequence[str] = ()

    def identifier(self, table: str) -> str:
        return f"{quoted(self.catalog_db)}.{quoted(table)}"

    def registered(self) -> list[str]:
        table_rows = self._sql(f"SHOW TABLES IN {quoted(self.catalog_db)}").collect()
        return [row.tableName for row in table_rows if not row.isTemporary]

    def crawl(
        self, database: str, source: Source, refresh: bool = False
    ) -> dict[str, str]:
        """Sync the catalog and return each table's outcome: created, updated, unchanged or deprecated.

        A table with an unchanged schema is reloaded only if `refresh` is set. New files are written first
        and old files discarded last, so after a failure a table has either its old or its new rows.
        """
        db_location = sql_string_literal((self.target.folder / "_catalog").uri)
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.catalog_db)} LOCATION {db_location}"
        )
        registered = set(self.registered())
        selected = {
            catalog_name(name): name
            for name in source.tables()
            if self._takes(f"{database}/{name.table}")
        }
        outcomes = run_concurrently(
            self.target.folder.spark,
            lambda table: self._publish(
                source, selected[table], table in registered, refresh
            ),
            selected,
        )
        missing_tables = (
            registered & set(map(catalog_name, self.target.tables()))
        ) - set(selected)
        for table in missing_tables:
            self._sql(
                f"ALTER TABLE {self.identifier(table)} SET TBLPROPERTIES ('{DEPRECATED_PROPERTY}' = 'true')"
            )
        return {
            **dict(zip(selected, outcomes)),
            **dict.fromkeys(missing_tables, "deprecated"),
        }

    def is_deprecated(self, table: str) -> bool:
        return DEPRECATED_PROPERTY in self._properties(table)

    def _properties(self, table: str) -> dict[str, str]:
        return dict(self._sql(f"SHOW TBLPROPERTIES {self.identifier(table)}").collect())

    def _sql(self, statement: str) -> DataFrame:
        return self.target.folder.spark.sql(statement)

    def _takes(self, path: str) -> bool:
        return name_matches(path, self.include_path) and not any(
            name_matches(path, p) for p in self.exclusions
        )

    def _publish(
        self, source: Source, name: TableName, is_registered: bool, refresh: bool
    ) -> str:
        table = catalog_name(name)
        stored_table = self.target.table(name, PARQUET)
        properties = self._properties(table) if is_registered else {}
        if is_registered and LOAD_PROPERTY not in properties:
            raise WriteConflictError(
                f"{self.identifier(table)} exists and wasn't registered by a crawler"
            )
        version = stored_table.version()
        if (
            refresh
            or not version.loads
            or not version.loads[0].has_schema(source.schema(name))
        ):
            with source.opened(name) as source_df:
                load = stored_table.stage(version, source_df)
        else:
            [load] = version.loads
            if (
                properties.get(LOAD_PROPERTY) == load.folder
                and DEPRECATED_PROPERTY not in properties
            ):
                return "unchanged"
        if is_registered:
            self._update(table, load, stored_table.location(load))
        else:
            self._create(
                table, schema_from_json(load.schema_json), stored_table.location(load)
            )
        if load not in version.loads:
            stored_table.commit(version, [load])
            stored_table.discard_leftovers()
        return "updated" if is_registered else "created"

    def _create(self, table: str, schema: StructType, location: Folder) -> None:
        self._sql(
            f"""CREATE TABLE {self.identifier(table)} ({schema.toDDL()}) USING parquet
                LOCATION {sql_string_literal(location.uri)} TBLPROPERTIES ('{LOAD_PROPERTY}' = '{location.name}')"""
        )

    def _update(self, table: str, load: Load, location: Folder) -> None:
        identifier = self.identifier(table)
        new_schema = schema_from_json(load.schema_json)
        old_schema = normalize_schema(location.spark.table(identifier).schema)
        if new_schema[: len(old_schema)] != old_schema:
            self._redefine(table, old_schema, new_schema, location)
            return
        # Clear the load property first, so that an interrupted update is never mistaken for the previous state.
        self._sql(
            f"ALTER TABLE {identifier} SET TBLPROPERTIES ('{LOAD_PROPERTY}' = '')"
        )
        self._sql(
            f"ALTER TABLE {identifier} SET LOCATION {sql_string_literal(location.uri)}"
        )
        if added_fields := new_schema[len(old_schema) :]:
            self._sql(f"ALTER TABLE {identifier} ADD COLUMNS ({added_fields.toDDL()})")
        self._sql(
            f"ALTER TABLE {identifier} UNSET TBLPROPERTIES IF EXISTS ('{DEPRECATED_PROPERTY}')"
        )
        self._sql(
            f"ALTER TABLE {identifier} SET TBLPROPERTIES ('{LOAD_PROPERTY}' = '{location.name}')"
        )

    def _redefine(
        self,
        table: str,
        old_schema: StructType,
        new_schema: StructType,
        location: Folder,
    ) -> None:
        """Recreate the table, as Spark can't drop or retype a column in place. It is external, so no files are deleted."""
        details = {
            row[0]: row[1]
            for row in self._sql(
                f"DESCRIBE EXTENDED {self.identifier(table)}"
            ).collect()
        }
        self._sql(f"DROP TABLE {self.identifier(table)}")
        try:
            self._create(table, new_schema, location)
        except Exception:
            self._create(table, old_schema, Folder(location.spark, details["Location"]))
            raise
