"""Shared helpers for the load jobs: sources backed by the data folder and tasks with isolated targets."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.names import TableName, sql_string_literal
from quayside.plans.full_load import LoadTask
from quayside.plans.mapping import TableMapping
from quayside.plans.target import Target
from quayside.sources.base import DEFAULT_SCHEMA, Source
from quayside.sources.parquet_folder import ParquetFolder
from quayside.storage.folders import Folder
from quayside.storage.scratch import scratch_folder
from quayside.storage.tables import union_all
from quayside.vocabulary import BASE_FOLDER

MAPPING_FILE = "mapping.json"


def qualify_table_name(table: str) -> TableName:
    return TableName(DEFAULT_SCHEMA, table)


def create_source(
    spark: SparkSession, data_dir: str, *tables: str, **aliases: str
) -> ParquetFolder:
    """Create a source from tables in `data_dir`. Pass `table="file"` to expose a file under another table name."""
    return ParquetFolder(
        Folder(spark, data_dir), {**dict(zip(tables, tables)), **aliases}
    )


def create_target(spark: SparkSession) -> Target:
    return Target(scratch_folder(spark, "target") / BASE_FOLDER)


def create_deployment(spark: SparkSession, mapping: TableMapping) -> Folder:
    """Create a deployment folder containing the mapping file. The target belongs in its `BASE_FOLDER` subfolder."""
    deployment_dir = scratch_folder(spark, "deployment")
    deployment_dir.write_text(MAPPING_FILE, mapping.text)
    return deployment_dir


def create_task(
    spark: SparkSession,
    source: Source,
    mapping: TableMapping | None = None,
    **options: Any,
) -> LoadTask:
    """Create a load task in a new deployment. The default mapping has one include rule per source table."""
    deployment_dir = create_deployment(
        spark, mapping or TableMapping.of(*[name.table for name in source.tables()])
    )
    return LoadTask(
        source,
        TableMapping.read(spark, (deployment_dir / MAPPING_FILE).path),
        Target(deployment_dir / BASE_FOLDER),
        **options,
    )


def run_to_success(task: LoadTask, **run_options: Any) -> Target:
    """Run the task, raise unless every table loads, and return a freshly opened target."""
    task.run(**run_options).raise_unless_succeeded()
    return Target(task.target.folder)


def union_by_table(dfs: Mapping[TableName, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `table_name` column that identifies each row's table."""
    return union_all(
        [
            df.selectExpr(f"{sql_string_literal(name.table)} AS table_name", "*")
            for name, df in dfs.items()
        ]
    )
