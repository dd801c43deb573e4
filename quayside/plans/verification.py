"""Reconcile a task's target tables against the source and reload those that do not match."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quayside.functions.names import TableName, normalize_schema
from quayside.operators.reconcile import compare_totals
from quayside.plans.full_load import LoadTask
from quayside.session import run_concurrently, create_small_df

REPORT_SCHEMA = "schema_name string, table_name string, source_rows bigint, target_rows bigint, verdict string"


def verify_copies(task: LoadTask) -> DataFrame:
    """Return a `verdict` for each selected table: matches, rows_differ, columns_differ, unreadable or no_copy.

    Source and target are each read once. The Spark tasks emit only row counts and order-independent checksums.
    """
    spark = task.target.folder.spark

    def verify_table(name: TableName) -> dict[str, Any]:
        return {
            "schema_name": name.schema,
            "table_name": name.table,
            **_compare_table(task, name),
        }

    tables = task.mapping.select(task.source.tables())
    return create_small_df(
        spark,
        run_concurrently(spark, verify_table, tables, task.concurrent_tables),
        REPORT_SCHEMA,
    )


def repair_copies(task: LoadTask) -> DataFrame:
    """Verify a completed load, reload only the mismatched tables and return the report with a `reloaded` column."""
    report_df = verify_copies(task).selectExpr("*", "verdict != 'matches' AS reloaded")
    if mismatched_tables := [
        TableName(row.schema_name, row.table_name)
        for row in report_df.collect()
        if row.reloaded
    ]:
        task.reload_tables(mismatched_tables).raise_unless_succeeded()
    return report_df


def _compare_table(task: LoadTask, name: TableName) -> dict[str, Any]:
    timestamp_columns = [task.stamp_column] if task.stamp_column else []
    source_df = task.transformed(task.source.read(name)).drop(*timestamp_columns)
    if not task.target.table(name).exists():
        return {
            "source_rows": source_df.count(),
            "target_rows": 0,
            "verdict": "no_copy",
        }
    try:
        return _compare_rows(source_df, task.target.read(name).drop(*timestamp_columns))
    except (PySparkException, Py4JJavaError):
        # If the source is the unreadable side, this count also fails and the error propagates.
        return {
            "source_rows": compare_totals(source_df, source_df.limit(0))
            .first()
            .source_rows,
            "verdict": "unreadable",
        }


def _compare_rows(source_df: DataFrame, target_df: DataFrame) -> dict[str, Any]:
    if normalize_schema(source_df.schema) != normalize_schema(target_df.schema):
        return {
            "source_rows": source_df.count(),
            "target_rows": target_df.count(),
            "verdict": "columns_differ",
        }
    totals = compare_totals(source_df, target_df).first()
    verdict = "matches" if totals.matches else "rows_differ"
    return {
        "source_rows": totals.source_rows,
        "target_rows": totals.target_rows,
        "verdict": verdict,
    }
