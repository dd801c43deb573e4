"""Jobs that create, seed and truncate the source employee table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.operators.staging import convert_rows
from quayside.plans.seeding import BatchTable, set_up_from_text, set_up_table
from quayside.queries.inputs import (
    EMPLOYEE_DEFINITION,
    EMPLOYEES,
    FIRST_RUN_AT,
    SECOND_RUN_AT,
    read_table,
    read_tables,
)
from quayside.session import create_small_df
from quayside.sources.catalog import CatalogDatabase
from quayside.storage.scratch import scratch_database, scratch_folder


def _create_scratch_database(spark: SparkSession) -> CatalogDatabase:
    return CatalogDatabase(*scratch_database(spark, "source"))


def source_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the employee table and seed it from the valid staged text rows; a second setup is a no-op."""
    database = _create_scratch_database(spark)
    staged_df = read_table(spark, data_dir, "staged_rows")
    for run_at in (FIRST_RUN_AT, SECOND_RUN_AT):
        set_up_from_text(
            database, EMPLOYEES, EMPLOYEE_DEFINITION, staged_df, "src_dts", run_at
        )
    return database.read(EMPLOYEES)


def convert_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged text rows to the employee schema and report the columns that fail conversion."""
    return convert_rows(
        read_table(spark, data_dir, "staged_rows"), EMPLOYEE_DEFINITION
    ).drop("as_sent")


def batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each staged batch atomically and count the rows stored per batch."""
    table = BatchTable(scratch_folder(spark, "batches"), EMPLOYEE_DEFINITION)
    batches_df = table.insert(read_table(spark, data_dir, "staged_rows"))
    row_counts_df = (
        table.rows().groupBy("batch_id").agg(expr("count(1) AS rows_in_table"))
    )
    return batches_df.join(row_counts_df, "batch_id", "left").fillna(0, "rows_in_table")


def clear_source_and_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the employee table, seed it again (a no-op), then truncate and reseed it; report each stage."""
    database = _create_scratch_database(spark)
    older_df, newer_df = read_tables(spark, data_dir, "raw_src", "raw_src_next")

    def collect_stage_metrics(stage: str) -> dict[str, Any]:
        df = database.read(EMPLOYEES)
        stats = (
            df.selectExpr("count(1) AS row_count", "max(src_dts) AS newest_dts")
            .first()
            .asDict()
        )
        exists = database.has_table(EMPLOYEES)
        return {
            "stage": stage,
            "table_exists": exists,
            "column_count": len(df.columns),
            **stats,
        }

    def seed_and_measure(stage: str, seed_df: DataFrame) -> dict[str, Any]:
        set_up_table(database, EMPLOYEES, EMPLOYEE_DEFINITION, seed_df)
        return collect_stage_metrics(stage)

    metrics = [seed_and_measure("filled", older_df), seed_and_measure("kept", newer_df)]
    database.clear(EMPLOYEES)
    metrics += [
        collect_stage_metrics("cleared"),
        seed_and_measure("refilled", newer_df),
    ]
    schema = "stage string, table_exists boolean, column_count int, row_count bigint, newest_dts timestamp_ntz"
    return create_small_df(spark, metrics, schema)
