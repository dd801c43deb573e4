"""Jobs that validate landed CSV files and load them, or full table snapshots, into typed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from quayside.operators.landed import audit_files, infer_columns, get_rejected_records
from quayside.plans.upserts import UpsertTable
from quayside.plans.warehouse import WarehouseTable, compact_files
from quayside.queries.inputs import EMPLOYEE_COLUMNS, read_table, read_tables
from quayside.storage.scratch import scratch_folder
from quayside.storage.tables import StoredTable

# File cutoff time for each nightly run; the last two runs have no cutoff.
APPEND_CUTOFFS = (datetime(2024, 6, 2), datetime(2024, 6, 3), None, None)


def warehouse_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse employee table with the valid landed records and quarantine the rest."""
    table = WarehouseTable(scratch_folder(spark, "warehouse"), EMPLOYEE_COLUMNS)
    table.adopt(read_table(spark, data_dir, "raw_src"))
    table.replace(read_table(spark, data_dir, "landed_files"))
    return table.rows().select(*EMPLOYEE_COLUMNS.names)


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed file exactly once across four runs, and report its row count and latest timestamp."""
    folder = scratch_folder(spark, "warehouse")
    files_df = read_table(spark, data_dir, "landed_files")
    for cutoff in APPEND_CUTOFFS:
        WarehouseTable(folder, EMPLOYEE_COLUMNS).append_new(files_df, cutoff)
    by_file = (
        WarehouseTable(folder, EMPLOYEE_COLUMNS).rows().groupBy("object_key", "run_no")
    )
    return by_file.agg(
        expr("count(1) AS row_count"), expr("max(src_dts) AS newest_dts")
    )


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both employee snapshots into one table, keeping the latest row for each employee."""
    tie_breakers = [
        "emp_date",
        "emp_name",
        "age",
        "gender",
        "emp_location",
        "dept_code",
    ]
    table = UpsertTable(
        scratch_folder(spark, "warehouse"), "empid", "src_dts", tie_breakers
    )
    for delivery_no, snapshot_df in enumerate(
        read_tables(spark, data_dir, "raw_src", "raw_src_next"), start=1
    ):
        table.merge(snapshot_df, delivery_no)
    return table.rows().select(*EMPLOYEE_COLUMNS.names, "dept_code", "delivery_no")


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed object's size, whether it is a complete CSV file and which file it duplicates, if any."""
    return audit_files(read_table(spark, data_dir, "landed_files"))


def landed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected landed records to a quarantine table with their location, rejection reason and raw text."""
    quarantine = StoredTable(scratch_folder(spark, "quarantine"))
    quarantine.replace(
        get_rejected_records(
            read_table(spark, data_dir, "landed_files"), EMPLOYEE_COLUMNS
        )
    )
    return quarantine.read()


def landed_schema_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed files, using all values to determine the column types."""
    return infer_columns(read_table(spark, data_dir, "landed_files"))


def landed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into one typed Parquet table, skipping duplicate files."""
    table = StoredTable(scratch_folder(spark, "compacted"))
    schema = StructType([*EMPLOYEE_COLUMNS, StructField("dept_code", StringType())])
    compact_files(read_table(spark, data_dir, "landed_files"), schema, table)
    return table.read()
