"""Schemas and readers for the jobs' input tables, each stored as `NAME.parquet` in the data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from quayside.functions.names import TableName, normalize_schema
from quayside.sources.base import DEFAULT_SCHEMA

# Schema of the employee table as declared in the source database.
EMPLOYEE_DEFINITION = StructType(
    [
        StructField("empid", LongType()),
        StructField("emp_name", VarcharType(50)),
        StructField("age", IntegerType()),
        StructField("gender", VarcharType(10)),
        StructField("emp_location", VarcharType(50)),
        StructField("emp_date", DateType()),
        StructField("src_dts", TimestampNTZType()),
    ]
)
EMPLOYEE_COLUMNS = normalize_schema(EMPLOYEE_DEFINITION)
EMPLOYEES = TableName(DEFAULT_SCHEMA, "raw_src")

# Fixed start times keep the results deterministic for jobs that add a load timestamp.
FIRST_RUN_AT = datetime(2023, 6, 16)
SECOND_RUN_AT = datetime(2023, 6, 17)

_EMPLOYEE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EMPLOYEE_COLUMNS
)

SCHEMAS = {
    "raw_src": _EMPLOYEE_DDL,
    "raw_src_next": f"{_EMPLOYEE_DDL}, dept_code string",
    "staged_rows": "batch_id bigint, row_no int, "
    + ", ".join(f"{name} string" for name in EMPLOYEE_COLUMNS.names),
    "landed_files": "object_key string, modified_at timestamp_ntz, file_text string",
    "source_tables": """
        source_id bigint, scanned_at timestamp_ntz, db_name string, schema_name string, table_name string,
        row_estimate bigint,
        table_columns array<struct<column_name: string, data_type: string, max_length: int, is_nullable: boolean>>""",
    "crawl_configs": "crawler_name string, catalog_db string, include_path string, exclusions array<string>",
    "load_tasks": """
        task_id bigint, revision int, saved_at timestamp_ntz, source_id bigint, target_bucket string,
        instance_name string, table_mappings string""",
    "task_polls": """
        task_id bigint, run_no int, polled_at timestamp_ntz, task_status string, stop_reason string,
        task_stats struct<progress_percent: int, tables_loaded: int, tables_loading: int,
                          tables_queued: int, tables_errored: int>""",
    "table_events": """
        event_id bigint, task_id bigint, run_no int, schema_name string, table_name string,
        event_at timestamp_ntz, table_state string, rows_loaded bigint, error_text string""",
    "target_objects": """
        bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz,
        task_id bigint, run_no int""",
    "run_states": "deployment_id bigint, state_json string",
    "state_updates": """
        update_id bigint, deployment_id bigint, updated_at timestamp_ntz, resource_type string,
        entries array<struct<entry_key: string, entry_value: string>>""",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema in `SCHEMAS`, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
