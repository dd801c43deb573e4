"""Jobs that load tables to files and return the results as read back from the target."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from quayside.errors import LoadFailedError, InvalidStartTypeError
from quayside.functions.names import TableName
from quayside.functions.stamps import format_year_month
from quayside.operators.profiling import table_figures
from quayside.plans.clearing import clear_target
from quayside.plans.full_load import StopCondition
from quayside.plans.incremental import IncrementalLoad
from quayside.plans.ingestion import SUCCESS, Ingestion
from quayside.plans.mapping import TableMapping
from quayside.plans.target import Target
from quayside.plans.verification import verify_copies
from quayside.queries.inputs import (
    EMPLOYEE_COLUMNS,
    EMPLOYEES,
    FIRST_RUN_AT,
    SECOND_RUN_AT,
    read_table,
    table_path,
)
from quayside.queries.workspace import (
    MAPPING_FILE,
    qualify_table_name,
    create_deployment,
    create_target,
    create_task,
    run_to_success,
    create_source,
    union_by_table,
)
from quayside.session import run_concurrently, create_small_df
from quayside.settings import SeedSettings, Settings
from quayside.storage.formats import PARQUET
from quayside.storage.scratch import scratch_database
from quayside.storage.statistics import get_partition_statistics
from quayside.vocabulary import BASE_FOLDER, START


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the employee table end to end twice; the second run must not reseed it or duplicate rows."""
    deployment_dir = create_deployment(spark, TableMapping.of(EMPLOYEES.table))
    database, location = scratch_database(spark, "source")
    settings = Settings(
        source={"kind": "catalog", "database": database, "path": location.path},
        seed=SeedSettings(
            EMPLOYEES.table, table_path(data_dir, "raw_src"), stamp_column="src_dts"
        ),
        mapping=(deployment_dir / MAPPING_FILE).path,
        target=(deployment_dir / BASE_FOLDER).path,
        state=(deployment_dir / "state").path,
    )
    for started_at in (FIRST_RUN_AT, SECOND_RUN_AT):
        if Ingestion(spark, settings).run(started_at=started_at) != SUCCESS:
            raise LoadFailedError(
                f"the ingestion of {started_at} failed; the log says why"
            )
    return Target(deployment_dir / BASE_FOLDER).read(EMPLOYEES)


def full_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load of the employee table to CSV. A second initial start is rejected with no effect."""
    task = create_task(spark, create_source(spark, data_dir, "raw_src"))
    task.target.prepare()
    target = run_to_success(task, start_type=START)
    with suppress(InvalidStartTypeError):
        task.run(START)
        raise LoadFailedError("a loaded target accepted another first start")
    return target.read(EMPLOYEES)


def full_load_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newer employee snapshot to Parquet and read it back using only the schema stored in the files."""
    task = create_task(
        spark,
        create_source(spark, data_dir, raw_src="raw_src_next"),
        file_format=PARQUET,
    )
    target_table = run_to_success(task).table(EMPLOYEES)
    return spark.read.parquet(
        *[target_table.location(load).path for load in target_table.version().loads]
    )


def reload_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a completed task after its source table has changed, overwriting the target table."""
    task = create_task(spark, create_source(spark, data_dir, "raw_src"))
    run_to_success(task)
    updated_source = create_source(spark, data_dir, raw_src="raw_src_next")
    return run_to_success(replace(task, source=updated_source)).read(EMPLOYEES)


def _stop_after_tables(count: int) -> StopCondition:
    return lambda run: run.counts["loaded"] >= count


def mapping_change_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables each run loaded, and which loads are live, when a task's mapping changes.

    The first two runs stop early. Adding a table to the mapping forces the second run to start over;
    only the third can resume.
    """
    task = create_task(
        spark,
        create_source(spark, data_dir, "customer", "orders", "raw_src"),
        concurrent_tables=1,
    )
    replace(task, mapping=TableMapping.of("customer", "orders")).run(
        stop_when=_stop_after_tables(1)
    )
    task.run(stop_when=_stop_after_tables(2))
    target = run_to_success(task)
    live_versions = [
        {"table_name": name.table, **target.table(name).version().notes}
        for name in target.tables()
    ]
    return (
        target.journal.events()
        .filter("table_state = 'loaded'")
        .join(
            create_small_df(
                spark, live_versions, "table_name string, loaded_in_run int"
            ),
            "table_name",
        )
        .selectExpr(
            "run_no",
            "table_name",
            "rows_loaded AS rows_written",
            "run_no <=> loaded_in_run AS is_live",
        )
    )


def clear_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two tables, reset the deployment and reload, reporting source and target row counts after each stage."""
    task = create_task(spark, create_source(spark, data_dir, "raw_src", "customer"))

    def collect_stage_metrics(stage: str) -> list[dict[str, Any]]:
        def get_table_metrics(name: TableName) -> dict[str, Any]:
            target_table = task.target.table(name)
            return {
                "stage": stage,
                "table_name": name.table,
                "source_rows": read_table(spark, data_dir, name.table).count(),
                "target_rows": (
                    target_table.read().count() if target_table.exists() else 0
                ),
                "has_files": target_table.has_files(),
            }

        return run_concurrently(spark, get_table_metrics, task.source.tables())

    run_to_success(task, start_type=START)
    metrics = collect_stage_metrics("loaded")
    clear_target(task.target)
    metrics += collect_stage_metrics("cleared")
    run_to_success(task, start_type=START)
    metrics += collect_stage_metrics("rerun")
    schema = "stage string, table_name string, source_rows bigint, target_rows bigint, has_files boolean"
    return create_small_df(spark, metrics, schema)


def _transform_employees(employees: DataFrame) -> DataFrame:
    site_expr = "nullif(trim(emp_location), '') AS site"
    return employees.selectExpr(
        "empid",
        "emp_name",
        "age",
        site_expr,
        "emp_date",
        "src_dts",
        "year(emp_date) AS emp_year",
    )


def transformed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees to Parquet, dropping `gender`, normalising the location to `site` and adding `emp_year`."""
    task = create_task(
        spark,
        create_source(spark, data_dir, "raw_src"),
        file_format=PARQUET,
        transform=_transform_employees,
    )
    return run_to_success(task).read(EMPLOYEES)


def stamped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables with the run's start time as a load timestamp, and summarise that column per table."""
    task = create_task(
        spark,
        create_source(spark, data_dir, "lineitem", "orders", "raw_src"),
        stamp_column="load_dts",
    )
    target = run_to_success(task, started_at=FIRST_RUN_AT)
    agg_exprs = [
        "count(load_dts) AS stamped_rows",
        "min(load_dts) AS min_load_dts",
        "max(load_dts) AS max_load_dts",
    ]
    stats_by_table = {
        name: table_figures(target.read(name), *agg_exprs) for name in target.tables()
    }
    return union_by_table(stats_by_table).drop("null_cells", "text_chars")


def long_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents and web pages through CSV, preserving their text exactly."""
    target = run_to_success(
        create_task(spark, create_source(spark, data_dir, "documents", "pages"))
    )
    columns_by_table = {
        "documents": ["doc_id", "source", "text"],
        "pages": ["page_id", "url", "html"],
    }
    text_dfs = {
        name: target.read(name).select(columns_by_table[name.table])
        for name in target.tables()
    }
    return union_by_table(
        {name: df.toDF("row_id", "origin", "body") for name, df in text_dfs.items()}
    )


def nested_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source scans to CSV with their column arrays as JSON, then read back and explode the arrays."""
    target = run_to_success(
        create_task(spark, create_source(spark, data_dir, "source_tables"))
    )
    key_columns = ["source_id", "scanned_at", "schema_name", "table_name"]
    return (
        target.read(qualify_table_name("source_tables"))
        .selectExpr(
            *key_columns,
            "array_size(table_columns) AS list_length",
            "posexplode_outer(table_columns)",
        )
        .selectExpr(*key_columns, "list_length", "pos + 1 AS ordinal", "col.*")
    )


def _with_timestamp_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "stamp_month", coalesce(format_year_month("src_dts"), lit("none"))
    )


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newer employee snapshot to Parquet partitioned by month, and report the stored file statistics."""
    source = create_source(spark, data_dir, raw_src="raw_src_next")
    task = create_task(
        spark,
        source,
        file_format=PARQUET,
        transform=_with_timestamp_month,
        partition_by=["stamp_month"],
    )
    columns = ["empid", "emp_date", "src_dts"]
    stats_df = get_partition_statistics(run_to_success(task).table(EMPLOYEES), columns)
    min_max_columns = [
        f"{bound}_{name}" for name in columns for bound in ("min", "max")
    ]
    return stats_df.selectExpr(
        "stamp_month",
        "row_count",
        "null_empid AS null_empids",
        *min_max_columns,
        "file_count",
    )


def bookmark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees incrementally in three runs: all rows, then rows after the bookmark, then no new rows."""
    target = create_target(spark)
    for snapshot_name in ("raw_src", "raw_src_next", "raw_src_next"):
        job = IncrementalLoad(
            target.table(EMPLOYEES, PARQUET), "src_dts", run_column="run_no"
        )
        if not job.run(read_table(spark, data_dir, snapshot_name)).succeeded:
            raise LoadFailedError(f"the incremental load of {snapshot_name} failed")
    return target.read(EMPLOYEES).select(*EMPLOYEE_COLUMNS.names, "dept_code", "run_no")


def verify_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four tables to CSV, then reconcile source and target using row counts and checksums."""
    task = create_task(
        spark, create_source(spark, data_dir, "raw_src", "orders", "events", "customer")
    )
    run_to_success(task)
    return verify_copies(task)
