"""Jobs that reconcile copies of the employee table or profile it before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import profiling, reconcile
from quayside.operators.landed import get_valid_records
from quayside.queries.inputs import EMPLOYEE_COLUMNS, read_table, read_tables


def _read_source_and_landed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source_df, files_df = read_tables(spark, data_dir, "raw_src", "landed_files")
    return source_df, get_valid_records(files_df, EMPLOYEE_COLUMNS)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed data against the source using row counts and checksums per block of 1,000 IDs."""
    return reconcile.compare_id_blocks(
        *_read_source_and_landed(spark, data_dir), key="empid"
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that are missing, duplicated or modified in the landed data."""
    return reconcile.find_mismatched_rows(*_read_source_and_landed(spark, data_dir))


def narrow_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively narrow mismatches in the landed data to ID ranges, so only those ranges need reloading."""
    return reconcile.find_mismatched_ranges(
        *_read_source_and_landed(spark, data_dir), key="empid"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the employees that were inserted, deleted or updated between two full loads."""
    return reconcile.diff_by_key(
        *read_tables(spark, data_dir, "raw_src", "raw_src_next"), key="empid"
    )


def bookmark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between the older and newer snapshots that an incremental load would miss."""
    return reconcile.find_rows_missed_by_bookmark(
        *read_tables(spark, data_dir, "raw_src_next", "raw_src"), "src_dts"
    )


def sampled_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of the newer snapshot's rows missing from the older one, using a 10% sample."""
    return reconcile.estimate_missing_share(
        *read_tables(spark, data_dir, "raw_src_next", "raw_src")
    )


def approx_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ID boundaries that split the newer snapshot into 16 evenly sized partitions."""
    ranges_df = profiling.even_ranges(
        read_table(spark, data_dir, "raw_src_next"), "empid"
    )
    return ranges_df.withColumnRenamed("upper_bound", "upper_empid")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the newer snapshot's columns: nulls, string lengths and approximate distinct counts."""
    return profiling.column_profile(read_table(spark, data_dir, "raw_src_next"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would skew a read or output partition if a load were partitioned by their column."""
    candidate_columns = ["empid", "emp_location", "emp_date", "dept_code"]
    return profiling.frequent_values(
        read_table(spark, data_dir, "raw_src_next"), candidate_columns
    )
