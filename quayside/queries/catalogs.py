"""Jobs that process schema scans of multiple source databases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from quayside.functions.stamps import stamp
from quayside.operators.scans import detect_schema_changes, get_published_columns
from quayside.plans.scan_catalog import ScanCatalog
from quayside.queries.inputs import read_table, read_tables
from quayside.storage.scratch import scratch_folder
from quayside.storage.tables import StoredTable

FIRST_CRAWL_AT = datetime(2024, 4, 1)


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each crawler against the latest source scans and store the columns it publishes."""
    catalog = StoredTable(scratch_folder(spark, "catalog"))
    catalog.replace(
        get_published_columns(
            *read_tables(spark, data_dir, "crawl_configs", "source_tables")
        )
    )
    return catalog.read()


def recrawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from the initial scans and merge in the later ones, deprecating dropped tables."""
    catalog = ScanCatalog(scratch_folder(spark, "catalog"))
    scans_df = read_table(spark, data_dir, "source_tables")
    is_initial_scan = col("scanned_at") < stamp(FIRST_CRAWL_AT)
    catalog.merge(scans_df.filter(is_initial_scan))
    catalog.merge(scans_df.filter(~is_initial_scan))
    column_names = array_join("table_columns.column_name", ",")
    return (
        catalog.tables().withColumn("column_names", column_names).drop("table_columns")
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and columns that were added, dropped or altered between consecutive scans."""
    return detect_schema_changes(read_table(spark, data_dir, "source_tables"))
