"""Jobs that analyze the object listing of all target buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import listings
from quayside.plans.clearing import write_delete_list
from quayside.queries.inputs import read_table, read_tables
from quayside.storage.scratch import scratch_folder
from quayside.storage.tables import StoredTable


def target_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-folder totals for the load output under the base folder."""
    return listings.compute_folder_totals(read_table(spark, data_dir, "target_objects"))


def target_folder_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each task's bucket contains the base folder and any data."""
    return listings.probe_buckets(
        *read_tables(spark, data_dir, "load_tasks", "target_objects")
    )


def purge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch delete requests that would empty every bucket, and return a summary of each."""
    requests_df = write_delete_list(
        read_table(spark, data_dir, "target_objects"),
        scratch_folder(spark, "delete-list"),
    )
    return requests_df.drop("object_keys")


def live_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each task and table, identify the run that wrote the current copy and report its files."""
    return listings.resolve_live_copies(
        *read_tables(spark, data_dir, "table_events", "target_objects")
    )


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of files orphaned by overwritten or cleared loads that are safe to delete."""
    delete_list = StoredTable(scratch_folder(spark, "orphans"))
    delete_list.replace(
        listings.find_orphaned_files(
            *read_tables(spark, data_dir, "target_objects", "table_events")
        )
    )
    return delete_list.read()
