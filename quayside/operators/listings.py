"""Reports built from an object listing of the target buckets.

`objects` has bucket_name, object_key, size_bytes, modified_at, and the task_id and run_no tags of
the run that wrote the object. The listing may contain duplicates. Data is stored at `BASE/SCHEMA/TABLE/FILE`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract, when

from quayside.operators.skew import HotKeys, get_max_row_per_key
from quayside.operators.task_logs import EVENT_ORDER
from quayside.operators.windows import RangePartitionedWindow, preceding_sum
from quayside.vocabulary import BASE_FOLDER, MARKER_FILE

OBJECT_KEYS = ["bucket_name", "object_key"]
TASK_TABLE_KEYS = ["task_id", "schema_name", "table_name"]

# Maximum number of keys that object stores accept in one delete request.
DELETE_BATCH_SIZE = 1000


def compute_folder_totals(
    objects: DataFrame, base_folder: str = BASE_FOLDER
) -> DataFrame:
    """Compute non-recursive object and byte totals for each folder at or below the base folder."""
    return (
        objects.filter(col("object_key").startswith(f"{base_folder}/"))
        .select(*OBJECT_KEYS, "size_bytes", "modified_at")
        .distinct()
        .groupBy(
            "bucket_name", regexp_extract("object_key", "(?s).*/", 0).alias("folder")
        )
        .agg(
            expr("count(1) AS object_count"),
            expr("count_if(size_bytes = 0) AS empty_objects"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("max(size_bytes) AS largest_bytes"),
            expr("max(modified_at) AS newest_at"),
        )
    )


def probe_buckets(
    tasks: DataFrame, objects: DataFrame, base_folder: str = BASE_FOLDER
) -> DataFrame:
    """Report whether each target bucket's base folder exists and has data, and the marker to create if it is missing."""
    bucket_status = (
        objects.withColumn("inside", col("object_key").startswith(f"{base_folder}/"))
        .groupBy("bucket_name")
        .agg(
            expr("bool_or(inside) AS any_inside"),
            expr("bool_or(inside AND size_bytes > 0) AS any_data"),
        )
    )
    return (
        tasks.selectExpr("target_bucket AS bucket_name")
        .distinct()
        .join(bucket_status, "bucket_name", "left")
        .selectExpr(
            "bucket_name",
            "any_inside IS NOT NULL AS bucket_listed",
            "any_inside IS TRUE AS folder_exists",
            "any_data IS TRUE AS has_data",
        )
        .withColumn(
            "marker_key", when(~col("folder_exists"), f"{base_folder}/{MARKER_FILE}")
        )
    )


def build_delete_batches(
    objects: DataFrame, batch_size: int = DELETE_BATCH_SIZE
) -> DataFrame:
    """Split each bucket's keys, in byte order, into delete batches. Only the last batch may be partial."""
    key_window = RangePartitionedWindow(objects, ["bucket_name"], ["object_key"])
    batches = (
        key_window.with_earlier(
            key_window.distinct(objects.select(*OBJECT_KEYS, "size_bytes")),
            before=preceding_sum(lit(1)),
        )
        .groupBy(
            "bucket_name",
            expr(f"int(coalesce(before, 0) DIV {batch_size} + 1) AS batch_no"),
        )
        .agg(
            expr("count(1) AS object_count"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("min(object_key) AS first_key"),
            expr("max(object_key) AS last_key"),
            expr("sort_array(collect_list(object_key)) AS object_keys"),
        )
    )
    # Join on the last key as well as the bucket to avoid skew from large buckets.
    last_keys = objects.groupBy("bucket_name").agg(
        expr("max(object_key) AS last_key"), expr("true AS is_end")
    )
    return batches.join(last_keys, ["bucket_name", "last_key"], "left").selectExpr(
        *batches.columns, "is_end IS TRUE AS is_last"
    )


def get_data_files(objects: DataFrame, base_folder: str = BASE_FOLDER) -> DataFrame:
    """Return the distinct tagged objects at `BASE/SCHEMA/TABLE/FILE`, with schema_name and table_name."""
    return (
        objects.filter(col("object_key").startswith(f"{base_folder}/"))
        .filter("task_id IS NOT NULL AND run_no IS NOT NULL")
        .select(*OBJECT_KEYS, "task_id", "run_no", "size_bytes")
        .distinct()
        .withColumn(
            "steps", expr(f"split(substring(object_key, {len(base_folder) + 2}), '/')")
        )
        .filter("size(steps) = 3")
        .selectExpr(
            *OBJECT_KEYS,
            "task_id",
            "run_no",
            "size_bytes",
            "get(steps, 0) schema_name",
            "get(steps, 1) table_name",
        )
    )


def resolve_live_copies(
    events: DataFrame, objects: DataFrame, base_folder: str = BASE_FOLDER
) -> DataFrame:
    """Return the copy that readers should use for each task and table: the latest load, unless since cleared.

    Later failed attempts don't supersede it; they are counted in `errors_since`.
    """
    outcomes = events.filter("table_state IN ('loaded', 'cleared')")
    outcomes = outcomes.select(
        *TASK_TABLE_KEYS, *EVENT_ORDER, "table_state", "run_no", "rows_loaded"
    )
    live_copies = get_max_row_per_key(outcomes, TASK_TABLE_KEYS, EVENT_ORDER).filter(
        "table_state = 'loaded'"
    )
    errors = events.filter("table_state = 'errored'").selectExpr(
        *TASK_TABLE_KEYS, "struct(event_at, event_id) AS error"
    )
    later_errors = (
        HotKeys(errors, TASK_TABLE_KEYS)
        .join(errors.distinct(), live_copies, TASK_TABLE_KEYS)
        .filter("error > struct(event_at, event_id)")
        .groupBy(*TASK_TABLE_KEYS)
        .agg(expr("count(1) AS errors_since"))
    )
    file_totals = (
        get_data_files(objects, base_folder)
        .groupBy(*TASK_TABLE_KEYS, "run_no")
        .agg(expr("count(1) AS file_count"), expr("sum(size_bytes) AS total_bytes"))
    )
    return (
        live_copies.join(later_errors, TASK_TABLE_KEYS, "left")
        .join(file_totals, [*TASK_TABLE_KEYS, "run_no"], "left")
        .selectExpr(
            *TASK_TABLE_KEYS,
            "run_no",
            "event_at AS loaded_at",
            "rows_loaded",
            *[
                f"coalesce({metric}, 0) AS {metric}"
                for metric in ("errors_since", "file_count", "total_bytes")
            ],
        )
    )


def find_orphaned_files(
    objects: DataFrame, events: DataFrame, base_folder: str = BASE_FOLDER
) -> DataFrame:
    """Find the files of table copies that were cleared, or superseded by a later run's completed load.

    A file is never returned if its later runs all failed or are still in progress, since it may be live.
    """
    latest_runs = (
        events.filter("table_state IN ('loaded', 'cleared')")
        .groupBy(*TASK_TABLE_KEYS)
        .agg(
            expr("max(run_no) FILTER (WHERE table_state = 'cleared') AS cleared_run"),
            expr("max(run_no) FILTER (WHERE table_state = 'loaded') AS loaded_run"),
        )
    )
    return (
        HotKeys(objects, ["task_id"])
        .join(get_data_files(objects, base_folder), latest_runs, TASK_TABLE_KEYS)
        .filter("cleared_run >= run_no OR loaded_run > run_no")
        .selectExpr(
            *OBJECT_KEYS,
            "task_id",
            "run_no",
            "size_bytes",
            "IF(cleared_run >= run_no, 'cleared', 'replaced') AS reason",
        )
    )
