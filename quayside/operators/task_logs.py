"""Derive actions and reports from the logs of many copy tasks.

- `tasks_df`: one row per saved revision of a task's settings.
- `polls_df`: task statuses, polled repeatedly during a run.
- `events_df`: each table's state transitions within a run.

Results are unaffected by late, out-of-order or duplicate log records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, struct

from quayside.functions.stamps import whole_seconds_between
from quayside.operators.skew import HotKeys, get_max_row_per_key
from quayside.operators.windows import RangePartitionedWindow, as_of_join, preceding_max
from quayside.vocabulary import (
    ACTIVE_STATUSES,
    FINISHED_STOP_REASON,
    RELOAD,
    RESUME,
    START,
    TABLE_STATES,
)

REVISION_KEYS = ["task_id", "revision"]
RUN_KEYS = ["task_id", "run_no"]
RUN_TABLE_KEYS = [*RUN_KEYS, "schema_name", "table_name"]
EVENT_ORDER = ["event_at", "event_id"]
UNFINISHED_STATES = [state for state in TABLE_STATES if state != "loaded"]


def normalize_polls(polls_df: DataFrame) -> DataFrame:
    """Lowercase the status, default missing progress to 0, and add a `finished` flag."""
    return polls_df.selectExpr(
        *RUN_KEYS,
        "polled_at",
        "lower(task_status) AS task_status",
        f"lower(task_status) = 'stopped' AND contains(coalesce(stop_reason, ''), '{FINISHED_STOP_REASON}') AS finished",
        "coalesce(task_stats.progress_percent, 0) AS progress_percent",
        "task_stats",
    )


def derive_next_start_types(polls_df: DataFrame) -> DataFrame:
    """Return each polled task's latest run and status, and the resulting next start type."""
    statuses_df = normalize_polls(polls_df).drop("progress_percent", "task_stats")
    return get_max_row_per_key(
        statuses_df, ["task_id"], ["run_no", "polled_at"]
    ).selectExpr(
        *RUN_KEYS,
        "task_status",
        f"""CASE WHEN finished THEN '{RELOAD}'
                 WHEN task_status = 'stopped' THEN '{RESUME}'
                 WHEN task_status != 'running' THEN '{START}' END AS start_type""",
    )


def choose_start_types(tasks_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return every task's next start type, or null if it is running. A task that never ran has status `ready`."""
    return (
        tasks_df.select("task_id")
        .distinct()
        .join(derive_next_start_types(polls_df), "task_id", "left")
        .selectExpr(
            "task_id",
            "run_no AS last_run_no",
            "coalesce(task_status, 'ready') AS last_status",
            f"IF(run_no IS NULL, '{START}', start_type) AS start_type",
        )
    )


def plan_revision_actions(tasks_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return each revision's action (create, keep, modify, recreate) and whether to stop the task first.

    A mapping change can be applied in place; changing the source, target or instance requires recreating the task.
    """
    window = RangePartitionedWindow(tasks_df, ["task_id"], ["revision"])
    settings_df = tasks_df.selectExpr(
        *REVISION_KEYS,
        "struct(source_id, target_bucket, instance_name) AS ends",
        "table_mappings",
    )
    previous_revision = preceding_max(struct("revision", "ends", "table_mappings"))
    actions_df = window.with_earlier(
        window.distinct(settings_df), stored=previous_revision
    ).selectExpr(
        *REVISION_KEYS,
        """CASE WHEN stored IS NULL THEN 'create'
                WHEN ends != stored.ends THEN 'recreate'
                WHEN table_mappings <=> stored.table_mappings THEN 'keep'
                ELSE 'modify' END AS action""",
    )
    revisions_df = tasks_df.select(*REVISION_KEYS, "saved_at").distinct()
    poll_cols = {"run_no": col("run_no"), "status_then": lower("task_status")}
    statuses_df = as_of_join(
        revisions_df, polls_df, ["task_id"], "saved_at", "polled_at", **poll_cols
    )
    return actions_df.join(statuses_df, REVISION_KEYS).selectExpr(
        *REVISION_KEYS,
        "action",
        "status_then",
        f"(action IN ('recreate', 'modify') AND status_then IN {ACTIVE_STATUSES}) IS TRUE AS stop_first",
    )


def find_superseded_tasks(tasks_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return the tasks to remove because a more recently saved task has the same source and target bucket.

    `replaced_by` is the most recently saved task in that group. A starting or running task must be stopped first.
    """
    endpoint_keys = ["source_id", "target_bucket"]
    current_df = get_max_row_per_key(
        tasks_df.select(*REVISION_KEYS, "saved_at", *endpoint_keys),
        ["task_id"],
        ["revision"],
    )
    latest_df = current_df.groupBy(*endpoint_keys).agg(
        expr("max_by(task_id, struct(saved_at, task_id)) AS replaced_by")
    )
    return (
        HotKeys(tasks_df, endpoint_keys)
        .join(current_df, latest_df, endpoint_keys)
        .filter("task_id != replaced_by")
        .join(derive_next_start_types(polls_df), "task_id", "left")
        .selectExpr(
            "task_id",
            *endpoint_keys,
            "replaced_by",
            f"(task_status IN {ACTIVE_STATUSES}) IS TRUE AS stop_first",
        )
    )


def find_tables_to_resume(polls_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the unfinished tables of each task whose latest run was stopped early.

    If `attempts` is greater than 0, partial output may exist.
    """
    stopped_runs_df = (
        derive_next_start_types(polls_df)
        .filter(f"start_type = '{RESUME}'")
        .select(*RUN_KEYS)
    )
    changes_df = events_df.select(*RUN_TABLE_KEYS, *EVENT_ORDER, "table_state")
    return (
        HotKeys(events_df, RUN_KEYS)
        .join(changes_df, stopped_runs_df, RUN_KEYS, "left_semi")
        .distinct()
        .groupBy("task_id", "schema_name", "table_name", "run_no")
        .agg(
            expr("max_by(table_state, struct(event_at, event_id)) AS last_state"),
            expr("count_if(table_state = 'loading') AS attempts"),
        )
        .filter("last_state != 'loaded'")
    )


def get_progress_high_watermarks(polls_df: DataFrame) -> DataFrame:
    """Return the polls where a run's progress reached a new maximum, with the seconds since its first poll."""
    # Only the first poll at each percentage can be a high watermark. Pre-aggregating limits the window
    # to about a hundred rows per run, regardless of how long the run was polled.
    first_polls_df = (
        normalize_polls(polls_df)
        .groupBy(*RUN_KEYS, "progress_percent")
        .agg(expr("min(struct(polled_at, task_status)) AS poll"))
        .select(*RUN_KEYS, "poll.*", "progress_percent")
    )
    window = Window.partitionBy(*RUN_KEYS).orderBy("polled_at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        first_polls_df.withColumns(
            {
                "high": F.max("progress_percent").over(preceding),
                "began": F.min("polled_at").over(window),
            }
        )
        .filter("progress_percent > greatest(high, 0)")
        .select(
            *first_polls_df.columns,
            whole_seconds_between("began", "polled_at").alias("elapsed_seconds"),
        )
    )


def get_run_outcomes(polls_df: DataFrame) -> DataFrame:
    """Return each run's outcome based on its first stopped or failed poll, or `open` if there is none.

    A finished run counts as succeeded only if no table is left loading, queued or errored.
    """
    runs_df = (
        normalize_polls(polls_df)
        .groupBy(*RUN_KEYS)
        .agg(
            expr("min(polled_at) AS began"),
            expr(
                """min_by(struct(polled_at, task_status, finished, task_stats), polled_at)
                   FILTER (WHERE task_status IN ('stopped', 'failed')) AS ending"""
            ),
        )
    )
    all_loaded_sql = " AND ".join(
        f"ending.task_stats.tables_{state} = 0" for state in UNFINISHED_STATES
    )
    return runs_df.withColumn(
        "elapsed_seconds", whole_seconds_between("began", "ending.polled_at")
    ).selectExpr(
        *RUN_KEYS,
        "IF(ending.finished, 'finished', coalesce(ending.task_status, 'open')) AS outcome",
        "ending.polled_at AS ended_at",
        "elapsed_seconds",
        *[f"ending.task_stats.tables_{state}" for state in TABLE_STATES],
        f"(ending.finished AND {all_loaded_sql}) IS TRUE AS succeeded",
    )


def get_latest_table_states(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest state of each table in each run, with `extra_cols` from the same event."""
    changes_df = events_df.filter(f"table_state IN {TABLE_STATES}").select(
        *RUN_TABLE_KEYS, *EVENT_ORDER, "table_state", *extra_cols
    )
    return get_max_row_per_key(changes_df, RUN_TABLE_KEYS, EVENT_ORDER)


def audit_run_statistics(events_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Count each run's loaded rows and tables by state, and reconcile the table counts with its latest counters.

    The reported number of loaded tables carries over into a resumed run, so it isn't compared.
    """
    counts_df = (
        get_latest_table_states(events_df, "rows_loaded")
        .groupBy(*RUN_KEYS)
        .agg(
            *[
                expr(f"count_if(table_state = '{state}') AS n_{state}")
                for state in TABLE_STATES
            ],
            expr(
                "int(100 * count_if(table_state = 'loaded') DIV count(1)) AS percent_done"
            ),
            expr(
                "coalesce(sum(rows_loaded) FILTER (WHERE table_state = 'loaded'), 0) AS total_rows"
            ),
        )
    )
    reported_df = (
        polls_df.filter("task_stats IS NOT NULL")
        .groupBy(*RUN_KEYS)
        .agg(expr("max_by(task_stats, polled_at) AS said"))
    )
    match_sql = " AND ".join(
        f"n_{state} <=> said.tables_{state}" for state in UNFINISHED_STATES
    )
    return counts_df.join(reported_df, RUN_KEYS, "left").selectExpr(
        *counts_df.columns, f"IF(said IS NULL, NULL, {match_sql}) AS agrees"
    )
