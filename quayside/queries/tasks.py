"""Jobs that analyse the settings, logs and saved state of all load tasks."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.stamps import stamp
from quayside.operators import mappings, task_logs
from quayside.operators.load_times import (
    LoadTimeModel,
    predict_load_times,
    compute_load_durations,
    with_point_in_time_features,
)
from quayside.operators.run_states import get_reusable_resources
from quayside.plans.deployment_state import StateTable
from quayside.queries.inputs import read_table, read_tables
from quayside.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 5, 1)


def mapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules of every saved mapping and flag the invalid ones."""
    return mappings.parse_mapping_rules(read_table(spark, data_dir, "load_tasks"))


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that each task currently selects, or the reason it selects none."""
    return mappings.get_selected_tables(
        *read_tables(spark, data_dir, "load_tasks", "source_tables")
    )


def mapping_change_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each saved revision creates, keeps, modifies or recreates its task."""
    return task_logs.plan_revision_actions(
        *read_tables(spark, data_dir, "load_tasks", "task_polls")
    )


def start_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each task's next start type (initial start, reload or resume) from its latest status."""
    return task_logs.choose_start_types(
        *read_tables(spark, data_dir, "load_tasks", "task_polls")
    )


def superseded_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks to delete because a newer task loads the same source to the same bucket."""
    return task_logs.find_superseded_tasks(
        *read_tables(spark, data_dir, "load_tasks", "task_polls")
    )


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables left to load for each task that was stopped early."""
    return task_logs.find_tables_to_resume(
        *read_tables(spark, data_dir, "task_polls", "table_events")
    )


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the times at which each run's progress reached a new high watermark."""
    return task_logs.get_progress_high_watermarks(
        read_table(spark, data_dir, "task_polls")
    )


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's outcome, duration and table counters."""
    return task_logs.get_run_outcomes(read_table(spark, data_dir, "task_polls"))


def load_statistics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported counters with the table and row counts in the table event log."""
    return task_logs.audit_run_statistics(
        *read_tables(spark, data_dir, "table_events", "task_polls")
    )


def run_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every deployment's saved state into a table and merge in the logged updates by key."""
    table = StateTable(scratch_folder(spark, "states"))
    table.take_documents(read_table(spark, data_dir, "run_states"))
    table.apply_updates(read_table(spark, data_dir, "state_updates"))
    return table.values()


def run_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the source database and bucket that each deployment can reuse on restart."""
    return get_reusable_resources(read_table(spark, data_dir, "run_states"))


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a load time model on loads before the cutoff, predict the rest and log the holdout error."""
    events_df, tasks_df, scans_df = read_tables(
        spark, data_dir, "table_events", "load_tasks", "source_tables"
    )
    loads_df = materialize(
        with_point_in_time_features(
            compute_load_durations(events_df), tasks_df, scans_df
        ),
        "load-facts",
    )
    before_cutoff = col("event_at") < stamp(TRAINING_CUTOFF)
    model = LoadTimeModel.train(loads_df.filter(before_cutoff))
    predictions_df = model.predict(loads_df.filter(~before_cutoff)).select(
        "event_id", "actual_seconds", "predicted_seconds"
    )
    log.info(
        "trained on %d loads; on the later ones: %s",
        model.training_loads,
        model.errors(predictions_df).first(),
    )
    return predictions_df


def queued_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all completed loads and predict load times for the tables left queued by each task's latest run."""
    events_df, tasks_df, scans_df = read_tables(
        spark, data_dir, "table_events", "load_tasks", "source_tables"
    )
    return predict_load_times(events_df, tasks_df, scans_df)
