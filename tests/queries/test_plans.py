"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from quayside.operators.mappings import candidate_pairs
from quayside.queries import (
    buckets,
    catalogs,
    comparisons,
    source_setup,
    tasks,
    warehouse,
)
from quayside.queries.inputs import read_table
from tests.helpers import create_df, get_query_plan, session_settings

MAX_SHUFFLES = {
    buckets.live_copies: 7,
    buckets.target_folder_probe: 2,
    buckets.target_listing: 2,
    catalogs.schema_changes: 5,
    comparisons.approx_column_profile: 1,
    comparisons.narrow_mismatches: 2,
    comparisons.reconcile_rows: 1,
    comparisons.reconcile_totals: 1,
    comparisons.snapshot_changes: 2,
    source_setup.convert_staged_rows: 1,
    tasks.load_outcomes: 1,
    tasks.load_progress: 2,
    tasks.load_statistics_audit: 3,
    tasks.mapping_rules: 1,
    tasks.run_state_lookup: 0,
    tasks.start_types: 2,
    warehouse.landed_schema_crawl: 2,
}


@pytest.fixture
def plan(spark, small_tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda job: get_query_plan(job(spark, small_tables))


@pytest.mark.parametrize("job", MAX_SHUFFLES)
def test_plan_avoids_python_udfs_cross_joins_broadcasts_and_extra_shuffles(plan, job):
    plan_text = plan(job)
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan_text)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))
        <= MAX_SHUFFLES[job]
    )


def test_filters_are_pushed_down_to_scan(plan):
    assert "StringStartsWith(object_key,landing/)" in plan(buckets.target_listing)
    assert "In(table_state" in plan(tasks.load_statistics_audit)


def rules_with_tables(spark, data_dir):
    """Build the step of `select_tables` that reads source scans, as the job's final plan only reads materialized results."""
    schema = "task_id long, source_id long, rule_action string, schema_pattern string, table_pattern string"
    rules = create_df(spark, schema, [(1, 1, "include", "%", "%")])
    return candidate_pairs(rules, read_table(spark, data_dir, "source_tables"))


@pytest.mark.parametrize(
    ("job", "long_column"),
    [
        (tasks.resume_plan, "error_text"),
        (tasks.load_statistics_audit, "error_text"),
        (buckets.live_copies, "error_text"),
        (tasks.start_types, "table_mappings"),
        (rules_with_tables, "table_columns"),
    ],
)
def test_unused_large_columns_are_pruned(plan, job, long_column):
    assert long_column not in plan(job)
