import math
from datetime import datetime, timedelta
from statistics import fmean, median

import pytest

from quayside.operators.load_times import (
    LoadTimeModel,
    predict_load_times,
    with_point_in_time_features,
)
from quayside.queries.inputs import SCHEMAS, read_table
from quayside.queries.tasks import TRAINING_CUTOFF, load_time_model, queued_load_times
from quayside.vocabulary import TABLE_STATES
from tests.helpers import to_multiset, create_df

LOADS_SCHEMA = "task_id long, schema_name string, table_name string, began_at timestamp_ntz, actual_seconds double"


def read_sorted_events(spark, data_dir):
    return sorted(
        set(read_table(spark, data_dir, "table_events").collect()),
        key=lambda e: (e.event_at, e.event_id),
    )


def run_table_key(event):
    return event.task_id, event.run_no, event.schema_name, event.table_name


def compute_load_durations(events):
    """Return training and holdout load durations in seconds, keyed by event ID and split at TRAINING_CUTOFF."""
    start_times, training, holdout = {}, {}, {}
    for event in events:
        if event.table_state == "loading":
            start_times[run_table_key(event)] = event.event_at
        elif event.table_state == "loaded" and run_table_key(event) in start_times:
            seconds = (
                event.event_at - start_times[run_table_key(event)]
            ).total_seconds()
            (training if event.event_at < TRAINING_CUTOFF else holdout)[
                event.event_id
            ] = seconds
    return training, holdout


def mean_absolute_log_error(pairs):
    return fmean(
        abs(math.log1p(actual) - math.log1p(predicted)) for actual, predicted in pairs
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_beats_median_baseline_on_holdout(spark, test_data, scale):
    training, holdout = compute_load_durations(
        read_sorted_events(spark, str(test_data / scale))
    )
    rows = load_time_model(spark, str(test_data / scale)).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(list(holdout.items()))
    baseline = median(training.values())
    assert mean_absolute_log_error(
        row[1:] for row in rows
    ) <= 0.7 * mean_absolute_log_error(
        (seconds, baseline) for seconds in holdout.values()
    )


def test_predicts_every_holdout_load_even_without_task_or_scan(
    spark, awkward_tables, as_if_large
):
    rows = load_time_model(spark, awkward_tables).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        list(
            compute_load_durations(read_sorted_events(spark, awkward_tables))[1].items()
        )
    )
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)


def test_predicts_load_time_for_every_queued_table(spark, awkward_tables):
    events = read_sorted_events(spark, awkward_tables)
    latest_runs = dict(sorted((event.task_id, event.run_no) for event in events))
    latest_states = {
        run_table_key(event): event.table_state
        for event in events
        if event.table_state in TABLE_STATES
    }
    queued_keys = [
        key
        for key, state in latest_states.items()
        if state == "queued" and latest_runs[key[0]] == key[1]
    ]
    rows = queued_load_times(spark, awkward_tables).collect()
    assert queued_keys and to_multiset([row[:4] for row in rows]) == to_multiset(
        queued_keys
    )
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)


def test_features_use_only_data_available_at_load_start(spark):
    def make_timestamp(day):
        return datetime(2024, 1, day)

    tasks_df = create_df(
        spark,
        SCHEMAS["load_tasks"],
        [(1, n, make_timestamp(n), 5, "b", f"machine {n}", None) for n in (2, 4)],
    )
    scans_df = create_df(
        spark,
        SCHEMAS["source_tables"],
        [(5, make_timestamp(n), "db", "dbo", "a", n, None) for n in (2, 4)],
    )
    loads_df = with_point_in_time_features(
        create_df(
            spark,
            LOADS_SCHEMA,
            [(1, "dbo", "a", make_timestamp(n), 6.0) for n in (1, 3)],
        ),
        tasks_df,
        scans_df,
    )
    assert to_multiset(loads_df.select("instance_name", "row_estimate")) == to_multiset(
        [(None, None), ("machine 2", 2)]
    )
    predictions = LoadTimeModel.train(loads_df.limit(1)).predict(loads_df).collect()
    assert [row.predicted_seconds for row in predictions] == pytest.approx([6.0, 6.0])


@pytest.mark.parametrize("n_loads", [8, 30, 31])
def test_predictions_extrapolate_beyond_largest_training_load(spark, n_loads):
    created_at = datetime(2024, 1, 1)
    started_at = datetime(2024, 1, 2)
    loaded = {f"loaded {n}": 1000 * n for n in range(1, n_loads + 1)}
    queued = {"small": 2000, "large": 1000 * n_loads, "huge": 100_000 * n_loads}
    events = [(table, started_at, "queued") for table in queued] + [
        (table, started_at, "loading") for table in loaded
    ]
    events += [
        (table, started_at + timedelta(milliseconds=n_rows), "loaded")
        for table, n_rows in loaded.items()
    ]
    tables = {
        "table_events": [
            (event_id, 1, 1, "dbo", *event, None, None)
            for event_id, event in enumerate(events)
        ],
        "load_tasks": [(1, 1, created_at, 5, "bucket", "machine", None)],
        "source_tables": [
            (5, created_at, "db", "dbo", table, n_rows, None)
            for table, n_rows in (loaded | queued).items()
        ],
    }
    predictions_df = predict_load_times(
        *[create_df(spark, SCHEMAS[name], rows) for name, rows in tables.items()]
    )
    expected = {table: n_rows / 1000 for table, n_rows in queued.items()}
    assert dict(
        predictions_df.select("table_name", "predicted_seconds").collect()
    ) == pytest.approx(expected, rel=0.35)
