"""Predict table load times from historical runs."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, log

from quayside.functions.stamps import seconds_between
from quayside.operators.scans import SOURCE_TABLE_KEYS
from quayside.operators.skew import HotKeys
from quayside.operators.task_logs import (
    EVENT_ORDER,
    RUN_KEYS,
    RUN_TABLE_KEYS,
    get_latest_table_states,
)
from quayside.operators.windows import RangePartitionedWindow, as_of_join, preceding_max
from quayside.storage.scratch import materialize

_LOG_ROW_COUNT = "ln(1D + greatest(row_estimate, 0))"
# A load has a fixed overhead plus a per-byte cost, so duration is convex in size on a log-log scale.
# Each hinge is zero below its knot and linear above it, so the model extrapolates as a power law.
_HINGE_FEATURES = {
    f"beyond_1e{power}": f"greatest({_LOG_ROW_COUNT} - log1p(1e{power}), 0)"
    for power in range(2, 8)
}
_LOG_COLUMN_COUNT = "ln(1D + greatest(column_count, 0))"
_LOG_UNLIMITED_COLUMNS = "ln(1D + greatest(unlimited_columns, 0))"
FEATURES = {
    "size": _LOG_ROW_COUNT,
    **_HINGE_FEATURES,
    "width": _LOG_COLUMN_COUNT,
    "size_by_width": f"{_LOG_ROW_COUNT} * {_LOG_COLUMN_COUNT}",
    "size_by_long_texts": f"{_LOG_ROW_COUNT} * {_LOG_UNLIMITED_COLUMNS}",
    "size_unknown": "double(row_estimate IS NULL)",
    "width_unknown": "double(column_count IS NULL)",
    "size_at_unknown_width": f"IF(column_count IS NULL, {_LOG_ROW_COUNT}, 0)",
    "machine": "instance_name",
}
# Instance names are hashed, so the model size is independent of their cardinality.
NUM_HASHED_FEATURES = 256
RIDGE_PENALTY = 1e-3
# Added to every duration to avoid log(0). A larger offset would flatten the trend for short loads.
OFFSET_SECONDS = 0.1
LOG_MAX_DOUBLE = math.floor(math.log(sys.float_info.max))


def compute_load_durations(events: DataFrame) -> DataFrame:
    """Return each 'loaded' event with `began_at` (the latest preceding 'loading' time) and `actual_seconds`."""
    transitions = events.filter("table_state IN ('loading', 'loaded')").select(
        *RUN_TABLE_KEYS, *EVENT_ORDER, "table_state"
    )
    latest_start = preceding_max(F.expr("IF(table_state = 'loading', event_at, NULL)"))
    event_window = RangePartitionedWindow(transitions, RUN_TABLE_KEYS, EVENT_ORDER)
    return (
        event_window.with_earlier(
            event_window.distinct(transitions), began_at=latest_start
        )
        .filter("table_state = 'loaded' AND began_at IS NOT NULL")
        .withColumn(
            "actual_seconds", seconds_between("began_at", "event_at").cast("double")
        )
        .drop("table_state")
    )


def get_queued_tables(events: DataFrame) -> DataFrame:
    """Return the tables still queued in each task's latest run, with the enqueue time as `began_at`."""
    latest_runs = events.groupBy("task_id").agg(F.expr("max(run_no) AS run_no"))
    transitions = events.select(*RUN_TABLE_KEYS, *EVENT_ORDER, "table_state")
    states = get_latest_table_states(
        HotKeys(events, RUN_KEYS).join(transitions, latest_runs, RUN_KEYS, "left_semi")
    )
    return states.filter("table_state = 'queued'").selectExpr(
        *RUN_TABLE_KEYS, "event_at AS began_at"
    )


def with_point_in_time_features(
    loads: DataFrame, tasks: DataFrame, scans: DataFrame
) -> DataFrame:
    """Add the task settings and table size as of `began_at`, or null if they were unknown at that time.

    `loads` must have task_id, schema_name, table_name and began_at.
    """
    # Each as-of join reads its input more than once, so materialize the input first.
    settings = {name: col(name) for name in ("revision", "source_id", "instance_name")}
    with_task = as_of_join(
        materialize(loads, "loads"),
        tasks,
        ["task_id"],
        "began_at",
        "saved_at",
        **settings,
    )
    table_stats = {
        "row_estimate": col("row_estimate"),
        "column_count": array_size("table_columns.max_length"),
        "unlimited_columns": F.expr(
            "array_size(filter(table_columns.max_length, length -> length = -1))"
        ),
    }
    return as_of_join(
        materialize(with_task, "loads-with-task"),
        scans,
        SOURCE_TABLE_KEYS,
        "began_at",
        "scanned_at",
        **table_stats,
    )


def _with_features(loads: DataFrame) -> DataFrame:
    features = loads.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in FEATURES.items()]
    )
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(features)


@dataclass(frozen=True)
class LoadTimeModel:
    """Ridge regression on log duration, fitted in a single pass using the normal equations."""

    regression: LinearRegressionModel | None
    training_loads: int
    median_seconds: float

    @classmethod
    def train(cls, loads: DataFrame) -> LoadTimeModel:
        """Fit on the output of `with_point_in_time_features`. If it is empty, all predictions are 0."""
        count, median = loads.selectExpr(
            "count(1)", "percentile_approx(actual_seconds, 0.5)"
        ).first()
        labelled = _with_features(loads).withColumn(
            "label", log(col("actual_seconds") + OFFSET_SECONDS)
        )
        # Without standardization, a hinge feature with little or no training support gets a near-zero weight.
        ridge = LinearRegression(
            solver="normal",
            regParam=RIDGE_PENALTY,
            standardization=False,
            maxIter=2000,
            tol=1e-9,
        )
        return cls(ridge.fit(labelled) if count else None, count, median or 0.0)

    def predict(self, loads: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, extrapolating for tables larger than any in the training data."""
        if self.regression is None:
            return loads.withColumn("predicted_seconds", lit(0.0))
        capped_prediction = f"exp(least(prediction, {LOG_MAX_DOUBLE}))"
        seconds_expr = (
            f"greatest({capped_prediction} - {OFFSET_SECONDS}, 0) AS predicted_seconds"
        )
        return self.regression.transform(_with_features(loads)).selectExpr(
            *loads.columns, seconds_expr
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean absolute error of ln(1 + seconds) for the model and for a constant median baseline."""
        return predictions.selectExpr(
            "count(1) AS loads",
            "avg(abs(log1p(actual_seconds) - log1p(predicted_seconds))) AS model_error",
            f"avg(abs(log1p(actual_seconds) - log1p({self.median_seconds}D))) AS median_error",
        )


def predict_load_times(
    events: DataFrame, tasks: DataFrame, scans: DataFrame
) -> DataFrame:
    """Train on all completed loads and return `predicted_seconds` for each table from `get_queued_tables`."""
    all_loads = compute_load_durations(events).unionByName(
        get_queued_tables(events), allowMissingColumns=True
    )
    load_features = materialize(
        with_point_in_time_features(all_loads, tasks, scans), "load-facts"
    )
    model = LoadTimeModel.train(load_features.filter("actual_seconds IS NOT NULL"))
    return model.predict(load_features.filter("actual_seconds IS NULL")).select(
        *RUN_TABLE_KEYS, "predicted_seconds"
    )
