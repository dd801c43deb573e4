"""Tables that follow the tasks' logs live. Late records count however late, so there is no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.stamps import truncate_to_hour, whole_seconds_between
from quayside.operators.task_logs import normalize_polls
from quayside.session import ROCKSDB_STATE_STORE_SETTINGS, with_defaults
from quayside.storage.folders import Folder
from quayside.storage.merged import MergedTable
from quayside.streaming.triggers import with_checkpoint_and_trigger

COMPACTION_INTERVAL_BATCHES = 16


class TaskStatusTable:
    """The status of each task's latest run.

    A poll is a board row of its own, and board rows combine by minima and maxima. So the board is the
    stream's only state, one row per task, and repeated polls or a replayed batch change nothing.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._board = MergedTable(
            folder / "board", ["task_id"], self._combine, COMPACTION_INTERVAL_BATCHES
        )

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        # Each struct starts with the run, so that only rows of the task's latest run can win.
        greatest_of_run = ("last_poll", "peak_progress", "finished")
        return rows.groupBy("task_id").agg(
            expr("max(run_no) AS run_no"),
            expr(
                "min(struct(-bigint(run_no), first_polled_at)).first_polled_at AS first_polled_at"
            ),
            *[
                expr(f"max(struct(run_no, {name})).{name} AS {name}")
                for name in greatest_of_run
            ],
        )

    def start(self, polls: DataFrame, every: str | None = None) -> StreamingQuery:
        """Go on from where the last start stopped; see `resumable` for `every`."""
        rows = normalize_polls(polls).selectExpr(
            "task_id",
            "run_no",
            "polled_at AS first_polled_at",
            "struct(polled_at, task_status) AS last_poll",
            "progress_percent AS peak_progress",
            "finished",
        )
        writer = rows.writeStream.foreachBatch(
            lambda batch, _: self._board.upsert(batch)
        )
        return with_checkpoint_and_trigger(writer, self._folder, every).start()

    def read(self) -> DataFrame:
        return self._board.read().select(
            "task_id",
            "run_no",
            expr("last_poll.polled_at AS last_polled_at"),
            "last_poll.task_status",
            whole_seconds_between("first_polled_at", "last_poll.polled_at").alias(
                "elapsed_seconds"
            ),
            "peak_progress",
            "finished",
        )


class HourlyThroughput:
    """Tables loaded, tables errored and rows loaded in each clock hour, every event counted once.

    Repeats may be any time apart, so the state keeps every event. It is spread over the executors by
    event and kept in RocksDB, unless the session names another state store.
    """

    TOTALS = ("tables_loaded", "tables_errored", "rows_loaded")

    def __init__(self, folder: Folder):
        self._folder = folder
        self._hours = MergedTable(
            folder / "hours", ["hour_start"], self._summed, COMPACTION_INTERVAL_BATCHES
        )

    @classmethod
    def _summed(cls, rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in cls.TOTALS]
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Go on from where the last start stopped; see `resumable` for `every`."""
        outcomes = events.filter("table_state IN ('loaded', 'errored')").select(
            "event_id",
            truncate_to_hour("event_at").alias("hour_start"),
            expr("bigint(table_state = 'loaded') AS tables_loaded"),
            expr("bigint(table_state = 'errored') AS tables_errored"),
            expr(
                "IF(table_state = 'loaded', coalesce(rows_loaded, 0), 0) AS rows_loaded"
            ),
        )
        # Unlike dropDuplicates, an aggregate reduces a mass of repeats before the shuffle. An event is new
        # while all its copies carry one batch's time, which a replay of that batch gets again.
        new_outcomes = (
            outcomes.withColumn("batch_time", current_timestamp())
            .groupBy(*outcomes.columns)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
            .drop("event_id", "is_new")
        )
        writer = new_outcomes.writeStream.outputMode("update").foreachBatch(self._add)
        with with_defaults(events.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
            return with_checkpoint_and_trigger(writer, self._folder, every).start()

    def _add(self, new_outcomes: DataFrame, batch_no: int) -> None:
        if batch_no > self._hours.stored.version().notes.get("batch_no", -1):
            self._hours.upsert(new_outcomes, batch_no=batch_no)
        else:
            # The table has this batch already, but its state is saved only if it is computed.
            new_outcomes.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self._hours.read()
