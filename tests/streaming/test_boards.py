from datetime import datetime
from pathlib import Path

from quayside.queries.inputs import SCHEMAS
from quayside.session import ROCKSDB_STATE_STORE_SETTINGS
from quayside.streaming.boards import HourlyThroughput, TaskStatusTable
from quayside.vocabulary import FINISHED_STOP_REASON
from tests.helpers import to_multiset, create_df


def make_timestamp(minute, hour=2):
    return datetime(2024, 3, 10, hour, minute)


def test_late_polls_update_aggregates_without_overwriting_newer_status(
    spark, folder, feed, crash
):
    def make_polls(*polls):
        rows = [
            (1, run, make_timestamp(minute), *status, (progress, 0, 0, 0, 0))
            for run, minute, progress, *status in polls
        ]
        return create_df(spark, SCHEMAS["task_polls"], rows)

    feed(TaskStatusTable(folder), make_polls((2, 30, 40, "STARTING", None)))
    crash()
    feed(
        TaskStatusTable(folder),
        make_polls(
            (2, 20, 90, "Stopped", FINISHED_STOP_REASON), (1, 1, 100, "failed", None)
        ),
    )
    assert to_multiset(TaskStatusTable(folder).read()) == to_multiset(
        [(1, 2, make_timestamp(30), "starting", 600, 90, True)]
    )


def test_events_are_deduplicated_and_aggregated_by_event_hour(
    spark, folder, feed, crash
):
    def make_events(*events):
        rows = [
            (event_id, 1, 1, "dbo", "a", *fields, None) for event_id, *fields in events
        ]
        return create_df(spark, SCHEMAS["table_events"], rows)

    event = (1, make_timestamp(59), "loaded", 5)
    feed(
        HourlyThroughput(folder),
        make_events(
            event,
            event,
            (2, make_timestamp(0, 23), "errored", 9),
            (3, make_timestamp(0, 5), "queued", 9),
        ),
    )
    crash()
    feed(
        HourlyThroughput(folder),
        make_events(event, (4, make_timestamp(0), "loaded", None)),
    )
    assert to_multiset(HourlyThroughput(folder).read()) == to_multiset(
        [(make_timestamp(0), 2, 0, 5), (make_timestamp(0, 23), 0, 1, 0)]
    )

    assert "RocksDB" in Path(folder.path, "checkpoint", "offsets", "0").read_text()
    assert all(
        spark.conf.get(name, None) is None for name in ROCKSDB_STATE_STORE_SETTINGS
    )
