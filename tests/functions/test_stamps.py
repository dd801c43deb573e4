from datetime import datetime

from quayside.functions.stamps import (
    truncate_to_hour,
    format_year_month,
    stamp,
    whole_seconds_between,
)


def test_preserves_timestamps_in_session_timezone_dst_gap(spark):
    timestamps = {
        "early": stamp("2024-03-10 01:59:59.000001"),
        "skipped": stamp(datetime(2024, 3, 10, 2, 30)),
    }
    df = spark.range(1).withColumns(timestamps)
    result_df = df.select(
        "skipped",
        truncate_to_hour("skipped"),
        format_year_month("skipped"),
        whole_seconds_between("early", "skipped"),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2),
        "2024-03",
        1800,
    )
