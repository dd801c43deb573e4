"""Helpers for timestamps without a time zone (timestamp_ntz).

Most of Spark's date functions first convert these values to the session time zone, which shifts
them at daylight saving time transitions. These helpers avoid that shift.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stamp(timestamp: datetime | str | None) -> Column:
    """Return a timestamp_ntz literal."""
    text = timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
    return lit(text).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from column `start` to column `end`."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def whole_seconds_between(start: str, end: str) -> Column:
    return floor(seconds_between(start, end)).cast("bigint")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def format_year_month(column: str) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return expr(f"date_format(CAST({column} AS DATE), 'yyyy-MM')")
