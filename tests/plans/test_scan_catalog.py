from datetime import datetime

import pytest

from quayside.plans.scan_catalog import ScanCatalog
from quayside.queries.inputs import SCHEMAS
from tests.helpers import to_multiset, find_files, create_df

NARROW = [("id", "INTEGER", None, True)]
WIDE = [("id", "INTEGER", None, True), ("name", "VARCHAR", 9, True)]
# Scan results for each day, keyed by (source ID, table name).
SCANS = {
    1: {(1, "returns"): NARROW, (1, "vanishes"): NARROW, (2, "untouched"): None},
    2: {(1, "vanishes"): WIDE},
    3: {(1, "returns"): WIDE, (1, "vanishes"): NARROW},
    4: {(1, "returns"): None},
}


def create_scans_df(spark, day):
    scanned_tables = SCANS[day].items()
    rows = [
        (source_id, datetime(2024, 1, day), "db", "dbo", table, 0, columns)
        for (source_id, table), columns in scanned_tables
    ]
    return create_df(spark, SCHEMAS["source_tables"], rows)


@pytest.mark.parametrize(
    "days", [[1, 2, 3, 4], [4, 1, 3, 2, 1]], ids=["in order", "late and repeated"]
)
def test_catalog_applies_scans_in_event_time_order(spark, folder, days):
    for day in days:
        ScanCatalog(folder, deferred=2).merge(create_scans_df(spark, day))
    select_exprs = [
        "table_name",
        "day(first_seen)",
        "day(last_seen)",
        "day(deprecated_at)",
        "versions",
        "size(table_columns)",
    ]
    expected = [
        ("returns", 1, 4, None, 2, 2),
        ("vanishes", 1, 3, 4, 3, 1),
        ("untouched", 1, 1, None, 0, None),
    ]
    assert to_multiset(
        ScanCatalog(folder).tables().selectExpr(*select_exprs)
    ) == to_multiset(expected)


def test_in_order_merge_does_not_read_scan_history(spark, folder):
    ScanCatalog(folder).merge(create_scans_df(spark, 1))
    # Corrupt the history files so that any attempt to read them fails.
    for file in find_files(folder / "sightings", "*.parquet"):
        file.write_bytes(b"spoilt")
    ScanCatalog(folder).merge(create_scans_df(spark, 2))
    result_df = (
        ScanCatalog(folder).tables().select("table_name", "deprecated", "versions")
    )
    assert to_multiset(result_df) == to_multiset(
        [("returns", True, 1), ("vanishes", False, 2), ("untouched", False, 0)]
    )
