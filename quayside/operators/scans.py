"""Derive table metadata and schema history from repeated scans of the source databases.

`scans` has one row per scan and table: source_id, scanned_at, db_name, schema_name, table_name,
row_estimate and table_columns. A scan is identified by (source_id, scanned_at); rows may be duplicated.
A null table_columns means that the scan lacked permission to read the column metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    lit,
)

from quayside.functions.patterns import (
    matches,
    name_join_keys,
    pattern_join_key,
    pattern_literal_lengths,
)
from quayside.operators.skew import HotKeys
from quayside.operators.windows import RangePartitionedWindow, preceding_max
from quayside.storage.scratch import materialize

SCAN_KEYS = ["source_id", "scanned_at"]
SOURCE_TABLE_KEYS = ["source_id", "schema_name", "table_name"]
TABLE_SNAPSHOT_KEYS = [*SOURCE_TABLE_KEYS, "scanned_at"]

# Maps source database column types to Spark types.
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}

MAX_BROADCAST_CRAWLERS = 10_000


def get_current_tables(
    scans: DataFrame, *extra_columns: str, large_sources: HotKeys | None = None
) -> DataFrame:
    """Return the distinct tables in each source's latest scan, with `extra_columns` from that scan."""
    large_sources = large_sources or HotKeys(scans, ["source_id"])
    latest_scans = scans.groupBy("source_id").agg(expr("max(scanned_at) AS scanned_at"))
    current_tables = large_sources.join(
        scans.select(*TABLE_SNAPSHOT_KEYS, *extra_columns),
        latest_scans,
        SCAN_KEYS,
        "left_semi",
    )
    return current_tables.drop("scanned_at").distinct()


def pair_consecutive_scans(scans: DataFrame) -> DataFrame:
    """Return (source_id, earlier_scan, later_scan) for each scan that has a predecessor."""
    # Materialize the much smaller list of scans so it can be sampled and joined without rereading all rows.
    scan_times = materialize(scans.select(*SCAN_KEYS).distinct(), "scan-times")
    scan_window = RangePartitionedWindow(scan_times, ["source_id"], ["scanned_at"])
    scan_pairs = scan_window.with_earlier(
        scan_times, earlier_scan=preceding_max(col("scanned_at"))
    )
    return scan_pairs.filter("earlier_scan IS NOT NULL").withColumnRenamed(
        "scanned_at", "later_scan"
    )


def _explode_join_keys(
    tables: DataFrame, literal_lengths: list[list[int]]
) -> DataFrame:
    with_path = tables.selectExpr("*", "db_name || '/' || table_name AS path")
    with_lengths = with_path.withColumn(
        "shape", explode(lit(literal_lengths).cast("array<array<int>>"))
    )
    return with_lengths.withColumn("anchor", explode(name_join_keys("path", "shape")))


def get_published_columns(crawlers: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the columns that each crawler publishes from the sources' current tables.

    A crawler includes a table if `db_name/table_name` matches its include_path and none of its
    exclusions. Crawlers and tables are equi-joined on the literal parts of the patterns.
    """
    literal_lengths = crawlers.agg(
        collect_set(pattern_literal_lengths("include_path"))
    ).first()[0]
    tables = _explode_join_keys(
        get_current_tables(scans, "db_name", "table_columns"), literal_lengths
    )
    keyed_crawlers = crawlers.withColumn("anchor", pattern_join_key("include_path"))
    if crawlers.count() <= MAX_BROADCAST_CRAWLERS:
        candidates = tables.join(broadcast(keyed_crawlers), "anchor")
    else:
        candidates = HotKeys(
            _explode_join_keys(scans, literal_lengths), ["anchor"]
        ).join(tables, keyed_crawlers, ["anchor"])
    path = col("path")
    is_excluded = coalesce(
        exists("exclusions", lambda pattern: matches(path, pattern)), lit(False)
    )
    type_cases = " ".join(
        f"WHEN '{source_type}' THEN '{spark_type}'"
        for source_type, spark_type in SPARK_TYPES.items()
    )
    return (
        candidates.filter(matches(path, col("include_path")) & ~is_excluded)
        .selectExpr(
            "crawler_name",
            *SOURCE_TABLE_KEYS,
            "catalog_db",
            "posexplode(table_columns) AS (position, c)",
        )
        .selectExpr(
            "crawler_name",
            *SOURCE_TABLE_KEYS,
            "position + 1 AS ordinal",
            "catalog_db",
            "c.column_name",
            "c.data_type",
            "c.max_length",
            f"CASE upper(c.data_type) {type_cases} END AS spark_type",
        )
    )


def to_table_snapshots(scans: DataFrame) -> DataFrame:
    """Convert scan rows to compact table snapshots, replacing the column list with `columns_digest`."""
    return scans.selectExpr(
        *TABLE_SNAPSHOT_KEYS,
        "unhex(sha2(to_json(table_columns), 256)) AS columns_digest",
    )


def build_table_histories(snapshots: DataFrame) -> DataFrame:
    """Return one row per table with first_seen, last_seen and deprecated_at (the source's next scan after last_seen).

    `versions` counts the column lists that differ from the previous known one.
    """
    scan_window = RangePartitionedWindow(snapshots, SOURCE_TABLE_KEYS, ["scanned_at"])
    known_schema = expr(
        "IF(columns_digest IS NULL, NULL, struct(scanned_at, columns_digest))"
    )
    schema_changed = (
        "columns_digest IS NOT NULL AND NOT columns_digest <=> before.columns_digest"
    )
    tables = (
        scan_window.with_earlier(
            scan_window.distinct(snapshots), before=preceding_max(known_schema)
        )
        .groupBy(*SOURCE_TABLE_KEYS)
        .agg(
            expr("min(scanned_at) AS first_seen"),
            expr("max(scanned_at) AS last_seen"),
            expr(f"int(count_if({schema_changed})) AS versions"),
        )
    )
    next_scans = pair_consecutive_scans(snapshots).selectExpr(
        "source_id", "earlier_scan last_seen", "later_scan deprecated_at"
    )
    histories = HotKeys(snapshots, ["source_id"]).join(
        tables, next_scans, ["source_id", "last_seen"], "left"
    )
    return histories.select(
        *SOURCE_TABLE_KEYS, "first_seen", "last_seen", "deprecated_at", "versions"
    )


def detect_schema_changes(scans: DataFrame) -> DataFrame:
    """Detect tables and columns added, dropped or altered between consecutive scans of each source.

    Every row is used in two comparisons, as the earlier and as the later side, so a group never
    has more than two distinct rows. Columns are matched by name when both scans have column metadata.
    """
    scan_sides = pair_consecutive_scans(scans).selectExpr(
        "source_id",
        "later_scan",
        "stack(2, earlier_scan, false, later_scan, true) AS (scanned_at, is_later)",
    )
    snapshots = HotKeys(scans, SCAN_KEYS).join(
        scans.select(*TABLE_SNAPSHOT_KEYS, "table_columns"), scan_sides, SCAN_KEYS
    )
    snapshot_pairs = snapshots.groupBy(*SOURCE_TABLE_KEYS, "later_scan").agg(
        expr("bool_or(NOT is_later) AS was_there"),
        expr("bool_or(is_later) AS is_there"),
        expr("first(table_columns) FILTER (WHERE NOT is_later) AS old_columns"),
        expr("first(table_columns) FILTER (WHERE is_later) AS new_columns"),
    )
    columns_by_name = """map_zip_with(
        map_from_arrays(old_columns.column_name, old_columns),
        map_from_arrays(new_columns.column_name, new_columns),
        (name, old, new) -> named_struct('old', old, 'new', new))"""
    return (
        snapshot_pairs.filter("was_there != is_there OR old_columns != new_columns")
        .selectExpr("*", f"explode_outer({columns_by_name}) AS (column_name, c)")
        .filter("was_there != is_there OR NOT c.old <=> c.new")
        .selectExpr(
            "source_id",
            "later_scan AS scanned_at",
            "schema_name",
            "table_name",
            "column_name",
            """CASE WHEN NOT was_there THEN 'table_added'
                    WHEN NOT is_there THEN 'table_dropped'
                    WHEN c.old IS NULL THEN 'column_added'
                    WHEN c.new IS NULL THEN 'column_dropped'
                    ELSE 'column_changed' END AS change_type""",
            "c.old.data_type AS old_type",
            "c.old.max_length AS old_length",
            "c.new.data_type AS new_type",
            "c.new.max_length AS new_length",
        )
    )
