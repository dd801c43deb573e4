"""Persistent catalog of source tables. Changed tables are updated; missing ones are deprecated, never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quayside.operators.scans import (
    SOURCE_TABLE_KEYS,
    to_table_snapshots,
    build_table_histories,
)
from quayside.operators.skew import HotKeys
from quayside.storage.folders import Folder
from quayside.storage.merged import MergedTable
from quayside.storage.scratch import materialize
from quayside.storage.tables import Load, StoredTable, union_all


class ScanCatalog:
    """Catalog with one row for each table found by any scan.

    In-order scans are merged incrementally into the stored rows. A narrow snapshot of each scanned table
    is also stored, but is only replayed when a late-arriving scan changes a source's earlier history.
    See `MergedTable` for `deferred`.
    """

    def __init__(self, folder: Folder, deferred: int = 0):
        self._sightings = StoredTable(folder / "sightings")
        self._tables = MergedTable(
            folder / "tables", SOURCE_TABLE_KEYS, self._newest_parts, deferred
        )

    @staticmethod
    def _newest_parts(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(*SOURCE_TABLE_KEYS).agg(
            expr("max_by(history, history.merge_no) AS history"),
            expr("max_by(described, described.scanned_at) AS described"),
        )

    def merge(self, scans_df: DataFrame) -> None:
        """Merge scans into the catalog. Merging is idempotent, and scans may arrive in any order."""
        version = self._sightings.append(to_table_snapshots(scans_df))
        if self._tables.stored.exists():
            histories_df = self._continued_histories(
                version.loads[:-1], version.loads[-1]
            )
        else:
            histories_df = build_table_histories(
                self._sightings.read_loads(version.loads)
            )

        history_expr = f"struct({version.number} AS merge_no, first_seen, last_seen, deprecated_at, versions) AS history"
        described_expr = "struct(scanned_at, table_columns) AS described"
        update_dfs = [
            histories_df.selectExpr(*SOURCE_TABLE_KEYS, history_expr),
            scans_df.filter("table_columns IS NOT NULL").selectExpr(
                *SOURCE_TABLE_KEYS, described_expr
            ),
        ]
        self._tables.upsert(union_all(update_dfs))

    def _continued_histories(
        self, previous_loads: Sequence[Load], new_load: Load
    ) -> DataFrame:
        """Return updated histories for all tables of the sources that appear in `new_load`."""
        snapshot_dfs = [self._sightings.read_loads([new_load])]
        catalog_df = self.tables()
        hot_keys = HotKeys(self._tables.stored.read(), ["source_id"])
        first_new_scans_df = (
            snapshot_dfs[0]
            .groupBy("source_id")
            .agg(expr("min(scanned_at) AS first_new"))
        )
        affected_df = materialize(
            hot_keys.join(catalog_df, first_new_scans_df, ["source_id"]),
            "touched-tables",
        )
        late_sources_df = affected_df.filter("first_new <= last_seen").select(
            "source_id"
        )
        if not late_sources_df.isEmpty():
            replayed_df = hot_keys.join(
                self._sightings.read_loads(previous_loads),
                late_sources_df.distinct(),
                ["source_id"],
            )
            snapshot_dfs.append(materialize(replayed_df, "sightings"))
            in_order_df = hot_keys.join(
                affected_df, late_sources_df.distinct(), ["source_id"], "left_anti"
            )
            affected_df = materialize(in_order_df, "touched-tables")

        # Represent prior history as one snapshot of the last known columns, which `versions` already counts.
        snapshot_dfs.append(
            to_table_snapshots(affected_df.withColumn("scanned_at", col("last_seen")))
        )
        prior_history_expr = "struct(first_seen, last_seen, deprecated_at, versions - int(table_columns IS NOT NULL) AS versions)"
        prior_deprecated_at_expr = (
            "IF(last_seen = past.last_seen, past.deprecated_at, NULL)"
        )
        return (
            build_table_histories(union_all(snapshot_dfs))
            .join(
                affected_df.selectExpr(
                    *SOURCE_TABLE_KEYS, f"{prior_history_expr} AS past"
                ),
                SOURCE_TABLE_KEYS,
                "left",
            )
            .selectExpr(
                *SOURCE_TABLE_KEYS,
                "coalesce(past.first_seen, first_seen) AS first_seen",
                "last_seen",
                f"coalesce({prior_deprecated_at_expr}, deprecated_at) AS deprecated_at",
                "versions + coalesce(past.versions, 0) AS versions",
            )
        )

    def tables(self) -> DataFrame:
        """Return each table's first and last scan times, deprecation time and last known columns."""
        return self._tables.read().selectExpr(
            *SOURCE_TABLE_KEYS,
            "history.first_seen",
            "history.last_seen",
            "history.deprecated_at IS NOT NULL AS deprecated",
            "history.deprecated_at",
            "history.versions",
            "described.table_columns",
        )
