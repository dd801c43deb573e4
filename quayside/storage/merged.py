"""Tables that support upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quayside.functions.checksums import key_hash_sql
from quayside.functions.names import quoted
from quayside.storage.folders import Folder
from quayside.storage.tables import Load, StoredTable, Version, union_all

# Limits for a broadcast merge: changed row count (caps the broadcast hashes at 8 MB) and fraction of the table.
FEW_CHANGES_ROWS = 1_000_000
SMALL_CHANGE_RATIO = 0.1


class MergedTable:
    """A table with one row per distinct value of `keys`, such as the latest record or an aggregate.

    `merge` must reduce any mix of existing and new rows to one row per key, regardless of order. If it
    is also insensitive to duplicates, upserts are idempotent.

    With `deferred=0`, each upsert rewrites the table (copy-on-write), which suits batches about as large
    as the table. Otherwise up to `deferred` upserts are appended and merged at read time (merge-on-read),
    and the next upsert compacts them.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        deferred: int = 0,
    ):
        self.stored = StoredTable(folder)
        self._keys = keys
        self._merge = merge
        self._deferred = deferred

    def upsert(self, rows: DataFrame, **notes: Any) -> Version:
        base = self.stored.version()
        if base.loads and not self._deferred:
            merged_df = self._merge(
                union_all([self.stored.read_loads(base.loads), rows])
            )
        else:
            base = self.stored.commit(
                base, [*base.loads, self.stored.stage(base, self._merge(rows))], **notes
            )
            if len(base.loads) <= 1 + self._deferred:
                return base
            merged_df = self._merged(base.loads)
        return self.stored.commit(base, [self.stored.stage(base, merged_df)], **notes)

    def read(self) -> DataFrame:
        return self._merged(self.stored.version().loads)

    def _merged(self, loads: Sequence[Load]) -> DataFrame:
        if len(loads) <= 1:
            return self.stored.read_loads(loads)
        if sum(load.row_count for load in loads[1:]) > min(
            FEW_CHANGES_ROWS, SMALL_CHANGE_RATIO * loads[0].row_count
        ):
            return self._merge(self.stored.read_loads(loads))

        # Shuffle only rows whose key is in the change set. Rows matched by a hash collision pass through unchanged.
        base_df = self.stored.read_loads(loads[:1])
        changes_df = self.stored.read_loads(loads[1:])
        hash_sql = key_hash_sql([quoted(key) for key in self._keys])
        hashes_df = broadcast(changes_df.selectExpr(f"{hash_sql} AS _changed"))
        join_condition = expr(f"{hash_sql} = _changed")
        merged_df = self._merge(
            union_all(
                [base_df.join(hashes_df, join_condition, "left_semi"), changes_df]
            )
        )
        return union_all(
            [merged_df, base_df.join(hashes_df, join_condition, "left_anti")]
        )
