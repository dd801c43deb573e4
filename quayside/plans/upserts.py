"""Upsert successive batches into a table that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quayside.functions.names import quoted
from quayside.operators.skew import get_max_row_per_key
from quayside.session import run_concurrently
from quayside.storage.folders import Folder
from quayside.storage.merged import MergedTable
from quayside.storage.tables import StoredTable


class UpsertTable:
    """A table that keeps the latest row per key across all batches.

    A row replaces the stored one only if its timestamp is strictly greater. Within a batch,
    `tie_breakers` resolve equal timestamps. Batches may add new columns. If batches are small
    relative to the table, `deferred` avoids rewriting it on every merge; see `MergedTable`.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        stamp_column: str,
        tie_breakers: Sequence[str] = (),
        deferred: int = 0,
    ):
        self._key = key
        self._stamp_column = stamp_column
        self._tie_breakers = tie_breakers
        self._merged = MergedTable(folder / "rows", [key], self._newest, deferred)
        self._keyless = StoredTable(folder / "without_key")

    def _newest(self, df: DataFrame) -> DataFrame:
        tie_breakers = [
            quoted(name) for name in self._tie_breakers if name in df.columns
        ]
        return get_max_row_per_key(
            df,
            [self._key],
            [quoted(self._stamp_column), expr("-delivery_no"), *tie_breakers],
        )

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert a batch, storing null-key rows separately. Idempotent, so it is safe to retry after a crash."""
        numbered_df = batch_df.select("*", lit(batch_no).alias("delivery_no"))
        quoted_key = quoted(self._key)

        def upsert_keyed_rows() -> None:
            self._merged.upsert(numbered_df.filter(f"{quoted_key} IS NOT NULL"))

        def quarantine_null_keys() -> None:
            processed_batches = self._keyless.version().notes.get("deliveries", [])
            if batch_no not in processed_batches:
                self._keyless.append(
                    numbered_df.filter(f"{quoted_key} IS NULL"),
                    deliveries=[*processed_batches, batch_no],
                )

        run_concurrently(
            numbered_df.sparkSession,
            lambda write: write(),
            [upsert_keyed_rows, quarantine_null_keys],
        )

    def rows(self) -> DataFrame:
        return self._merged.read()

    def rows_without_key(self) -> DataFrame:
        return self._keyless.read()
