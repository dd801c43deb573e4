"""Load landed CSV files into typed warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from quayside.functions.names import quoted
from quayside.functions.stamps import stamp
from quayside.operators.landed import (
    IS_CSV,
    REJECT_TYPE,
    validate_lines,
    get_valid_records,
    deduplicate_files,
)
from quayside.operators.prefilter import bloom_anti_join
from quayside.storage.folders import Folder
from quayside.storage.scratch import materialize
from quayside.storage.tables import StoredTable, Version

SECTION_COLUMN = "landed_section"


def parse_into_sections(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the files and label each line for a write partitioned by `SECTION_COLUMN`.

    The sections are `rows`, `rejects` and `files`. Writing them together parses each file once, and
    a single commit covers the valid rows, the quarantined records and the list of processed files.
    """
    return validate_lines(files_df, schema).selectExpr(
        "object_key",
        "modified_at",
        "record_no",
        "record.*",
        "reject",
        f"CASE WHEN record_no = 0 THEN 'files' WHEN reject IS NULL THEN 'rows' ELSE 'rejects' END AS {SECTION_COLUMN}",
    )


def rows_of(sections_df: DataFrame) -> DataFrame:
    """Return the valid records, each with its `object_key` and `record_no`."""
    return sections_df.filter(f"{SECTION_COLUMN} = 'rows'").drop(
        "modified_at", "reject", SECTION_COLUMN
    )


def get_quarantined_records(sections_df: DataFrame) -> DataFrame:
    """Return invalid records and truncated files (`record_no` 0), with the reject reason and raw text."""
    return sections_df.filter(
        f"{SECTION_COLUMN} != 'rows' AND reject IS NOT NULL"
    ).select("object_key", "record_no", "reject.*")


class WarehouseTable:
    """A typed table loaded from landed CSV files, with a quarantine for invalid records."""

    def __init__(self, folder: Folder, schema: StructType):
        self._stored = StoredTable(folder, partition_by=[SECTION_COLUMN])
        self._schema = schema

    def rows(self) -> DataFrame:
        return rows_of(self._stored.read())

    def quarantine(self) -> DataFrame:
        return get_quarantined_records(self._stored.read())

    def adopt(self, df: DataFrame) -> None:
        """Initialize the table from already typed rows that have no source file, recorded as run 0."""
        self._stored.replace(
            df.selectExpr(
                "string(NULL) AS object_key",
                "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at",
                "bigint(NULL) AS record_no",
                *map(quoted, self._schema.names),
                f"CAST(NULL AS {REJECT_TYPE}) AS reject",
                f"'rows' AS {SECTION_COLUMN}",
                "0 AS run_no",
            )
        )

    def replace(self, files_df: DataFrame) -> None:
        """Overwrite the table with the files' records. The existing data is preserved if the write fails."""
        run_no = self._stored.version().notes.get("run_no", 0) + 1
        self._stored.replace(self._numbered(files_df, run_no), run_no=run_no)

    def append_new(
        self, files_df: DataFrame, modified_before: datetime | None = None
    ) -> int:
        """Append the records of files that no earlier run processed, and return the number of new files.

        A truncated file is reprocessed once it has been rewritten.
        """
        version = self._stored.version()
        run_no = version.notes.get("run_no", 0) + 1
        files_df = files_df.filter(IS_CSV)
        if modified_before:
            files_df = files_df.filter(col("modified_at") < stamp(modified_before))
        keys_df = self._with_is_new(
            files_df.select("object_key", "modified_at"), version
        )

        # This reads only file metadata, and the resulting lower bound lets the main scan skip older files.
        oldest_new_expr = "min(IF(is_new, modified_at, NULL))"
        latest_processed_expr = "max(IF(is_new, NULL, modified_at))"
        agg_exprs = [
            "count_if(is_new)",
            f"string({oldest_new_expr})",
            f"{latest_processed_expr} >= {oldest_new_expr}",
        ]
        new_file_count, lower_bound, has_overlap = keys_df.selectExpr(
            *agg_exprs
        ).first()
        loads = list(version.loads)
        is_recent = col("modified_at") >= stamp(lower_bound)
        if has_overlap:
            processed_df = materialize(
                keys_df.filter(is_recent & ~col("is_new")).select("object_key"),
                "taken-files",
            )
            files_df = bloom_anti_join(files_df, processed_df, "object_key")
        if new_file_count or not loads:
            loads.append(
                self._stored.stage(
                    version, self._numbered(files_df.filter(is_recent), run_no)
                )
            )
        self._stored.commit(version, loads, run_no=run_no)
        return new_file_count

    def _with_is_new(self, keys_df: DataFrame, version: Version) -> DataFrame:
        if not version.loads:
            return keys_df.withColumn("is_new", lit(True))
        processed_df = self._stored.read_loads(version.loads).filter(
            f"{SECTION_COLUMN} = 'files'"
        )
        processed_df = processed_df.selectExpr(
            "object_key AS taken_key", "IF(reject IS NULL, NULL, modified_at) AS cut_at"
        )
        join_condition = expr(
            "object_key = taken_key AND (cut_at IS NULL OR cut_at = modified_at)"
        )
        return keys_df.join(processed_df, join_condition, "left").withColumn(
            "is_new", isnull("taken_key")
        )

    def _numbered(self, files_df: DataFrame, run_no: int) -> DataFrame:
        return parse_into_sections(files_df, self._schema).selectExpr(
            "*", f"{run_no} AS run_no"
        )


def compact_files(files_df: DataFrame, schema: StructType, table: StoredTable) -> None:
    """Compact many small CSV files into one typed table, deduplicating files with identical content.

    Each scan task writes all its input files to a single output file, so no rows are shuffled.
    """
    table.replace(get_valid_records(deduplicate_files(files_df), schema))
