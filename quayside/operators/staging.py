"""Cast staged string rows to a typed table schema.

`staged_df` contains batch_id, row_no and the table's columns as strings. A batch may be delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from quayside.functions.conversion import try_cast_strict
from quayside.functions.names import quoted, sql_string_literal

STAGED_ROW_KEYS = ["batch_id", "row_no"]


def _cast_staged_rows(staged_df: DataFrame, schema: StructType) -> DataFrame:
    typed_cols = [
        try_cast_strict(quoted(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    bad_column_exprs = [
        f"IF({quoted(name)} IS NULL AND as_sent.{quoted(name)} IS NOT NULL, {sql_string_literal(name)}, NULL)"
        for name in schema.names
    ]
    typed_df = staged_df.select(
        *STAGED_ROW_KEYS,
        *typed_cols,
        struct(*map(quoted, schema.names)).alias("as_sent"),
    )
    return typed_df.selectExpr(
        "*", f"nullif(concat_ws(',', {', '.join(bad_column_exprs)}), '') AS bad_columns"
    )


def convert_rows(staged_df: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate staged rows and cast their string columns to `schema`.

    A value that violates its type or length becomes null, and its column is listed in `bad_columns`.
    `as_sent` preserves the original strings.
    """
    return _cast_staged_rows(
        staged_df.selectExpr(*STAGED_ROW_KEYS, *map(quoted, schema.names)).distinct(),
        schema,
    )


def get_valid_rows(staged_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the typed rows whose values all conform to `schema`."""
    return (
        convert_rows(staged_df, schema)
        .filter("bad_columns IS NULL")
        .selectExpr(*map(quoted, schema.names))
    )


def get_invalid_batch_ids(staged_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the batch_id of every batch containing an invalid value. Only these IDs are shuffled."""
    return (
        _cast_staged_rows(staged_df, schema)
        .filter("bad_columns IS NOT NULL")
        .select("batch_id")
        .distinct()
    )
