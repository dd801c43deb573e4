"""Parse and validate CSV files landed by an external writer.

`files` has one row per object: object_key, modified_at and file_text. Headers vary between files,
and files may be truncated or duplicated. Records are parsed in the JVM by the task that scans
their file, so file contents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, expr, sha2, when
from pyspark.sql.types import StructType

from quayside.functions import csv_text
from quayside.functions.conversion import try_cast_strict, infer_type_name
from quayside.functions.names import quoted, sql_string_literal
from quayside.operators.prefilter import bloom_anti_join
from quayside.operators.skew import HotKeys, repartition_if_small
from quayside.storage.scratch import materialize

IS_CSV = "endswith(object_key, '.csv')"
REJECT_TYPE = "STRUCT<reason: STRING, bad_column: STRING, record_text: STRING>"


def _parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into `lines` and `header`. A truncated file has a null header and its text as a single line."""
    is_complete = ~col("cut")
    return (
        repartition_if_small(files.filter(IS_CSV), "object_key")
        .withColumn("cut", csv_text.is_truncated("file_text"))
        .withColumn(
            "lines",
            when(is_complete, csv_text.split_csv_lines("file_text")).otherwise(
                array("file_text")
            ),
        )
        .select(
            "object_key",
            "modified_at",
            "lines",
            when(is_complete, csv_text.parse_header("lines[0]")).alias("header"),
        )
    )


def _explode_lines(parsed_files: DataFrame) -> DataFrame:
    """Explode files into one row per line, with `record_no` (0 for the header) and, for records, `fields`."""
    lines = parsed_files.selectExpr("*", "posexplode_outer(lines) AS (record_no, line)")
    return lines.withColumn(
        "fields", when(expr("record_no > 0"), csv_text.fields("line"))
    )


def _cast_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Cast each line to the schema, adding `value_N` for the Nth column and `misfit`, the first column that fails."""
    columns = list(enumerate(schema))
    position_exprs = [
        f"int(array_position(header, {sql_string_literal(c.name.lower())})) - 1 AS place_{n}"
        for n, c in columns
    ]
    failure_cases = [
        f"WHEN text_{n} IS NOT NULL AND value_{n} IS NULL THEN {sql_string_literal(c.name)}"
        for n, c in columns
    ]
    return (
        _explode_lines(_parse_csv_files(files).selectExpr("*", *position_exprs))
        .withColumns(
            {
                f"text_{n}": csv_text.unquote_field(f"get(fields, place_{n})")
                for n, _ in columns
            }
        )
        .withColumns(
            {
                f"value_{n}": try_cast_strict(f"text_{n}", column.dataType)
                for n, column in columns
            }
        )
        .selectExpr("*", f"CASE {' '.join(failure_cases)} END AS misfit")
    )


def validate_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate every CSV line, returning either a typed `record` or a `reject` with the reason.

    Fields are matched to the schema by header name, case-insensitively; missing columns are null. Each
    file also produces one row with record_no 0, which is a reject if the file is truncated.
    """
    reject_expr = f"""CASE WHEN header IS NULL THEN CAST(('cut', NULL, line) AS {REJECT_TYPE})
                      WHEN record_no = 0 THEN NULL
                      WHEN size(fields) != size(header) THEN CAST(('field_count', NULL, line) AS {REJECT_TYPE})
                      WHEN misfit IS NOT NULL THEN CAST(('bad_value', misfit, line) AS {REJECT_TYPE})
                 END AS reject"""
    struct_fields = ", ".join(
        f"value_{n} AS {quoted(name)}" for n, name in enumerate(schema.names)
    )
    record_expr = (
        f"IF(record_no > 0 AND reject IS NULL, struct({struct_fields}), NULL) AS record"
    )
    # The generator blocks predicate pushdown, so filtering on its output doesn't repeat the parsing.
    inline_expr = f"inline(array(struct({record_expr}, reject)))"
    typed_lines = _cast_lines(files, schema).selectExpr("*", reject_expr)
    return typed_lines.selectExpr(
        "object_key", "modified_at", "bigint(record_no) AS record_no", inline_expr
    )


def get_valid_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return the records that pass validation, cast to the schema."""
    return validate_lines(files, schema).filter("record IS NOT NULL").select("record.*")


def get_rejected_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Return the invalid records of complete files, with their position, rejection reason and raw text."""
    rejects = validate_lines(files, schema).filter(
        "record_no > 0 AND reject IS NOT NULL"
    )
    return rejects.select("object_key", "record_no", "reject.*")


def _mark_duplicate_files(file_stats: DataFrame) -> DataFrame:
    """Add `copy_of`: the smallest object key with the same `digest`, or null if that is the row's own key."""
    with_digest = file_stats.filter("digest IS NOT NULL")
    without_digest = file_stats.filter("digest IS NULL")
    originals = (
        with_digest.groupBy("digest")
        .agg(expr("min(object_key) AS original"), expr("count(1) AS copies"))
        .filter("copies > 1")
    )
    return (
        HotKeys(with_digest, ["digest"])
        .join(with_digest, originals, ["digest"], "left")
        .withColumn("copy_of", expr("nullif(original, object_key)"))
        .unionByName(without_digest, allowMissingColumns=True)
        .drop("digest", "original", "copies")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each object's size, verdict (not_csv, cut, header_only, ok), shape, and the file it duplicates."""
    is_complete_csv = expr(IS_CSV) & ~csv_text.is_truncated("file_text")
    file_stats = (
        repartition_if_small(files, "object_key")
        .withColumn(
            "lines", when(is_complete_csv, csv_text.split_csv_lines("file_text"))
        )
        .withColumn("column_count", array_size(csv_text.fields("lines[0]")))
        .selectExpr(
            "object_key",
            "bigint(octet_length(file_text)) AS size_bytes",
            f"""CASE WHEN NOT {IS_CSV} THEN 'not_csv'
                     WHEN lines IS NULL THEN 'cut'
                     WHEN size(lines) = 1 THEN 'header_only'
                     ELSE 'ok' END AS verdict""",
            "bigint(array_size(lines) - 1) AS record_count",
            "column_count",
            "IF(array_size(lines) > 1, sha2(file_text, 256), NULL) AS digest",
        )
    )
    # The stats are used several times; materialize them so the file contents are read only once.
    return _mark_duplicate_files(materialize(file_stats, "file-facts"))


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Return the CSV files deduplicated by content. Compares digests rather than the full text."""
    csv_files = files.filter(IS_CSV)
    digest = sha2("file_text", 256).alias("digest")
    originals = (
        csv_files.groupBy(digest)
        .agg(expr("min(object_key) AS object_key"))
        .select("object_key")
    )
    duplicates = materialize(
        csv_files.select("object_key").join(originals, "object_key", "left_anti"),
        "repeated-files",
    )
    return bloom_anti_join(csv_files, duplicates, "object_key")


def infer_columns(files: DataFrame) -> DataFrame:
    """Return every column named in a header, with the most common type among its non-empty values."""
    # A header row counts its file once per column name; a record counts one value of its inferred type per field.
    names_expr = "CASE WHEN record_no = 0 THEN array_distinct(header) WHEN size(fields) = size(header) THEN header END"
    cells = (
        _explode_lines(_parse_csv_files(files))
        .selectExpr(
            "record_no = 0 AS is_header",
            "fields",
            f"posexplode({names_expr}) AS (place, column_name)",
        )
        .withColumn("text", csv_text.unquote_field("get(fields, place)"))
    )
    value_type = when(expr("text != ''"), infer_type_name("text")).alias("kind")
    return (
        cells.groupBy("column_name", value_type)
        .agg(
            expr("count_if(is_header) AS files"), expr("count_if(text != '') AS cells")
        )
        .groupBy("column_name")
        .agg(
            expr("sum(files) AS file_count"),
            expr("sum(cells) AS value_count"),
            expr(
                "coalesce(min_by(kind, struct(-cells, kind)), 'string') AS inferred_type"
            ),
            expr("sum(cells) - max(cells) AS other_kind_count"),
        )
    )
