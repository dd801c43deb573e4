"""Column expressions for parsing the full text of RFC 4180 CSV files.

Spark's CSV reader requires the same column order in all files, and exposes neither a record's position nor
whether a field was quoted. These limitations make it unsuitable for validating landed files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The possessive quantifier prevents a regex stack overflow on fields with many quotes.
_LINE_PATTERN = r'([^"\n]*(?:"[^"]*"[^"\n]*)*+)\n'
_FIELD_PATTERN = r'([^",]*(?:"[^"]*"[^",]*)*+),'


def is_truncated(text: str) -> Column:
    """Check whether a file ends mid-line or inside a quoted field."""
    quote_count = f"""octet_length({text}) - octet_length(replace({text}, '"'))"""
    return expr(f"NOT endswith({text}, chr(10)) OR ({quote_count}) & 1 = 1")


def split_csv_lines(text: str) -> Column:
    """Split a complete file into lines without trailing line feeds. Line feeds inside quotes don't end a line."""
    return expr(f"regexp_extract_all({text}, r'{_LINE_PATTERN}')")


def fields(line: str) -> Column:
    """Split a line into fields, preserving their original quoting."""
    return expr(_fields(line))


def unquote_field(field: str) -> Column:
    """Unquote and unescape a field. An empty, unquoted field becomes null."""
    return expr(_unquote_field_sql(field))


def parse_header(line: str) -> Column:
    """Parse a header line into lowercase column names."""
    return expr(
        f"transform({_fields(line)}, name -> lower(coalesce({_unquote_field_sql('name')}, '')))"
    )


def _fields(line: str) -> str:
    return f"""IF(contains({line}, '"'), regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'), split({line}, ','))"""


def _unquote_field_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} != '' THEN {field} END"""
