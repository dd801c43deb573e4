"""Strict casting of strings to typed values.

Spark's casts are lenient: they trim whitespace and accept `2024-1-5` or `+7`. Loads must not silently
coerce malformed values, so a string has to match the expected format exactly before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_INTEGER_PATTERN = "-?[0-9]+"
_FLOAT_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = "(?:Z|[-+][0-9]{2}(?::[0-9]{2}){1,2})"

_TYPE_PATTERNS = {
    ByteType: _INTEGER_PATTERN,
    ShortType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    FloatType: _FLOAT_PATTERN,
    DoubleType: _FLOAT_PATTERN,
    BooleanType: "true|false|0|1",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    TimestampType: f"{_DATE_PATTERN} {_TIME_PATTERN}{_UTC_OFFSET_PATTERN}",
}


def _cast_if_matches_sql(text: str, pattern: str, data_type: DataType) -> str:
    return rf"IF({text} RLIKE r'\A(?:{pattern})\z', try_cast({text} AS {data_type.simpleString()}), NULL)"


def _strict_cast_sql(text: str, data_type: DataType) -> str:
    if isinstance(data_type, (VarcharType, CharType)):
        return f"IF(length({text}) <= {data_type.length}, {text}, NULL)"
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        return _cast_if_matches_sql(
            text,
            rf"{_INTEGER_PATTERN}(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?",
            data_type,
        )
    if type(data_type) not in _TYPE_PATTERNS:
        raise TypeError(f"text can't be converted to {data_type.simpleString()}")
    return _cast_if_matches_sql(text, _TYPE_PATTERNS[type(data_type)], data_type)


def try_cast_strict(text: str, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is invalid. Values are never trimmed or truncated."""
    return expr(_strict_cast_sql(text, data_type))


def parse_iso_timestamp(text: str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.SSSSSS]` as timestamp_ntz, or return null. A space may replace the T."""
    return expr(
        _cast_if_matches_sql(
            text, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}", TimestampNTZType()
        )
    )


def infer_type_name(text: str) -> Column:
    """Return the name of the narrowest type that can represent `text`: bigint, date, timestamp_ntz or string."""
    types = (LongType(), DateType(), TimestampNTZType())
    when_clauses = " ".join(
        f"WHEN {_strict_cast_sql(text, t)} IS NOT NULL THEN '{t.simpleString()}'"
        for t in types
    )
    # Fast path: digits and the minus sign sort before the colon, so most words skip regex matching.
    return expr(
        f"CASE WHEN {text} >= ':' THEN 'string' {when_clauses} ELSE 'string' END"
    )
