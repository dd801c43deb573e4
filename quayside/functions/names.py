"""Helpers for table and column names, which may contain dots, spaces and quotes."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)


class TableName(NamedTuple):
    schema: str
    table: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def normalize_type(data_type: DataType) -> DataType:
    """Recursively remove not-null constraints and string length limits from a type."""
    match data_type:
        case VarcharType() | CharType():
            return StringType()
        case MapType():
            return MapType(
                normalize_type(data_type.keyType), normalize_type(data_type.valueType)
            )
        case ArrayType():
            return ArrayType(normalize_type(data_type.elementType))
        case StructType():
            return normalize_schema(data_type)
    return data_type


def normalize_schema(schema: StructType) -> StructType:
    """Keep only field names and normalized types, so that two schemas of the same table compare equal."""
    return StructType(
        [StructField(field.name, normalize_type(field.dataType)) for field in schema]
    )


def schema_from_json(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def sql_string_literal(text: str) -> str:
    """Escape `text` as a Spark SQL string literal, for statements that can't be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
