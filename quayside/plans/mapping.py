"""Table mapping rules that select which source tables a task loads."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from quayside.errors import MappingError
from quayside.functions.names import TableName
from quayside.functions.patterns import name_matches
from quayside.sources.base import DEFAULT_SCHEMA
from quayside.storage.folders import read_text_file
from quayside.vocabulary import EXCLUDE, INCLUDE, SELECTION


class Rule(NamedTuple):
    action: str
    schema_pattern: str
    table_pattern: str

    def names(self, table: TableName) -> bool:
        return name_matches(table.schema, self.schema_pattern) and name_matches(
            table.table, self.table_pattern
        )


def _parse_rule(rule_no: int, entry: Any) -> Rule:
    match entry:
        case {"rule-type": rule_type} if rule_type != SELECTION:
            raise MappingError(f"rule {rule_no} has the unknown type {rule_type!r}")
        case {"rule-action": action} if action not in (INCLUDE, EXCLUDE):
            raise MappingError(f"rule {rule_no} has the unknown action {action!r}")
        case {
            "rule-type": _,
            "rule-action": action,
            "object-locator": {
                "schema-name": str(schema_pattern),
                "table-name": str(table_pattern),
            },
        }:
            return Rule(action, schema_pattern, table_pattern)
    raise MappingError(
        f"rule {rule_no} needs a type, an action, a schema name and a table name"
    )


@dataclass(frozen=True)
class TableMapping:
    """A validated table mapping document. Runs compare its `text` to detect mapping changes."""

    text: str
    rules: tuple[Rule, ...]

    @classmethod
    def parse(cls, text: str) -> TableMapping:
        try:
            document = json.loads(text)
        except json.JSONDecodeError as error:
            raise MappingError(f"the mapping is not valid JSON: {error}") from error
        match document:
            case {"rules": [_, *_] as entries}:
                return cls(
                    text,
                    tuple(
                        _parse_rule(rule_no, entry)
                        for rule_no, entry in enumerate(entries, start=1)
                    ),
                )
        raise MappingError("the mapping has no rules")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TableMapping:
        return cls.parse(read_text_file(spark, path))

    @classmethod
    def of(
        cls, *include: str, exclude: Sequence[str] = (), schema: str = DEFAULT_SCHEMA
    ) -> TableMapping:
        """Build a mapping with one rule per table pattern."""
        actions = [(INCLUDE, pattern) for pattern in include] + [
            (EXCLUDE, pattern) for pattern in exclude
        ]
        rules = [
            {
                "rule-type": SELECTION,
                "rule-id": str(rule_no),
                "rule-name": f"{action} {pattern}",
                "object-locator": {"schema-name": schema, "table-name": pattern},
                "rule-action": action,
            }
            for rule_no, (action, pattern) in enumerate(actions, start=1)
        ]
        return cls.parse(json.dumps({"rules": rules}, indent=2))

    def select(self, tables: Iterable[TableName]) -> list[TableName]:
        """Return the tables that match at least one include rule and no exclude rule."""
        selected = [
            table
            for table in tables
            if {rule.action for rule in self.rules if rule.names(table)} == {INCLUDE}
        ]
        if not selected:
            raise MappingError("the mapping selects none of the source's tables")
        return selected
