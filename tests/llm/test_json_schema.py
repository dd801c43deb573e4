"""Tests for JSON Schema validation. All schemas and values are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json, sort_array

from quayside.llm.json_schema import find_schema_violations
from tests.helpers import create_df

TREE_SCHEMA = {
    "$ref": "#/$defs/tree",
    "$defs": {
        "tree": {
            "properties": {
                "size": {"type": "integer"},
                "below": {"items": {"$ref": "#/$defs/tree"}},
            }
        },
    },
}
NULLABLE_STRING_SCHEMA = {"anyOf": [{"type": "string"}, {"type": "null"}]}


def build_nested_tree(depth, leaf):
    return {"below": [build_nested_tree(depth - 1, leaf)]} if depth else leaf


CASES = [
    ({"const": {"a": 1, "b": 2}}, {"b": 2, "a": 1}, []),
    ({"const": "1"}, 1, ["$: const"]),
    ({"const": None}, 0, ["$: const"]),
    ({"const": None}, None, []),
    (
        {"exclusiveMinimum": 0, "exclusiveMaximum": 0},
        0,
        ["$: exclusiveMaximum", "$: exclusiveMinimum"],
    ),
    ({"items": {"multipleOf": 0.1}}, [0.3, -0.35, "0.35"], ["$[1]: multipleOf"]),
    ({"items": {"pattern": "^[a-z]+-\\d"}}, ["ab-12", "AB-12", 7], ["$[1]: pattern"]),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2, "a": 1}], ["$: uniqueItems"]),
    ({"uniqueItems": True}, [1, "1", None], []),
    (
        {"prefixItems": [{"type": "string"}], "items": False},
        [1, 2],
        ["$[0]: type", "$[1]: not allowed"],
    ),
    (
        {"minProperties": 2, "maxProperties": 0},
        {"a": 1},
        ["$: maxProperties", "$: minProperties"],
    ),
    (
        {"additionalProperties": NULLABLE_STRING_SCHEMA},
        {"a\nb": 1, "a\tb": None},
        ["$.a%0Ab: anyOf"],
    ),
    ({"items": NULLABLE_STRING_SCHEMA}, [None] * 20_000 + [1], ["$[20000]: anyOf"]),
    (
        {"allOf": [NULLABLE_STRING_SCHEMA, {"anyOf": [{"type": "number"}]}]},
        1,
        ["$: anyOf"],
    ),
    (
        {"items": {"oneOf": [{"minimum": 2}, {"multipleOf": 2}]}},
        [0, 1, 2, 3],
        ["$[1]: oneOf", "$[2]: oneOf"],
    ),
    ({"items": {"not": NULLABLE_STRING_SCHEMA}}, [1, ""], ["$[1]: not"]),
    (TREE_SCHEMA, build_nested_tree(40, {"size": 1}), []),
    (
        TREE_SCHEMA,
        build_nested_tree(40, {"size": "1"}),
        ["$" + ".below[0]" * 40 + ".size: type"],
    ),
    ({"$ref": "#", "type": "string"}, "a loop", []),
    ({"$ref": "#/$defs/gone"}, 1, ["$: not allowed"]),
    ({"$ref": "other.json"}, 1, ["$: not allowed"]),
    ({"$ref": "#/a~1b/1", "a/b": [False, {"type": "null"}]}, 1, ["$: type"]),
]


def collect_violations(spark, cases):
    cases_df = create_df(
        spark,
        "schema string, value string",
        [tuple(map(json.dumps, case[:2])) for case in cases],
    )
    return [
        row[0]
        for row in cases_df.select(
            sort_array(find_schema_violations(parse_json("value"), col("schema")))
        ).collect()
    ]


@pytest.fixture(scope="module")
def found(spark):
    return collect_violations(spark, CASES)


@pytest.mark.parametrize("at", range(len(CASES)))
def test_violation_reports_path_and_keyword(found, at):
    assert found[at] == CASES[at][2]


def random_schema(rng, depth):
    if not depth:
        return {rng.choice(["minimum", "maximum", "const"]): rng.randint(0, 4)}
    keywords = rng.sample(
        ["allOf", "anyOf", "oneOf", "not", "items"], rng.randint(1, 2)
    )
    subschemas = {
        keyword: [random_schema(rng, rng.randrange(depth)) for _ in range(2)]
        for keyword in keywords
    }
    return {
        keyword: schemas if keyword.endswith("Of") else schemas[0]
        for keyword, schemas in subschemas.items()
    }


def matches_schema(schema, value):
    is_list = isinstance(value, list)
    validators = {
        "minimum": lambda bound: is_list or value >= bound,
        "maximum": lambda bound: is_list or value <= bound,
        "const": lambda expected: value == expected,
        "allOf": lambda schemas: all(
            matches_schema(subschema, value) for subschema in schemas
        ),
        "anyOf": lambda schemas: any(
            matches_schema(subschema, value) for subschema in schemas
        ),
        "oneOf": lambda schemas: sum(
            matches_schema(subschema, value) for subschema in schemas
        )
        == 1,
        "not": lambda subschema: not matches_schema(subschema, value),
        "items": lambda subschema: not is_list
        or all(matches_schema(subschema, element) for element in value),
    }
    return all(validators[keyword](argument) for keyword, argument in schema.items())


def test_nested_combinators_match_recursive_validator(spark):
    rng = random.Random(0)
    values = [0, 1, 2, 3, 4, [], [1], [0, 4], [[2], 3]]
    cases = [(random_schema(rng, 4), rng.choice(values)) for _ in range(1000)]
    expected = [matches_schema(*case) for case in cases]
    assert 200 < sum(expected) < 800
    assert [
        not violations for violations in collect_violations(spark, cases)
    ] == expected
