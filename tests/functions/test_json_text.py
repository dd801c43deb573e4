from quayside.functions.json_text import (
    parse_json_fields_strict,
    parse_json_fields,
    nullify_stringified_elements,
    nullify_stringified_values,
)
from tests.helpers import create_df


def evaluate(spark, column, texts):
    return [
        row[0]
        for row in create_df(spark, "text string", [(text,) for text in texts])
        .select(column)
        .collect()
    ]


def test_strict_parsing_accepts_only_valid_json_objects(spark):
    # Synthetic malformed documents; Spark's built-in parser would accept many of them.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a": 1',
        "",
    ]
    malformed += [
        '{"a": 1, "b": tru}',
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": "\t"}',
        '{"a": 1, "b": 01}',
        '{"a": 1,}',
    ]
    actual = evaluate(
        spark,
        parse_json_fields_strict("text", "a string")["a"],
        [' {"a": 1, "seal": []}\n', *malformed],
    )
    assert actual == ["1", *[None] * len(malformed)]


def test_non_string_values_are_returned_as_compact_json(spark):
    texts = [
        '{"a": {"z": [1, true], "b": null}}',
        '{"a": "\\u00e9\\n"}',
        '{"a": null}',
        '{"A": "x"}',
        '{"a": ""}',
    ]
    actual = evaluate(spark, parse_json_fields_strict("text", "a string")["a"], texts)
    assert actual == ['{"z":[1,true],"b":null}', "\u00e9\n", None, None, ""]


def test_nullifies_stringified_objects_but_keeps_nested_objects(spark):
    array_json = '{"m": [{"k": 1}, "{\\"k\\": 1}"]}'
    map_json = '{"m": {"a": {"k": 1}, "b": "{\\"k\\": 1}"}}'
    elements = nullify_stringified_elements(
        parse_json_fields("text", "m array<string>")["m"], "text", "m"
    )
    values = nullify_stringified_values(
        "from_json(text, 'm map<string, string>').m", "text", "m"
    )
    assert evaluate(spark, elements, [array_json]) == [['{"k":1}', None]]
    assert evaluate(spark, values, [map_json]) == [{"a": '{"k":1}', "b": None}]
