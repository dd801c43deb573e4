"""Validate JSON against a JSON Schema stored in a column, using only built-in Spark functions.

Keywords in `KEYWORDS_SCHEMA` are enforced at any depth; others are ignored. References may point anywhere
within the schema and may be recursive. An unresolvable reference is a violation. Patterns use Java regex
syntax, and an invalid pattern fails the job.

The value and schema are traversed together, breadth first. A violation is encoded as its enclosing anyOf,
oneOf and not branches, one per line, followed by its message. These combinators are then evaluated bottom
up, based on which of their branches have no violations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    array_union,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    from_json,
    get,
    least,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    parse_json,
    regexp_count,
    regexp_like,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_mod,
    try_parse_json,
    url_encode,
    when,
    xxhash64,
)

from quayside.llm.frames import let

# Nested schemas and lists of types are parsed as strings, so they remain raw JSON.
KEYWORDS_SCHEMA = """
    type string, enum array<variant>, const variant,
    minimum double, maximum double, exclusiveMinimum double, exclusiveMaximum double, multipleOf decimal(38, 18),
    minLength bigint, maxLength bigint, pattern string,
    items string, prefixItems array<string>, minItems bigint, maxItems bigint, uniqueItems boolean,
    properties map<string, string>, additionalProperties string, required array<string>,
    minProperties bigint, maxProperties bigint,
    `$ref` string, allOf array<string>, anyOf array<string>, oneOf array<string>, `not` string"""

# `followed` tracks the references already followed for the node's value, to detect cycles.
NODE_ARRAY_TYPE = "array<struct<branch: string, path: string, json: string, schema: string, followed: array<string>>>"
STRING_ARRAY_TYPE = "array<string>"

# Maps a JSON value's first character to its type; anything else is a number.
TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# The nesting limit of Spark's JSON parser.
MAX_NESTING_DEPTH = 1000


def parse_json_strict(text: Column) -> Column:
    """Parse text into a variant, or return null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel, which is the second element only if nothing trails the value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        wrapped.cast("array<variant>"),
        lambda items: when(get(items, 1).try_cast("long") == sentinel, items[0]),
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a JSON Schema string and return an array of violations such as `$.limit: maximum`."""

    def make_state(nodes: Column, found: Column, branches: Column) -> Column:
        return struct(
            nodes.alias("nodes"), found.alias("found"), branches.alias("branches")
        )

    def visit_level(state: Column, _: Column) -> Column:
        def merge_results(results: Column) -> Column:
            violations = concat(state["found"], flatten(results["found"]))
            branches_deepest_first = concat(
                array(flatten(results["branches"])), state["branches"]
            )
            return make_state(
                flatten(results["children"]), violations, branches_deepest_first
            )

        results = transform(state["nodes"], lambda node: _visit_node(node, schema))
        return when(size(state["nodes"]) > 0, let(results, merge_results)).otherwise(
            state
        )

    def finalize_violations(state: Column) -> Column:
        violations = aggregate(
            state["branches"], state["found"], _add_choice_violations
        )
        top_level_violations = F.filter(
            violations, lambda violation: _get_parent(violation) == ""
        )
        return transform(
            top_level_violations, lambda violation: substring_index(violation, "\t", -1)
        )

    empty_array = array().cast(STRING_ARRAY_TYPE)
    json_text = _to_json_text(value)
    root = _filter_nodes_with_schema(
        array(_make_node(lit(""), lit("$"), json_text, schema, empty_array))
    )
    # The number of objects in a schema bounds the length of any path through it, unless references re-enter it.
    max_steps = coalesce(regexp_count(schema, lit(r"\{")), lit(0)) + 1
    max_depth = least(regexp_count(json_text, lit(r"[{\[]")), lit(MAX_NESTING_DEPTH))
    levels = sequence(
        lit(1),
        when(schema.contains("$ref"), max_steps * (max_depth + 2)).otherwise(max_steps),
    )
    return aggregate(
        levels,
        make_state(root, empty_array, array().cast(f"array<{STRING_ARRAY_TYPE}>")),
        visit_level,
        finalize_violations,
    )


def _to_json_text(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _make_node(
    branch: Column, path: Column, json: Column, schema: Column, followed_refs: Column
) -> Column:
    fields = dict(
        branch=branch, path=path, json=json, schema=schema, followed=followed_refs
    )
    return struct(*[value.alias(name) for name, value in fields.items()])


def _filter_nodes_with_schema(nodes: Column) -> Column:
    return F.filter(
        coalesce(nodes, array()).cast(NODE_ARRAY_TYPE),
        lambda node: node["schema"].isNotNull(),
    )


def _format_violation(node: Column, keyword: str) -> Column:
    """Encode a violation. The schema hash distinguishes combinators that different schemas apply to the same value."""
    return format_string(
        f"%s\n%d\t%s: {keyword}", node["branch"], xxhash64(node["schema"]), node["path"]
    )


def _get_parent(lines: Column) -> Column:
    """Drop the last line to get a violation's enclosing branch, or the combinator violation a branch belongs to."""
    return left(lines, length(lines) - length(substring_index(lines, "\n", -1)) - 1)


def _visit_node(node: Column, root_schema: Column) -> Column:
    """Validate one value against one schema and return its violations, child nodes and new combinator branches."""
    value = parse_json(node["json"])
    type_map = create_map(
        *[lit(part) for entry in TYPES_BY_FIRST_CHAR.items() for part in entry]
    )
    parsed = struct(
        from_json(node["schema"], KEYWORDS_SCHEMA).alias("rule"),
        coalesce(type_map[substring(node["json"], 1, 1)], lit("number")).alias("type"),
        when(
            node["json"].startswith("{"), value.try_cast("map<string, variant>")
        ).alias("members"),
        when(
            node["json"].startswith("["),
            transform(value.try_cast("array<variant>"), _to_json_text),
        ).alias("elements"),
        when(node["json"].startswith('"'), value.cast("string")).alias("text"),
        when(
            substring(node["json"], 1, 1).between("-", "9"),
            node["json"].try_cast("double"),
        ).alias("number"),
    )

    def build_result(parsed_node: Column) -> Column:
        alternatives = _expand_alternatives(node, parsed_node["rule"])
        children = concat(
            _expand_children(node, parsed_node),
            _expand_subschemas(node, parsed_node["rule"], root_schema),
            alternatives,
        )
        return struct(
            _check_keywords(node, parsed_node).alias("found"),
            children.alias("children"),
            alternatives.branch.alias("branches"),
        )

    return let(parsed, build_result)


def _check_keywords(node: Column, parsed_node: Column) -> Column:
    rule = parsed_node["rule"]
    number = parsed_node["number"]
    text = parsed_node["text"]
    elements = parsed_node["elements"]
    keys = map_keys(parsed_node["members"])
    decimal_value = when(number.isNotNull(), node["json"].try_cast("decimal(38, 18)"))
    is_valid_integer = rule["type"].contains("integer") & (number % 1).eqNullSafe(0)
    failure_conditions = {
        "not allowed": node["schema"] == "false",
        "type": ~(rule["type"].contains(parsed_node["type"]) | is_valid_integer),
        "enum": ~array_contains(transform(rule["enum"], _to_json_text), node["json"]),
        "const": to_json(rule["const"]) != node["json"],
        "minimum": number < rule["minimum"],
        "maximum": number > rule["maximum"],
        "exclusiveMinimum": number <= rule["exclusiveMinimum"],
        "exclusiveMaximum": number >= rule["exclusiveMaximum"],
        "multipleOf": try_mod(decimal_value, rule["multipleOf"]) != 0,
        "minLength": rule["minLength"] > length(text),
        "maxLength": rule["maxLength"] < length(text),
        "pattern": ~regexp_like(text, rule["pattern"]),
        "minItems": array_size(elements) < rule["minItems"],
        "maxItems": array_size(elements) > rule["maxItems"],
        "uniqueItems": rule["uniqueItems"]
        & (array_size(array_distinct(elements)) < array_size(elements)),
        "required": array_size(array_except(rule["required"], keys)) > 0,
        "minProperties": array_size(keys) < rule["minProperties"],
        "maxProperties": array_size(keys) > rule["maxProperties"],
    }
    return array_compact(
        array(
            *[
                when(condition, _format_violation(node, keyword))
                for keyword, condition in failure_conditions.items()
            ]
        )
    )


def _expand_children(node: Column, parsed_node: Column) -> Column:
    """Return a node for each object property or array element that has a schema."""
    rule = parsed_node["rule"]
    empty_refs = array().cast(STRING_ARRAY_TYPE)

    def make_property_node(entry: Column) -> Column:
        schema = coalesce(
            rule["properties"][entry["key"]], rule["additionalProperties"]
        )
        path = concat(node["path"], lit("."), url_encode(entry["key"]))
        return _make_node(
            node["branch"], path, _to_json_text(entry["value"]), schema, empty_refs
        )

    def make_element_node(json: Column, index: Column) -> Column:
        schema = coalesce(get(rule["prefixItems"], index), rule["items"])
        return _make_node(
            node["branch"],
            format_string("%s[%d]", node["path"], index),
            json,
            schema,
            empty_refs,
        )

    property_nodes = transform(map_entries(parsed_node["members"]), make_property_node)
    element_nodes = transform(parsed_node["elements"], make_element_node)
    return _filter_nodes_with_schema(coalesce(property_nodes, element_nodes))


def _expand_subschemas(node: Column, rule: Column, root_schema: Column) -> Column:
    """Return nodes that pair the same value with each allOf and $ref subschema, skipping circular references."""
    reference = rule["$ref"]
    followed_refs = array_append(node["followed"], reference)
    ref_node = node.withField("schema", _resolve_ref(reference, root_schema)).withField(
        "followed", followed_refs
    )
    return concat(
        _filter_nodes_with_schema(
            transform(rule["allOf"], lambda schema: node.withField("schema", schema))
        ),
        _filter_nodes_with_schema(
            when(~array_contains(node["followed"], reference), array(ref_node))
        ),
    )


def _resolve_ref(reference: Column, root_schema: Column) -> Column:
    """Resolve a JSON Pointer such as `#/$defs/point`, falling back to the `false` schema, which rejects everything."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        array_element = get(from_json(schema, STRING_ARRAY_TYPE), name.try_cast("int"))
        return when(schema.startswith("["), array_element).otherwise(
            from_json(schema, "map<string, string>")[name]
        )

    segments = split(reference, "/")
    resolved = aggregate(
        F.slice(segments, 2, size(segments)),
        when(segments[0] == "#", root_schema),
        resolve_segment,
    )
    return coalesce(resolved, lit("false"))


def _expand_alternatives(node: Column, rule: Column) -> Column:
    """Return nodes that pair the same value with each anyOf, oneOf and not subschema, each in a new branch."""

    def make_branch_nodes(keyword: str, schemas: Column) -> Column:
        def make_branch_node(schema: Column, index: Column) -> Column:
            branch_path = concat_ws("\n", _format_violation(node, keyword), index)
            return node.withField("branch", branch_path).withField("schema", schema)

        return _filter_nodes_with_schema(transform(schemas, make_branch_node))

    negated_schemas = when(rule["not"].isNotNull(), array(rule["not"]))
    return concat(
        make_branch_nodes("anyOf", rule["anyOf"]),
        make_branch_nodes("oneOf", rule["oneOf"]),
        make_branch_nodes("not", negated_schemas),
    )


def _add_choice_violations(found: Column, branches: Column) -> Column:
    """Append one level's anyOf, oneOf and not violations. `found` must already include those of all deeper levels."""

    def find_failed_combinators(matched: Column) -> Column:
        def has_too_many_matches(combinator: Column, index: Column) -> Column:
            return combinator.endswith(": not") | (
                combinator.endswith(": oneOf") & (combinator == get(matched, index - 1))
            )

        unmatched = array_except(transform(branches, _get_parent), matched)
        return array_union(
            F.filter(unmatched, lambda combinator: ~combinator.endswith(": not")),
            F.filter(matched, has_too_many_matches),
        )

    valid_branches = array_except(branches, transform(found, _get_parent))
    combinator_violations = let(
        sort_array(transform(valid_branches, _get_parent)), find_failed_combinators
    )
    return when(size(branches) > 0, concat(found, combinator_violations)).otherwise(
        found
    )
