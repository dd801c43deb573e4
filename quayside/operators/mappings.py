"""Parse the table mapping rules of many tasks in bulk and resolve the tables they select.

`tasks` has one row per saved revision: task_id, revision, source_id and table_mappings, a JSON
document. For the mapping of a single running task, see `quayside.plans.mapping`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, posexplode_outer

from quayside.functions.json_text import (
    parse_json_fields_strict,
    parse_json_fields,
    nullify_stringified_elements,
)
from quayside.functions.patterns import (
    matches,
    name_join_keys,
    pattern_join_key,
    pattern_literal_lengths,
)
from quayside.operators.scans import get_current_tables
from quayside.operators.skew import HotKeys, get_max_row_per_key
from quayside.storage.scratch import materialize
from quayside.vocabulary import EXCLUDE, INCLUDE, SELECTION

# Schema of a single rule in a mapping document.
RULE_SCHEMA = """
    `rule-type` string,
    `rule-id` string,
    `object-locator` struct<`schema-name`: string, `table-name`: string>,
    `rule-action` string"""


def _explode_rules(revisions: DataFrame) -> DataFrame:
    """Explode each revision's table_mappings into one row per rule."""
    raw_rules = parse_json_fields_strict("table_mappings", "rules array<string>")[
        "rules"
    ]
    rule_objects = nullify_stringified_elements(raw_rules, "table_mappings", "rules")
    passthrough_columns = [
        name for name in revisions.columns if name != "table_mappings"
    ]
    return (
        revisions.select(
            *passthrough_columns,
            posexplode_outer(rule_objects).alias("position", "text"),
        )
        .withColumn("rule", parse_json_fields("text", RULE_SCHEMA))
        .selectExpr(
            *passthrough_columns,
            "coalesce(position + 1, 0) AS rule_no",
            "rule.`rule-id` AS rule_id",
            "rule.`rule-type` AS rule_type",
            "rule.`rule-action` AS rule_action",
            "rule.`object-locator`.`schema-name` AS schema_pattern",
            "rule.`object-locator`.`table-name` AS table_pattern",
            f"""CASE WHEN position IS NULL THEN 'no_rules'
                     WHEN NOT rule_type <=> '{SELECTION}' THEN 'bad_type'
                     WHEN schema_pattern IS NULL OR table_pattern IS NULL THEN 'bad_locator'
                     WHEN rule_action IS NULL OR rule_action NOT IN ('{INCLUDE}', '{EXCLUDE}') THEN 'bad_action'
                END AS problem""",
        )
    )


def parse_mapping_rules(tasks: DataFrame) -> DataFrame:
    """Return one row per rule of every revision, with `problem` set if the rule is invalid.

    A mapping that is missing, isn't valid JSON or has no rules produces one row with rule_no 0.
    """
    return _explode_rules(
        tasks.select("task_id", "revision", "table_mappings").distinct()
    )


def get_selected_tables(tasks: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the tables that each task's current mapping selects from its source's latest scan.

    A table is selected if at least one rule includes it and none excludes it. A task that selects nothing
    produces one row with the reason: `bad_mapping` or `no_match`.
    """
    revisions = tasks.select("task_id", "revision", "source_id", "table_mappings")
    current_rules = _explode_rules(
        get_max_row_per_key(revisions, ["task_id"], ["revision"])
    )
    # Each window partition holds one document's rules. They are used three times, so materialize to parse them once.
    rules = materialize(
        current_rules.selectExpr(
            "*", "count(problem) OVER (PARTITION BY task_id) = 0 AS usable"
        ),
        "rules",
    )
    selected = (
        candidate_pairs(rules.filter("usable AND task_id IS NOT NULL"), scans)
        .filter(matches(col("schema_name"), col("schema_pattern")))
        .filter(matches(col("table_name"), col("table_pattern")))
        .groupBy("task_id", "schema_name", "table_name", "row_estimate")
        .agg(expr(f"bool_and(rule_action = '{INCLUDE}') AS only_included"))
        .filter("only_included")
        .selectExpr(
            "task_id",
            "schema_name",
            "table_name",
            "'selected' AS outcome",
            "row_estimate",
        )
    )
    selected = materialize(selected, "selected")
    unmatched_tasks = rules.filter("rule_no <= 1").join(
        selected.select("task_id").distinct(), "task_id", "left_anti"
    )
    reasons = unmatched_tasks.selectExpr(
        "task_id", "IF(usable, 'no_match', 'bad_mapping') AS outcome"
    )
    return selected.unionByName(reasons, allowMissingColumns=True)


def candidate_pairs(rules: DataFrame, scans: DataFrame) -> DataFrame:
    """Join each rule to its source's current tables on the literal parts of its patterns.

    Join keys are name substrings of only the lengths that the source's rules use, so every pair is a match
    unless a pattern has three or more wildcards. Both sides are salted, so a source with very many tables,
    rules or both is spread across Spark tasks.
    """
    table_hot_keys = HotKeys(scans, ["source_id"])
    rule_hot_keys = HotKeys(rules, ["source_id"])
    parts = ("schema", "table")
    literal_lengths = rules.select(
        "source_id",
        *[
            pattern_literal_lengths(f"{part}_pattern").alias(f"{part}_shape")
            for part in parts
        ],
    )
    tables = get_current_tables(scans, "row_estimate", large_sources=table_hot_keys)
    tables = table_hot_keys.join(tables, literal_lengths.distinct(), ["source_id"])
    rules = rules.select(
        "task_id", "source_id", "rule_action", "schema_pattern", "table_pattern"
    )
    for part in parts:
        tables = tables.withColumn(
            f"{part}_anchor", explode(name_join_keys(f"{part}_name", f"{part}_shape"))
        )
        rules = rules.withColumn(f"{part}_anchor", pattern_join_key(f"{part}_pattern"))
    tables, rules, join_keys = table_hot_keys.salt(
        tables, rules, ["source_id", "schema_anchor", "table_anchor"]
    )
    rules, tables, join_keys = rule_hot_keys.salt(rules, tables, join_keys)
    return tables.join(rules, join_keys)
