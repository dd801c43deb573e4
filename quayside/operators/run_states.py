"""Parse and merge the saved state of many deployments: their provisioned resources and last run time.

A state document is `{"last_run": TIMESTAMP, "resources": {TYPE: {KEY: VALUE}}}`. A document that is
missing, is truncated or has no resources object is treated as empty.

For merging, documents and logged updates are both flattened into entries: one row per key they set, plus one
with a null type and key that holds the deployment's `last_run`. The latest entry for each key takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, posexplode_outer, when

from quayside.functions.conversion import parse_iso_timestamp
from quayside.functions.json_text import (
    parse_json_fields_strict,
    parse_json_fields,
    nullify_stringified_values,
)
from quayside.operators.skew import HotKeys, repartition_if_small, get_max_row_per_key

ENTRY_KEYS = ["deployment_id", "resource_type", "entry_key"]

# Type of the key-value pairs saved under one resource type.
SECTION_TYPE = "map<string, string>"


def _parse_state_documents(states: DataFrame) -> DataFrame:
    """Parse state documents into `readable`, `last_run` and `resources`, a map from resource type to JSON text."""
    document = parse_json_fields_strict(
        "state_json", "last_run string, resources map<string, string>"
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse the document again.
    parsed = repartition_if_small(states, "deployment_id").select(
        "*", inline(array(document))
    )
    is_readable = col("resources").isNotNull()
    return parsed.select(
        "deployment_id",
        is_readable.alias("readable"),
        when(is_readable, parse_iso_timestamp("last_run")).alias("last_run"),
        nullify_stringified_values("resources", "state_json", "resources").alias(
            "resources"
        ),
    )


def get_reusable_resources(states: DataFrame) -> DataFrame:
    """Return the source database and bucket that each deployment can reuse on restart."""
    sections = {
        name: parse_json_fields(f"resources.{name}", SECTION_TYPE)
        for name in ("database", "storage")
    }
    return (
        _parse_state_documents(states)
        .withColumns(sections)
        .selectExpr(
            "deployment_id",
            "readable",
            "last_run",
            "database.instance_id AS instance_id",
            "database.endpoint AS endpoint",
            "storage.bucket_name AS bucket_name",
            "(database.instance_id != '' AND database.endpoint != '') IS TRUE AS reuse_source",
            "(storage.bucket_name != '') IS TRUE AS reuse_bucket",
        )
    )


def get_saved_entries(states: DataFrame) -> DataFrame:
    """Flatten state documents into entries that sort before every update."""
    sections = _parse_state_documents(states).selectExpr(
        "*",
        "inline(array_append(map_entries(resources), NULL)) AS (resource_type, section)",
    )
    exploded_entries = posexplode_outer(
        parse_json_fields("section", SECTION_TYPE)
    ).alias("position", "entry_key", "entry_value")
    return (
        sections.select("deployment_id", "resource_type", "last_run", exploded_entries)
        .filter("resource_type IS NULL OR entry_key IS NOT NULL")
        .selectExpr(
            *ENTRY_KEYS,
            "entry_value",
            "IF(resource_type IS NULL, last_run, NULL) AS last_run",
            "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
            "CAST(NULL AS BIGINT) AS update_id",
            "position",
        )
    )


def get_updated_entries(updates: DataFrame) -> DataFrame:
    """Flatten logged updates into entries. Every update also sets its deployment's `last_run`."""
    keyed_entries = "IF(resource_type = 'last_run', NULL, filter(entries, e -> e.entry_key IS NOT NULL))"
    return updates.selectExpr(
        "*",
        f"posexplode(array_append(coalesce({keyed_entries}, array()), NULL)) AS (position, entry)",
    ).selectExpr(
        "deployment_id",
        "IF(entry IS NULL, NULL, resource_type) AS resource_type",
        "entry.entry_key",
        "entry.entry_value",
        "IF(entry IS NULL, updated_at, NULL) AS last_run",
        "updated_at",
        "update_id",
        "position",
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per key. Tombstones are kept so that an out-of-order update can't restore a key."""
    return get_max_row_per_key(
        entries, ENTRY_KEYS, ["updated_at", "update_id", "position"]
    )


def get_current_values(entries: DataFrame) -> DataFrame:
    """Return the non-null values from the output of `newest_entries`, each with its deployment's `last_run`."""
    values = entries.filter("entry_value IS NOT NULL").select(
        *ENTRY_KEYS, "entry_value"
    )
    last_run_times = entries.filter("resource_type IS NULL").select(
        "deployment_id", "last_run"
    )
    return HotKeys(entries, ["deployment_id"]).join(
        values, last_run_times, ["deployment_id"], "left"
    )
