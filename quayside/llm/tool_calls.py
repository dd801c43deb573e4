"""Convert chat logs with tool calls to canonical JSON for training. Runs entirely in the JVM.

Calls are matched to results with hash joins on conversation and call ID. Each call becomes a separate
message, immediately followed by its result and ordered after all the calls it depends on.

Matching and ordering use only IDs. Message text is shuffled once, to group it by conversation. It is
also sorted across partitions only for conversations that are too long for a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from quayside.llm.frames import broadcast_if_small, with_prefix_sums
from quayside.llm.json_schema import parse_json_strict, find_schema_violations
from quayside.operators.skew import repartition_if_small
from quayside.storage.scratch import materialize
from quayside.storage.tables import union_all

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_ROLE = "tool"

MAX_CHARS = 4_000_000
MAX_TURN = (1 << 63) - 1


def format_conversations(
    messages: DataFrame, tools: DataFrame, max_chars: int = MAX_CHARS
) -> DataFrame:
    """Return one row per conversation: conv_id, first_message, n_messages, n_calls, problems, valid and json.

    `messages` has conv_id, turn, role and text, plus optional tool_calls (`TOOL_CALLS_TYPE`, with
    arguments as JSON strings) and tool_call_id (for results). `tools` has each tool's name and the JSON
    Schema of its parameters. The json column is compact `{"messages":[...]}` with sorted keys and null
    fields omitted.

    Invalid data is flagged, never dropped. The problems column is a sorted, deduplicated list of
    validation errors: unknown tools, malformed or invalid arguments, missing or duplicate call IDs, calls
    without exactly one result, results without a call, unknown or cyclic dependencies, and missing roles.
    The valid column is true when that list is empty.

    A conversation whose log exceeds `max_chars` is split at message boundaries into rows of roughly that
    size, to be concatenated in first_message order. Null turns sort last, and ties are broken
    deterministically by content. Null text omits the content field, null conv_ids form one conversation,
    and duplicate rows are preserved. Extra columns are ignored, and empty input produces no rows.
    """
    normalized = _normalize_messages(messages)
    is_result = col("role").eqNullSafe(TOOL_ROLE) | col("tool_call_id").isNotNull()
    results = normalized.filter(is_result).withColumn(
        "link", _call_join_key(col("tool_call_id"))
    )
    calls = normalized.select(
        "conv", "turn", "role", posexplode("tool_calls").alias("slot", "call")
    )
    calls = calls.withColumn("link", _call_join_key(col("call.id")))
    chat_messages = normalized.filter(
        ~is_result & (col("text").isNotNull() | (size("tool_calls") == 0))
    )

    entries = (
        _build_message_entries(chat_messages)
        .unionByName(_validate_calls(calls, tools))
        .unionByName(_build_result_entries(results))
    )
    links = _link_calls_to_results(calls, results)
    long_convs = _find_long_conversations(normalized, max_chars)
    if long_convs.isEmpty():
        return _serialize_conversations(_arrange_single_part(entries, links))
    long_convs = broadcast_if_small(long_convs)
    single_part = _arrange_single_part(
        entries.join(long_convs, "conv", "left_anti"),
        links.join(long_convs, "conv", "left_anti"),
    )
    multipart = _arrange_multipart(
        entries.join(long_convs, "conv", "left_semi"),
        links.join(long_convs, "conv", "left_semi"),
        max_chars,
    )
    return _serialize_conversations(single_part).unionByName(
        _serialize_conversations(multipart)
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Cast messages to a fixed schema. IDs are wrapped in structs to make joins null-safe."""

    def col_or_null(name: str) -> Column:
        return col(name) if name in messages.columns else lit(None)

    return repartition_if_small(messages, "conv_id", "turn").select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conv"),
        coalesce(col("turn").cast("long"), lit(MAX_TURN)).alias("turn"),
        col("role").cast("string").alias("role"),
        col("text").cast("string").alias("text"),
        coalesce(col_or_null("tool_calls").cast(TOOL_CALLS_TYPE), array()).alias(
            "tool_calls"
        ),
        col_or_null("tool_call_id").cast("string").alias("tool_call_id"),
    )


def _call_join_key(call_id: Column) -> Column:
    return struct("conv", call_id.alias("id"))


def _collect_problems(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, problem) for problem, condition in checks.items()])
    )


def _entries(
    df: DataFrame, message: Column, problems: Column, is_call: bool = False
) -> DataFrame:
    """Build unsorted output messages. The link column is null for those that are neither calls nor results."""
    entry_cols = {
        "json": to_json(message),
        "is_call": lit(is_call),
        "problems": problems,
    }
    return df.select(
        "conv",
        "link",
        "turn",
        *[column.alias(name) for name, column in entry_cols.items()],
    )


def _build_message_entries(chat_messages: DataFrame) -> DataFrame:
    message = struct(col("text").alias("content"), "role")
    return _entries(
        chat_messages.withColumn("link", lit(None)),
        message,
        _collect_problems({"missing role": isnull("role")}),
    )


def _build_result_entries(results: DataFrame) -> DataFrame:
    message = struct(
        col("text").alias("content"), lit(TOOL_ROLE).alias("role"), "tool_call_id"
    )
    return _entries(results, message, array())


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one message per call with its validation errors. Arguments that are not valid JSON stay strings."""
    schemas = tools.groupBy(col("name").cast("string").alias("tool")).agg(
        F.max("parameters").alias("schema")
    )
    parsed = calls.join(schemas, col("call.name") == col("tool"), "left")
    parsed = parsed.withColumn("arguments", parse_json_strict(col("call.arguments")))

    arguments = col("arguments")
    is_malformed = isnull("arguments")
    violations = transform(
        find_schema_violations(arguments, col("schema")),
        lambda violation: concat_ws(" ", "tool", violation),
    )
    checks = {
        "missing role": isnull("role"),
        "unknown tool": isnull("tool"),
        "malformed arguments": is_malformed,
    }
    call = struct(
        coalesce(arguments, col("call.arguments").cast("variant")).alias("arguments"),
        nullif(
            sort_array(array_distinct(array_compact("call.depends_on"))), array()
        ).alias("depends_on"),
        "call.id",
        "call.name",
    )
    problems = concat(
        _collect_problems(checks), when(~is_malformed, violations).otherwise(array())
    )
    return _entries(
        parsed, struct("role", array(call).alias("tool_calls")), problems, is_call=True
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call ID. `linked` holds the call and result counts and the first call's sort position.

    Both sides are aggregated to one row per join key first, so duplicate IDs cannot cause join fan-out.
    """
    first_call = F.min(
        struct(col("turn").alias("issued"), "slot", "call.depends_on")
    ).alias("first")
    unique_calls = (
        calls.groupBy("link")
        .agg(first_call, count("*").alias("n_calls"))
        .select("link", "first.*", "n_calls")
    )
    unique_calls = materialize(unique_calls, "calls")
    result_counts = results.groupBy("link").agg(count("*").alias("n_results"))
    links = unique_calls.join(result_counts.hint("shuffle_hash"), "link", "left").join(
        _resolve_call_dependencies(unique_calls), "link", "left"
    )
    return links.select(
        "link.conv",
        "link",
        struct(*links.drop("link", "depends_on").columns).alias("linked"),
    )


def _resolve_call_dependencies(calls: DataFrame) -> DataFrame:
    """Compute new positions for calls affected by dependencies, and flag dangling or cyclic dependencies.

    A call is deferred to its anchor, the latest turn in which one of its dependencies was issued. Within
    that turn it is ordered by depth, the length of the longest dependency path leading to it. Each
    iteration extends all paths by one edge and prunes those that form a cycle or reach a call already
    issued after the anchor.
    """
    edges = calls.select(
        "link.conv",
        "link",
        "issued",
        explode(array_compact("depends_on")).alias("needed"),
    )
    edges = edges.select(
        "link", "issued", _call_join_key(col("needed")).alias("needed")
    )
    frontier = calls.selectExpr(
        "link AS needed", "issued AS anchor", "array(link.id) AS path"
    )

    is_cyclic = array_contains("path", col("link.id")).eqNullSafe(True)
    is_dangling = isnull("path")
    agg_exprs = [
        F.max(
            when(
                ~is_dangling & ~is_cyclic,
                expr("struct(anchor, size(path) AS depth, path)"),
            )
        ).alias("moved"),
        bool_or(is_dangling).alias("dangling"),
        bool_or(is_cyclic).alias("cyclic"),
    ]
    iterations = []
    while True:
        # Every call starts a path in the first iteration, so an unmatched edge is a dangling dependency.
        reached = edges.join(
            frontier, "needed", "inner" if iterations else "left"
        ).filter(is_dangling | expr("anchor >= issued"))
        iterations.append(
            materialize(reached.groupBy("link").agg(*agg_exprs), "chains")
        )
        reordered = iterations[-1].filter("moved IS NOT NULL")
        if reordered.isEmpty():
            break
        frontier = reordered.selectExpr(
            "link AS needed",
            "moved.anchor",
            "array_append(moved.path, link.id) AS path",
        )
    combined = union_all(iterations).withColumn(
        "moved", col("moved").dropFields("path")
    )
    return combined.groupBy("link").agg(
        *[F.max(name).alias(name) for name in ("moved", "dangling", "cyclic")]
    )


def _with_problems_and_sort_keys(entries: DataFrame) -> DataFrame:
    """Derive each entry's validation errors and sort key from `linked`, with a content hash as the tiebreaker."""
    linked = col("linked")
    is_chat_message = isnull("link")
    checks = {
        "missing call id": ~is_chat_message & isnull("link.id"),
        "repeated call id": linked["n_calls"] > 1,
        "result without call": ~is_chat_message & linked.isNull(),
        "call without result": col("is_call") & linked["n_results"].isNull(),
        "repeated result": linked["n_results"] > 1,
        "unknown dependency": linked["dangling"],
        "cyclic dependency": linked["cyclic"],
    }
    issued_turn = coalesce(linked["issued"], "turn")
    # The sort keys of a call and its results differ only in the last two fields.
    sort_key = struct(
        coalesce(linked["moved"]["anchor"], issued_turn).alias("anchor"),
        coalesce(linked["moved"]["depth"], lit(0)).alias("depth"),
        issued_turn.alias("issued"),
        when(is_chat_message, -1)
        .otherwise(coalesce(linked["slot"], lit(0)))
        .alias("slot"),
        "link.id",
        (~col("is_call")).alias("is_result"),
        "turn",
    )
    derived_cols = {
        "place": sort_key,
        "tie": xxhash64("json"),
        "problems": concat("problems", _collect_problems(checks)),
    }
    return entries.withColumns(derived_cols).select(
        "conv", "json", "is_call", *derived_cols
    )


def _find_long_conversations(messages: DataFrame, max_chars: int) -> DataFrame:
    sizes = messages.groupBy("conv").agg(
        F.sum(length(to_json(struct("*")))).alias("n_chars")
    )
    return materialize(
        sizes.filter(col("n_chars") > max_chars).select("conv"), "long-conversations"
    )


def _arrange_single_part(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Add sort keys for conversations that fit in one row. A single shuffle groups entries and attaches links."""
    colocated = entries.unionByName(links, allowMissingColumns=True).repartition("conv")
    linked = first("linked", ignorenulls=True).over(Window.partitionBy("conv", "link"))
    zero = lit(0).cast("long")
    keyed_entries = _with_problems_and_sort_keys(
        colocated.withColumn("linked", linked).filter("json IS NOT NULL")
    )
    return keyed_entries.withColumns({"part": zero, "position": zero})


def _arrange_multipart(
    entries: DataFrame, links: DataFrame, max_chars: int
) -> DataFrame:
    """Add sort keys and positions for conversations of any size, and split them into parts."""
    # Materializing the links lets adaptive query execution split the join when a call ID is skewed.
    links = materialize(links.drop("conv"), "links").hint("shuffle_hash")
    linked = entries.filter("link IS NOT NULL").join(links, "link", "left")
    keyed_entries = _with_problems_and_sort_keys(
        linked.unionByName(entries.filter("link IS NULL"), allowMissingColumns=True)
    )
    materialized = materialize(keyed_entries, "messages")
    numbered = with_prefix_sums(
        materialized,
        ["place", "tie"],
        by=["conv"],
        position=lit(1),
        offset=length("json"),
    )
    return numbered.withColumn("part", expr(f"offset DIV {max_chars}"))


def _serialize_conversations(entries: DataFrame) -> DataFrame:
    problems = sort_array(array_distinct(flatten(collect_set("problems"))))
    sorted_messages = sort_array(collect_list(struct("place", "tie", "json")))["json"]
    return (
        entries.groupBy("conv", "part")
        .agg(
            F.min("position").alias("first_message"),
            count("*").alias("n_messages"),
            count_if("is_call").alias("n_calls"),
            problems.alias("problems"),
            (size(problems) == 0).alias("valid"),
            concat(
                lit('{"messages":['), array_join(sorted_messages, ","), lit("]}")
            ).alias("json"),
        )
        .select(
            "conv.conv_id",
            "first_message",
            "n_messages",
            "n_calls",
            "problems",
            "valid",
            "json",
        )
    )
