"""Name patterns: `%` matches any sequence of characters. Everything else, including underscore, is literal."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace

WILDCARD = "%"


def name_matches(name: str, pattern: str) -> bool:
    return (
        re.fullmatch(
            ".*".join(map(re.escape, pattern.split(WILDCARD))), name, re.DOTALL
        )
        is not None
    )


def matches(name: Column, pattern: Column) -> Column:
    """Check whether the entire name matches the pattern (case-sensitive)."""
    like = F.like(name, regexp_replace(pattern, r"[\\_]", r"\\$0"))
    return (name == pattern) | (pattern == WILDCARD) | like


def _literal_parts_sql(pattern: str) -> tuple[str, str, str]:
    """Build SQL for the literal prefix, longest infix and suffix of a wildcard pattern."""
    parts = f"split({pattern}, '%')"
    infix = f"array_max(transform(slice({parts}, 2, size({parts}) - 2), part -> struct(length(part), part))).part"
    return (
        f"substring_index({pattern}, '%', 1)",
        f"coalesce({infix}, '')",
        f"substring_index({pattern}, '%', -1)",
    )


def pattern_literal_lengths(pattern: str) -> Column:
    """Return the lengths of a pattern's prefix, longest infix and suffix, or an empty array if it has no wildcard."""
    lengths = ", ".join(f"length({part})" for part in _literal_parts_sql(pattern))
    return expr(f"IF(contains({pattern}, '%'), array({lengths}), array())")


def pattern_join_key(pattern: str) -> Column:
    """Return a join key that `name_join_keys` produces for every matching name, given the pattern's literal lengths."""
    return expr(
        f"IF(contains({pattern}, '%'), array({', '.join(_literal_parts_sql(pattern))}), array({pattern}))"
    )


def name_join_keys(name: str, lengths: str) -> Column:
    """Return a name's candidate join keys for patterns with the given `pattern_literal_lengths`."""
    n_prefix, n_infix, n_suffix = (f"{lengths}[{i}]" for i in range(3))
    max_offset = f"length({name}) - {n_prefix} - {n_infix} - {n_suffix}"
    key = f"array(left({name}, {n_prefix}), substring({name}, {n_prefix} + skip + 1, {n_infix}), right({name}, {n_suffix}))"
    return expr(
        f"""CASE WHEN size({lengths}) = 0 THEN array(array({name}))
                 WHEN {max_offset} >= 0
                 THEN array_distinct(transform(sequence(0, IF({n_infix} = 0, 0, {max_offset})), skip -> {key})) END"""
    )
