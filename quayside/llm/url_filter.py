"""URL allowlists and blocklists based on hashed host-suffix and path-prefix expressions.

Each URL is expanded into the lookup expressions a rule could match, such as `example.org/en/`. These
are joined to the rules on the first four bytes of their SHA-256 digest. The prefix table is small enough
to broadcast even for long lists, and only the few candidate matches are verified against the full digest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from quayside.llm.frames import broadcast_if_small, row_key
from quayside.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Evaluate each page (page_id, url) against the rules, returning page_id, host, path, rule, verdict and url.

    The host runs from the first `://` to `/`, `?`, `#` or the end of the URL, with A-Z lowercased. The
    path runs from there to `?`, `#` or the end. A rule (host, path, verdict) matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule takes precedence;
    ties go to block rules, then to the longer host. If none matches, rule is null and verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path; long URLs are never truncated. A rule
    with a null path matches all paths. Rules are ignored if they have no host, a non-empty path that
    doesn't start with `/`, or a verdict other than allow or block. Null IDs and duplicate rows are
    preserved, extra columns are ignored, and empty input produces no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    rules = materialize(_hash_rules(rules), "url-rules")
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        row_key("page_id", "url").alias("key"),
        col("url").cast("string").alias("url"),
        _lowercase_host(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    precedence = struct(
        length("rule"), col("verdict") == BLOCK, -col("path_length"), "rule", "verdict"
    )
    best_matches = (
        _build_lookup_digests(urls, rules)
        .join(broadcast_if_small(rules.select("prefix")), "prefix", "left_semi")
        .join(rules, ["prefix", "digest"])
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    # Materializing the matches lets adaptive query execution split this join when duplicate rows skew it.
    evaluated = urls.join(materialize(best_matches, "decisions"), "key", "left")
    return evaluated.select(
        col("key.id").alias("page_id"), "host", "path", "best.rule", verdict, "url"
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1


def _with_digest(df: DataFrame, expression: Column) -> DataFrame:
    prefix = conv(F.hex(substring("digest", 1, PREFIX_BYTES)), 16, 10).cast("long")
    return df.withColumn("digest", unhex(sha2(expression, 256))).withColumn(
        "prefix", prefix
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    valid_rules = (
        rules.select(
            _lowercase_host(col("host").cast("string")).alias("host"),
            coalesce(col("path").cast("string"), lit("")).alias("path"),
            col("verdict").cast("string").alias("verdict"),
        )
        .filter(
            col("host").rlike("^[^/]+$")
            & col("path").rlike(r"^(/|\z)")
            & col("verdict").isin(ALLOW, BLOCK)
        )
        .select(
            concat("host", "path").alias("rule"),
            "verdict",
            _count_host_labels("host").alias("n_labels"),
            length("path").alias("path_length"),
        )
    )
    return _with_digest(valid_rules.distinct(), col("rule"))


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each URL's host-suffix and path-prefix combinations, using only lengths that occur in the rules."""
    label_counts, path_lengths = (
        lit(sorted(lengths)).cast("array<int>")
        for lengths in rules.agg(
            collect_set("n_labels"), collect_set("path_length")
        ).first()
    )
    expanded = (
        urls.withColumn("n_labels", explode(label_counts))
        .filter(col("n_labels") <= _count_host_labels("host"))
        .withColumn("path_length", explode(path_lengths))
        .filter(col("path_length") <= length("path"))
    )
    expression = expr(
        "concat(substring_index(host, '.', -n_labels), left(path, path_length))"
    )
    return _with_digest(expanded, expression).select("key", "prefix", "digest")
