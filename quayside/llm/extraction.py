"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block by its length, link density and stop-word density, or leaves it
undecided. The second resolves undecided blocks from the nearest decided ones on either side. Both
passes are expressions over each page's array of blocks, so they need no shuffle.

If the markup declares an article or main area that contains the page's title or enough of its text,
blocks outside that area are labelled bad, and its boundaries count as good neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    exists,
    get,
    lit,
    regexp_extract_all,
    repeat,
    rpad,
    split,
    transform,
    when,
    zip_with,
)

from quayside.functions.evaluation import evaluate_once
from quayside.llm.batches import map_text_column
from quayside.llm.frames import let
from quayside.llm.html_blocks import ARTICLE, MAIN, PAGE, split_blocks
from quayside.operators.skew import repartition_if_small

# The most frequent function words of English, German, French and Spanish, in that order.
STOP_WORDS = frozenset(
    """a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were what when which who will with would you your

    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist
    mit nach nicht oder sich sie sind und von war werden wie wir wird zu

    à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas plus pour que
    qui sa se son sont sur un une vous

    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus un una
    y""".split()
)

# Block labels. SHORT blocks have too little text to classify; NEAR_GOOD blocks resemble prose but are uncertain.
# A CONTINUATION is a short paragraph that follows another paragraph with the same parent element.
GOOD, BAD, NEAR_GOOD, SHORT, CONTINUATION = "GBNSC"

BLOCK_SCHEMA = "text: string, link_chars: int, zone: int, heading: int, continues: boolean, n_chars: int, stop_density: double"


@dataclass(frozen=True)
class BlockRules:
    """Classifier settings. Lengths are in code points; densities are fractions of a block's characters or words."""

    stop_words: frozenset[str] = STOP_WORDS
    short_below: int = 70
    long_from: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.3
    max_link_density_in_content: float = 0.7
    min_content_share: float = 0.25


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text of each page (page_id, url, html).

    Returns page_id, url, text, n_chars and block_labels. text is the good blocks joined by spaces.
    block_labels has one letter for each block not already excluded by the markup: G for good, B for bad.

    Null, empty and textless pages produce empty text. Malformed markup is parsed leniently, and long
    pages are not truncated. Null ids, null urls and duplicate rows pass through, other columns are
    ignored, and empty input returns no rows.
    """
    df = repartition_if_small(pages, "page_id").selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "html"
    )
    df = map_text_column(
        df,
        "html",
        partial(_measure_blocks, rules.stop_words),
        f"blocks array<struct<{BLOCK_SCHEMA}>>",
    )

    blocks, zone = col("blocks"), col("zone")
    initial_labels = array_join(
        transform(blocks, lambda block: _classify_block(block, zone, rules)), ""
    )
    good_texts = zip_with(
        blocks,
        split("block_labels", ""),
        lambda block, label: when(label == GOOD, block["text"]),
    )
    return (
        df.withColumn("zone", evaluate_once(_find_content_zone(blocks, rules)))
        .withColumn(
            "block_labels", _resolve_undecided_labels(initial_labels, zone > PAGE)
        )
        .withColumn("text", array_join(good_texts, " "))
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "block_labels",
        )
    )


def _measure_blocks(stop_words: frozenset[str], page: bytes) -> tuple[list[tuple]]:
    block_features = []
    for block in split_blocks(page.decode("utf-8-sig", errors="replace")):
        words = block.text.lower().split()
        block_features.append(
            (
                *block,
                len(block.text),
                sum(map(stop_words.__contains__, words)) / len(words),
            )
        )
    return (block_features,)


def _find_content_zone(blocks: Column, rules: BlockRules) -> Column:
    """Return the narrowest zone that contains the title or enough of the non-link text."""

    def count_non_link_chars(zone: int) -> Column:
        zone_blocks = F.filter(blocks, lambda block: block["zone"] >= zone)
        return aggregate(
            zone_blocks,
            lit(0),
            lambda acc, block: acc + block["n_chars"] - block["link_chars"],
        )

    def has_content(zone: int) -> Column:
        has_title = exists(
            blocks, lambda block: (block["zone"] >= zone) & (block["heading"] == 1)
        )
        return has_title | (
            count_non_link_chars(zone)
            > rules.min_content_share * count_non_link_chars(PAGE)
        )

    return (
        when(has_content(ARTICLE), ARTICLE)
        .when(has_content(MAIN), MAIN)
        .otherwise(PAGE)
    )


def _classify_block(block: Column, content_zone: Column, rules: BlockRules) -> Column:
    """Assign the first-pass label. Stop words are optional in a declared content zone, as tables and code have none."""
    has_content_zone = content_zone > PAGE
    length = block["n_chars"]
    stop_density = block["stop_density"]
    max_link_chars = (
        when(has_content_zone, rules.max_link_density_in_content).otherwise(
            rules.max_link_density
        )
        * length
    )
    in_zone = block["zone"] >= content_zone
    is_title = block["heading"] == 1
    short_label = when(block["continues"], CONTINUATION).otherwise(SHORT)
    return (
        when(
            is_title & ((has_content_zone & in_zone) | (block["link_chars"] == 0)),
            NEAR_GOOD,
        )
        .when(~in_zone | (block["link_chars"] > max_link_chars), BAD)
        .when(length < rules.short_below, short_label)
        .when(
            (length >= rules.long_from) & (stop_density >= rules.high_stop_density),
            GOOD,
        )
        .when(has_content_zone | (stop_density >= rules.low_stop_density), NEAR_GOOD)
        .when(length < rules.long_from, short_label)
        .otherwise(BAD)
    )


def _resolve_undecided_labels(labels: Column, has_content_zone: Column) -> Column:
    """Resolve each run of undecided labels in a string with one label per block (the second pass)."""

    def resolve_run(run: Column, prev_label: Column, next_label: Column) -> Column:
        good_before = has_content_zone | prev_label.eqNullSafe(GOOD)
        good_after = has_content_zone | next_label.eqNullSafe(GOOD)
        # GOOD propagates from a good neighbour up to the furthest near-good block and its continuations.
        # A run with no good neighbour needs at least two near-good blocks for any to be promoted.
        span_pattern = (
            when(good_before & good_after, "^()(.*)")
            .when(good_before, f"^()((?:.*{NEAR_GOOD})?{CONTINUATION}*)")
            .when(good_after, f"^([^{NEAR_GOOD}]*+)(.*)")
            .otherwise(f"^([^{NEAR_GOOD}]*+)({NEAR_GOOD}.*{NEAR_GOOD}{CONTINUATION}*)")
        )
        n_bad, n_good = (
            F.length(array_join(regexp_extract_all(run, span_pattern, group), ""))
            for group in (1, 2)
        )
        resolved = concat(repeat(lit(BAD), n_bad), repeat(lit(GOOD), n_good))
        return when(run.isin(GOOD, BAD), run).otherwise(
            rpad(resolved, F.length(run), BAD)
        )

    def resolve_runs(runs: Column) -> Column:
        return transform(
            runs, lambda run, i: resolve_run(run, get(runs, i - 1), get(runs, i + 1))
        )

    runs = regexp_extract_all(labels, lit(f"[{GOOD}{BAD}]|[^{GOOD}{BAD}]+"), 0)
    return array_join(let(runs, resolve_runs), "")
