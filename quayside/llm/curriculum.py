"""Source mixing with weights that change over the course of training.

Training runs from position 0 to 1, and each source has a weight schedule over that range. The integral
of the schedule sets the source's share of all words, and its cumulative integral (the demand) sets how many
are needed by each position. A source's documents repeat each epoch in a seeded random order, and each
copy is placed where the cumulative demand reaches its midpoint. Sorting by position then interleaves
the sources as scheduled, with copies of the same document as far apart as possible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quayside.functions.names import quoted
from quayside.llm.frames import (
    broadcast_if_small,
    let,
    row_key,
    text_hash,
    with_copy_numbers,
    with_prefix_sums,
)
from quayside.llm.quality import WORD_PATTERN
from quayside.operators.skew import repartition_if_small
from quayside.storage.scratch import materialize


@dataclass(frozen=True)
class MixBudget:
    """Word budget for the mix: `share` times the corpus word count, with each source capped at `max_epochs` epochs."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the share can't be negative, and the epochs must be positive"
            )


def plan_curriculum(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Compute how often and at which training positions each document (doc_id, text, source) is sampled.

    `schedules` has rows (source, weights). Weights are evenly spaced from the start of training to the
    end and linearly interpolated; a single weight is constant. If a source reaches its epoch limit, the
    shortfall is redistributed to the other sources by weight.

    Returns one row per document: doc_id, size (in words), source_size, the source's target, taken (words
    sampled, including repeats), source and positions. Documents are never split, so a source can miss its
    target by up to half a document. The plan is deterministic for a given seed, regardless of row order.

    Null and empty texts have size 0 and are never sampled; long texts are counted in full. Null is treated
    as a regular source. Missing schedules and null or negative weights count as 0. If a source has several
    schedules, the lexicographically greatest is used. Duplicate rows and rows with null or duplicate ids
    count as separate documents. Other columns are ignored, and empty input returns no rows.
    """
    sizes = _compute_doc_sizes(docs)
    return _assign_positions(
        with_copy_numbers(sizes, _count_duplicate_keys(sizes)), schedules, budget
    ).selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return the rows sampled by `plan_curriculum` with their input columns, globally sorted in training order."""
    sizes = _compute_doc_sizes(docs)
    duplicate_counts = _count_duplicate_keys(sizes)
    plan_df = _assign_positions(
        with_copy_numbers(sizes, duplicate_counts), schedules, budget
    )
    sampled_df = broadcast_if_small(
        plan_df.filter("size(positions) > 0").select("key", "copy", "positions")
    )
    rows = with_copy_numbers(
        docs.select(_key(), struct(*map(quoted, docs.columns)).alias("row")),
        duplicate_counts,
    )
    exploded_df = rows.join(sampled_df, ["key", "copy"]).select(
        explode("positions").alias("position"), "key", "row"
    )
    return exploded_df.orderBy("position", "key").select("row.*")


def assign_schedules_round_robin(docs: DataFrame, *schedules: list[float]) -> DataFrame:
    """Assign the schedules round-robin to the documents' sources, ordered by name with nulls last."""
    sources = docs.selectExpr(
        "source IS NULL AS unnamed", "string(source) AS source"
    ).distinct()
    ranked_df = with_prefix_sums(
        materialize(sources, "sources"), ["unnamed", "source"], rank=lit(1)
    )
    schedule_array = array(
        *[lit(schedule).cast("array<double>") for schedule in schedules]
    )
    return ranked_df.select(
        "source", schedule_array[col("rank") % len(schedules)].alias("weights")
    )


def _key() -> Column:
    return row_key("doc_id", "text", "source").alias("key")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    n_words = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    source = col("source").cast("string").alias("source")
    return materialize(
        repartition_if_small(docs, "doc_id").select(
            _key(), source, n_words.alias("size")
        ),
        "sizes",
    )


def _count_duplicate_keys(sizes: DataFrame) -> DataFrame:
    return materialize(
        sizes.groupBy("key").agg(count("*").alias("repeats")).filter("repeats > 1"),
        "repeated",
    )


def _assign_positions(
    sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Add source_size, target and positions to `sizes`, which must have copy numbers, and materialize the result."""
    docs = sizes.withColumns(
        {
            "stream": text_hash("source"),
            "draw": xxhash64(lit(budget.seed), "key", "copy"),
        }
    )
    docs = materialize(docs, "units")
    targets = materialize(_compute_source_targets(docs, schedules, budget), "targets")
    offsets = with_prefix_sums(
        docs, ["draw", "key", "copy"], by=["stream"], offset=col("size")
    )

    target = col("target")
    midpoints = transform(
        sequence(lit(0), lit(math.ceil(budget.max_epochs) - 1)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < target) & (col("size") > 0)
    )
    positions = transform(
        sampled, lambda midpoint: _position(midpoint / target * col("weight"))
    ).alias("positions")
    joined_df = offsets.join(broadcast_if_small(targets), "stream")
    return materialize(
        joined_df.select(*sizes.columns, "source_size", "target", positions),
        "positions",
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `weights`, padded to at least two, and `demand`, their cumulative integral."""
    raw_weights = coalesce(col("weights").cast("array<double>"), array())
    valid = transform(
        raw_weights, lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0))
    )
    padded = when(size(valid) > 1, valid).otherwise(
        array_repeat(coalesce(get(valid, 0), lit(0.0)), 2)
    )
    weights = col("weights")
    n_steps = size("weights") - 1

    def add_step(acc: Column, step: Column) -> Column:
        return array_append(
            acc, acc[step] + (weights[step] + weights[step + 1]) / (2 * n_steps)
        )

    deduped = schedules.groupBy(text_hash("source").alias("stream")).agg(
        F.max(padded).alias("weights")
    )
    return deduped.withColumn(
        "demand", aggregate(sequence(lit(0), n_steps - 1), array(lit(0.0)), add_step)
    )


def _compute_source_targets(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return each source's schedule and word target: its weight times a shared scale factor, capped at its limit."""
    sources = (
        docs.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "stream", "left")
        .withColumn("weight", coalesce(element_at("demand", -1), lit(0.0)))
        .withColumn(
            "limit",
            when(col("weight") > 0, budget.max_epochs * col("source_size")).otherwise(
                0.0
            ),
        )
        .withColumn("pressure", try_divide("weight", "limit"))
    )
    sources = materialize(sources, "sources")
    total_words, total_limit = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("limit")).first()
    )

    # Sources with the highest weight-to-limit ratio are capped first. For each source, find the scale that spends
    # the budget if all later sources are capped. None overestimates and the true cutoff is exact, so take the max.
    weight = col("weight")
    limit = col("limit")
    active_sources = sources.filter("limit > 0")
    ranked_df = with_prefix_sums(
        active_sources, ["pressure", "stream"], weight_before=weight, limit_before=limit
    )
    remaining_budget = budget.share * total_words - (
        total_limit - col("limit_before") - limit
    )
    scale = ranked_df.agg(
        F.max(remaining_budget / (col("weight_before") + weight))
    ).first()[0]
    return sources.withColumn("target", least(limit, max(scale or 0.0, 0.0) * weight))


def _position(target: Column) -> Column:
    """Solve for the position where the schedule's integral reaches `target`. The integral is piecewise quadratic."""
    weights = col("weights")
    demand = col("demand")
    n_steps = size("weights") - 1

    def solve_in_step(step: Column) -> Column:
        residual = (target - demand[step]) * n_steps
        intercept = weights[step]
        slope = weights[step + 1] - weights[step]
        sqrt_discriminant = sqrt(
            greatest(intercept * intercept + 2 * slope * residual, lit(0.0))
        )
        return (
            step
            + coalesce(
                try_divide(2 * residual, intercept + sqrt_discriminant), lit(0.0)
            )
        ) / n_steps

    return let(
        least(size(F.filter(demand, lambda cumulative: cumulative <= target)), n_steps)
        - 1,
        solve_in_step,
    )
