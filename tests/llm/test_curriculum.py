from collections import Counter

import numpy as np
import pytest

from quayside.llm.curriculum import (
    MixBudget,
    mix_sources,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df

SCHEDULE_SCHEMA = "source string, weights array<double>"
SCHEDULES = {
    "bulk": [6.0, 6.0, 2.0],
    "late": [0.0, 0.0, 8.0],
    "scarce": [5.0],
    "small": [1.2],
    None: [1.0, 3.0],
}
DOC_COUNTS = {
    "bulk": 900,
    "late": 200,
    "scarce": 10,
    "small": 45,
    None: 300,
    "unscheduled": 20,
}

DOCS = [
    (1000 * source_index + i, "word " * (1 + i % 17), None, source)
    for source_index, (source, count) in enumerate(DOC_COUNTS.items())
    for i in range(count)
]


def cumulative_demand(source, progress):
    steps = np.linspace(0, progress, 2001)
    return np.trapezoid(
        np.interp(steps, np.linspace(0, 1, len(SCHEDULES[source])), SCHEDULES[source]),
        steps,
    )


def compute_targets_by_redistribution(sizes):
    weights = {source: cumulative_demand(source, 1) for source in SCHEDULES}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def schedules(spark):
    return create_df(spark, SCHEDULE_SCHEMA, [*SCHEDULES.items(), ("absent", [9.0])])


@pytest.fixture(scope="module")
def plan(spark, schedules):
    return plan_curriculum(create_documents_df(spark, DOCS), schedules).collect()


def test_sources_meet_capped_targets_within_half_a_document(plan):
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_targets_by_redistribution(sizes) | {"unscheduled": 0}
    assert targets["small"] == 3 * sizes["small"]
    assert to_multiset([(row.doc_id, row.size) for row in plan]) == to_multiset(
        [(doc[0], len(doc[1].split())) for doc in DOCS]
    )
    assert all(
        row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=17 / 2)


@pytest.mark.parametrize("until", [0.1, 0.5, 0.6, 0.9])
@pytest.mark.parametrize("source", SCHEDULES)
def test_cumulative_word_count_follows_schedule(plan, source, until):
    source_rows = [row for row in plan if row.source == source]
    cumulative_words = sum(
        row.size
        for row in source_rows
        for position in row.positions
        if position <= until
    )
    assert cumulative_words == pytest.approx(
        source_rows[0].target
        * cumulative_demand(source, until)
        / cumulative_demand(source, 1),
        abs=9,
    )


def test_mix_follows_plan_regardless_of_row_order_and_partitioning(
    spark, schedules, plan, as_if_huge
):
    docs_df = create_documents_df(spark, DOCS[::-1])
    mixed_df = mix_sources(docs_df, schedules)
    expected = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    assert mixed_df.columns == docs_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected
    ]


def test_handles_edge_case_rows_and_budget_exceeding_max_epochs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a\xa0b"),
        (3, "a\xa0b"),
        (3, "a b"),
        (None, "w " * 300_000),
    ]
    rows.append((4, "a", None, "none"))
    schedules = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [(None, [None, 1.0]), (None, None), ("none", [-1.0]), ("none", [])],
    )
    plan_df = plan_curriculum(
        create_documents_df(spark, rows), schedules, MixBudget(share=9, max_epochs=2)
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 2),
        (3, 1, 2),
        (3, 2, 4),
        (None, 300_000, 600_000),
        (4, 1, 0),
    ]
    assert to_multiset(plan_df.select("doc_id", "size", "taken")) == to_multiset(
        expected
    )


def test_heavily_duplicated_rows_are_sampled_only_up_to_source_target(
    spark, as_if_huge
):
    rows = [(None, "same words", f"variant {i % 2}", "hot") for i in range(300)]
    docs_df = create_documents_df(
        spark, rows + [(i, "other words", None, "rest") for i in range(300)]
    )
    schedules = create_df(spark, SCHEDULE_SCHEMA, [("hot", [1.0]), ("rest", [5.0])])

    sampled_words_df = (
        plan_curriculum(docs_df, schedules).filter("source = 'hot'").select("taken")
    )
    assert to_multiset(sampled_words_df) == {(2,): 100, (0,): 200}
    mixed_rows = mix_sources(docs_df, schedules).collect()
    assert [
        sum(row.source == "hot" for row in mixed_rows[i : i + 60])
        for i in range(0, len(mixed_rows), 60)
    ] == [10] * 10
    assert {row.lang for row in mixed_rows} == {"variant 0", "variant 1", None}


def test_empty_input_returns_no_rows(spark, schedules):
    assert plan_curriculum(create_documents_df(spark, []), schedules).isEmpty()


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", None]
    docs_df = create_documents_df(
        spark, [(1, None, None, source) for source in sources[::-1] * 2]
    )
    assignments = dict(assign_schedules_round_robin(docs_df, [5], [2], [1]).collect())
    assert assignments == {
        source: [[5], [2], [1]][i % 3] for i, source in enumerate(sources)
    }
