"""Test a load task against a random sequence of runs, failures, stops, restarts and resets."""

import random
from dataclasses import replace

import pytest

from quayside.plans.clearing import clear_target
from quayside.plans.mapping import TableMapping
from tests.helpers import to_multiset, with_failing_row

TABLES = ["a", "b", "c"]


class ExpectedTarget:
    """Pure-Python reference model that tracks which step's rows readers should see for each table."""

    def __init__(self):
        self.live = {}
        self._stopped_with = None
        self._done = []

    def run(self, step, selected_tables, failing_table, stop_before):
        if self._stopped_with != selected_tables:
            self._done = []
        self._stopped_with = None
        for table in [table for table in selected_tables if table not in self._done]:
            if table == stop_before:
                self._stopped_with = selected_tables
                return
            if table != failing_table:
                self.live[table] = step
                self._done.append(table)
        if set(self._done) == set(selected_tables):
            self.live = {table: self.live[table] for table in selected_tables}


def stop_before_table(table):
    return lambda run: not run.counts["loading"] and [
        name.table for name in run.in_state("queued")
    ][:1] == [table]


@pytest.mark.parametrize("seed", range(2))
def test_readers_always_see_last_committed_version_of_each_table(
    spark, task_over, restart_process, seed
):
    rng, expected, selected_tables = random.Random(seed), ExpectedTarget(), TABLES
    for step in range(12):
        df = spark.range(0, 3, numPartitions=1).selectExpr(f"{step} AS step")
        failing_table, stop_before = rng.choice(
            [*TABLES, None, None, None]
        ), rng.choice([*TABLES, None, None])
        if rng.random() < 0.3:
            selected_tables = sorted(rng.sample(TABLES, rng.choice([2, 3])))
        task = task_over(
            **{
                table: with_failing_row(df) if table == failing_table else df
                for table in TABLES
            }
        )
        if rng.random() < 0.3:
            restart_process()
        if rng.random() < 0.15:
            clear_target(task.target)
            expected = ExpectedTarget()

        replace(task, mapping=TableMapping.of(*selected_tables)).run(
            stop_when=stop_before_table(stop_before)
        )
        expected.run(step, selected_tables, failing_table, stop_before)

        existing_tables = [
            name for name in task.target.tables() if task.target.table(name).exists()
        ]
        actual = {
            name.table: to_multiset(task.target.read(name)) for name in existing_tables
        }
        assert actual == {
            table: to_multiset([(committed_step,)] * 3)
            for table, committed_step in expected.live.items()
        }
