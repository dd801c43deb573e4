import pytest

from quayside.plans.full_load import LoadTask
from quayside.plans.mapping import TableMapping
from quayside.plans.target import Target
from quayside.sources.base import DataFrameSource


@pytest.fixture
def task_over(folder):
    """Return a factory for tasks that load the given tables sequentially into a shared target."""

    def create_task(**dataframes):
        source = DataFrameSource("source", dataframes)
        return LoadTask(
            source,
            TableMapping.of("%"),
            Target(folder / "landing"),
            concurrent_tables=1,
        )

    return create_task
