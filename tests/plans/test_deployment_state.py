import json
from datetime import datetime

import pytest

from quayside.plans.deployment_state import DeploymentState, StateTable
from quayside.queries.inputs import SCHEMAS
from tests.helpers import to_multiset, create_df

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_merge_preserves_other_keys_and_updates_last_run(folder):
    DeploymentState(folder).merge(
        JANUARY, "storage", bucket_name="one", folder="landing"
    )
    DeploymentState(folder).merge(FEBRUARY, "storage", bucket_name=None)
    state = DeploymentState(folder)
    assert (
        state.get("storage", "folder"),
        state.get("storage", "bucket_name", "default"),
    ) == ("landing", "default")
    assert state.document()["last_run"] == "2024-02-01T00:00:00.000000"


# These malformed documents are synthetic test data.
@pytest.mark.parametrize(
    "text",
    ["", '{"resources": {', "[]", '{"resources": 5}', '{"resources": {"storage": 5}}'],
)
def test_malformed_state_is_treated_as_empty(folder, text):
    folder.write_text("0000000001.json", text)
    state = DeploymentState(folder)
    assert state.get("storage", "folder", "default") == "default"
    state.merge(JANUARY, "storage", folder="landing")
    assert state.get("storage", "folder") == "landing"


def test_late_arriving_updates_and_documents_do_not_overwrite_newer_values(
    spark, folder
):
    def create_update_df(update_id, updated_at, **entries):
        return create_df(
            spark,
            SCHEMAS["state_updates"],
            [(update_id, 1, updated_at, "storage", list(entries.items()))],
        )

    saved_state = DeploymentState(folder / "saved")
    saved_state.merge(
        JANUARY, "storage", blanked="saved", changed="saved", kept="saved"
    )
    table = StateTable(folder / "table")
    table.apply_updates(create_update_df(1, MARCH, blanked=None, changed="new"))
    table.apply_updates(create_update_df(2, FEBRUARY, blanked="late", changed="late"))
    table.take_documents(
        create_df(
            spark, SCHEMAS["run_states"], [(1, json.dumps(saved_state.document()))]
        )
    )
    assert to_multiset(table.values()) == to_multiset(
        [
            (1, "storage", "changed", "new", MARCH),
            (1, "storage", "kept", "saved", MARCH),
        ]
    )
