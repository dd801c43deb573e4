import json

from quayside.operators.run_states import newest_entries, get_saved_entries
from quayside.queries.inputs import SCHEMAS
from tests.helpers import create_df


def test_large_document_is_not_duplicated_per_resource_type(spark):
    document = json.dumps(
        {"resources": {f"type {i}": {"key": '"'} for i in range(50_000)}}
    )
    entries = newest_entries(
        get_saved_entries(create_df(spark, SCHEMAS["run_states"], [(1, document)]))
    )
    assert entries.filter("""entry_value = '"' """).count() == 50_000
