import json

import pytest

from quayside.errors import MappingError
from quayside.functions.names import TableName
from quayside.plans.mapping import TableMapping

TABLES = [
    TableName("dbo", "staff"),
    TableName("dbo", "staff_tmp"),
    TableName("dbo", "staffxtmp"),
    TableName("hr", "a"),
]
RULE = {
    "rule-type": "selection",
    "object-locator": {"schema-name": "%", "table-name": "a"},
    "rule-action": "include",
}


def test_exclude_rule_takes_precedence_regardless_of_order():
    mapping = TableMapping.of("%", exclude=["%_tmp"])
    reordered = TableMapping.parse(
        json.dumps({"rules": json.loads(mapping.text)["rules"][::-1]})
    )
    assert mapping.select(TABLES) == reordered.select(TABLES) == [TABLES[0], TABLES[2]]


def test_reads_mapping_from_file(spark, folder):
    folder.write_text("mapping.json", json.dumps({"rules": [RULE]}))
    assert TableMapping.read(spark, f"{folder.path}/mapping.json").select(TABLES) == [
        TABLES[3]
    ]


def test_select_raises_when_no_tables_match():
    with pytest.raises(MappingError, match="none of"):
        TableMapping.of("Staff").select(TABLES)


# These invalid mappings are synthetic test data.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"rules": [', "not valid JSON"),
        ('{"rules": []}', "no rules"),
        ("[]", "no rules"),
        (
            json.dumps({"rules": [RULE, RULE | {"rule-type": "transformation"}]}),
            "rule 2 has the unknown type",
        ),
        (json.dumps({"rules": [RULE | {"rule-action": "Include"}]}), "unknown action"),
        (
            json.dumps({"rules": [RULE | {"object-locator": {"schema-name": "dbo"}}]}),
            "table name",
        ),
        (json.dumps({"rules": [None]}), "needs a type"),
    ],
)
def test_invalid_mapping_raises_descriptive_error(text, complaint):
    with pytest.raises(MappingError, match=complaint):
        TableMapping.parse(text)
