from datetime import datetime

from quayside.operators.mappings import candidate_pairs
from quayside.queries.inputs import SCHEMAS
from tests.helpers import create_df

RULES_SCHEMA = "task_id long, source_id long, rule_action string, schema_pattern string, table_pattern string"


def test_shared_prefix_and_suffix_produce_no_extra_candidate_pairs(spark, as_if_large):
    templates = ["tbl_{}_old", "tbl_{}_%", "%_{}_old", "%_{}_%", "tbl%_{}_%old"]
    rules = [
        (1, 1, "include", "d%", template.format(i))
        for i in range(400)
        for template in templates
    ]
    tables = [
        (1, datetime(2024, 1, 1), "db", "dbo", f"tbl_{i}_old", 0, None)
        for i in range(400)
    ]
    pairs_df = candidate_pairs(
        create_df(spark, RULES_SCHEMA, rules),
        create_df(spark, SCHEMAS["source_tables"], tables),
    )
    assert pairs_df.count() == len(rules)
