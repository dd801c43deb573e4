from quayside.llm.__main__ import main
from quayside.llm.queries import get_expected_sql
from tests.helpers import assert_matches_sql


def test_runs_job_by_name_and_writes_output(spark, small_tables, tmp_path):
    main(["url_verdicts", small_tables, "--output", str(tmp_path / "result")], spark)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        get_expected_sql("url_verdicts"),
        small_tables,
    )
