from pathlib import Path

from quayside.queries import load_expected_sql
from quayside.queries.runner import all_jobs, main
from tests.helpers import assert_matches_sql


def test_job_output_persists_after_scratch_folder_cleanup(
    spark, small_tables, tmp_path
):
    main(["orphan_objects", small_tables, "--output", str(tmp_path / "result")], spark)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        load_expected_sql("orphan_objects"),
        small_tables,
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[2] / "docs" / "jobs.md").read_text()
    assert [
        job.__name__ for job in all_jobs() if f"| `{job.__name__}` |" not in jobs_doc
    ] == []
