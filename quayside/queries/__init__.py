"""Built-in jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame.

Jobs write their output to a new folder under `spark.checkpoint.dir`. The `sql` folder holds an
equivalent DuckDB query for each job, and the tests compare the two results.
"""

from __future__ import annotations

import re
from importlib import resources


def load_expected_sql(job_name: str) -> str:
    """Load the reference SQL that produces the expected result of a job."""
    return expand_sql_includes(
        (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
            encoding="utf-8"
        )
    )


def expand_sql_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the query of that name from the `sql` folder."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
