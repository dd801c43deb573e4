from pathlib import Path

import pytest


@pytest.fixture
def feed(spark, folder):
    """Return a function that appends a DataFrame to the stream source and runs a job on all available input."""

    def append_and_process(job, df):
        input_path = (folder / "arrivals").path
        df.write.mode("append").parquet(input_path)
        job.start(
            spark.readStream.schema(df.schema).parquet(input_path)
        ).awaitTermination()

    return append_and_process


@pytest.fixture
def crash(folder):
    """Return a function that simulates a crash between the last batch's write and commit, forcing a replay."""

    def delete_last_commit():
        commits_dir = Path(folder.path, "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    return delete_last_commit
