import json
from datetime import datetime
from pathlib import Path

import pytest

from quayside.cli import main
from quayside.functions.names import TableName
from quayside.plans.deployment_state import DeploymentState
from quayside.plans.mapping import TableMapping
from quayside.plans.target import Target
from quayside.settings import Settings
from tests.helpers import to_multiset, find_files, create_df, unique_name

STAFF = TableName("dbo", "staff")


@pytest.fixture
def add_rows(spark, tmp_path):
    def append_rows(*ids):
        df = create_df(
            spark,
            "id int, stamp timestamp_ntz",
            [(row_id, datetime(2024, 1, row_id)) for row_id in ids],
        )
        df.write.mode("append").parquet(str(tmp_path / "export" / "staff.parquet"))

    append_rows(1, 2)
    return append_rows


@pytest.fixture
def settings(tmp_path, add_rows):
    (tmp_path / "mapping.json").write_text(TableMapping.of("staff").text)
    return {
        "source": {"kind": "parquet", "path": str(tmp_path / "export")},
        "mapping": str(tmp_path / "mapping.json"),
        "target": str(tmp_path / "landing"),
        "state": str(tmp_path / "state"),
    }


@pytest.fixture
def seed(tmp_path):
    return {
        "table": "staff",
        "rows": str(tmp_path / "export" / "staff.parquet"),
        "stamp_column": "stamp",
    }


@pytest.fixture
def quayside(spark, tmp_path, settings, capsys, restart_process):
    """Provide a CLI runner that simulates a new process and returns the exit code and parsed JSON output lines."""

    def run(command, *options):
        restart_process()
        (tmp_path / "settings.json").write_text(json.dumps(settings))
        exit_code = main([command, str(tmp_path / "settings.json"), *options], spark)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_full_load_verify_and_incremental_load(quayside, settings, add_rows):
    assert quayside("status") == (1, [{"task_status": "ready"}])
    exit_code, [report] = quayside("ingest")
    assert (exit_code, report["start_type"], report["tables_loaded"]) == (
        0,
        "start-replication",
        1,
    )
    assert quayside("ingest", "--start-type", "start-replication")[0] == 1
    assert quayside("verify")[0] == 0

    add_rows(3)
    exit_code, [report] = quayside("verify")
    assert (exit_code, report["verdict"]) == (1, "rows_differ")
    settings["bookmark_column"] = "stamp"
    exit_code, [report] = quayside("increment")
    assert (exit_code, report["rows_written"]) == (0, 1)
    assert quayside("verify")[0] == 0


def test_ingest_supports_gzip_csv_and_rejects_unsupported_codec(
    quayside, settings, folder
):
    settings["compression"] = "zip"
    assert quayside("ingest")[0] == 1 and not folder.holds("landing")
    settings["compression"] = "gzip"
    assert quayside("ingest")[0] == 0 and quayside("verify")[0] == 0
    assert find_files(folder / "landing", "*.csv.gz") and not find_files(
        folder / "landing", "*.csv"
    )


def test_list_reload_and_clear(quayside):
    quayside("ingest")
    assert quayside("leftovers") == (0, [{"files_to_delete": 0}])
    assert any(
        line["folder"].startswith("landing/dbo/staff/") for line in quayside("files")[1]
    )
    assert quayside("ingest")[1][0]["start_type"] == "reload-target"
    orphan_file_count = quayside("leftovers")[1][0]["files_to_delete"]
    assert 0 < orphan_file_count < quayside("clear")[1][0]["files_to_delete"]
    assert quayside("ingest")[1][0]["start_type"] == "start-replication"


def test_source_is_reseeded_only_after_clear(
    quayside, settings, seed, add_rows, folder
):
    source = {
        "kind": "catalog",
        "database": unique_name("source"),
        "path": (folder / "source").path,
    }
    settings |= {"source": source, "seed": seed}
    quayside("ingest")
    initial_rows = to_multiset(Target(folder / "landing").read(STAFF))
    add_rows(3)
    quayside("ingest")
    assert to_multiset(Target(folder / "landing").read(STAFF)) == initial_rows
    exit_code, [source_report, _] = quayside("clear", "--source")
    assert source_report["files_to_delete"] > 0 and source_report[
        "delete_list"
    ].startswith(source["path"])
    assert exit_code == quayside("ingest")[0] == 0
    assert Target(folder / "landing").read(STAFF).count() == 3


def test_jdbc_ingest_does_not_persist_credentials(quayside, settings, seed, folder):
    # These are dummy credentials for testing.
    url = f"jdbc:derby:memory:{unique_name('source')};create=true;user=someone;password=made-up"
    settings |= {
        "source": {"kind": "jdbc", "url": url},
        "seed": seed,
        "file_format": "parquet",
    }
    assert quayside("ingest")[0] == 0
    assert Target(folder / "landing").read(STAFF).count() == 2
    assert (
        DeploymentState(folder / "state")
        .get("database", "endpoint")
        .startswith("jdbc:derby")
    )
    metadata_files = find_files(folder / "state", "*.json") + find_files(
        folder / "landing", "*.json"
    )
    assert not any("made-up" in file.read_text() for file in metadata_files)


def test_example_configs_are_valid(spark):
    examples_dir = Path(__file__).parents[1] / "examples"
    assert (
        Settings.read(spark, str(examples_dir / "settings.json"))
        .open_source(spark)
        .identity.startswith("jdbc:")
    )
    assert TableMapping.read(spark, str(examples_dir / "mapping.json")).select(
        [STAFF]
    ) == [STAFF]


def test_crawl(spark, quayside, settings, folder):
    settings["crawl"] = {
        "database": "hr",
        "catalog_db": unique_name("catalog"),
        "folder": (folder / "crawled").path,
    }
    assert quayside("crawl") == (0, [{"staff": "created"}])
    assert spark.table(f"{settings['crawl']['catalog_db']}.staff").count() == 2


@pytest.mark.parametrize(
    "change",
    [
        {"file_format": "xml"},
        {"unknown": 1},
        {"source": {"kind": "tape"}},
        {"seed": {"table": "a", "rows": "/none"}},
    ],
)
def test_ingest_stops_at_first_failed_stage(quayside, settings, folder, change):
    settings |= change
    assert quayside("ingest")[0] == 1
    assert not folder.holds("landing")
