"""All hosts, users and passwords in these tests are dummy values."""

import pytest
from quayside.settings import Settings


def test_source_password_is_not_used_for_warehouse(spark, monkeypatch):
    monkeypatch.setenv("QUAYSIDE_DB_PASSWORD", "made-up")
    settings = Settings(
        {"kind": "jdbc", "url": "jdbc:derby:a"},
        "",
        "",
        "",
        warehouse={"url": "jdbc:derby:b"},
    )
    assert (
        settings.open_source(spark).secrets,
        settings.open_warehouse(spark).secrets,
    ) == (["made-up"], [])
    monkeypatch.setenv("QUAYSIDE_WAREHOUSE_PASSWORD", "also made up")
    assert settings.open_warehouse(spark).secrets == ["also made up"]
