"""Deployment state persisted between runs: a document per deployment, and a table covering all deployments."""

from __future__ import annotations

import json
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from quayside.operators.run_states import (
    ENTRY_KEYS,
    get_current_values,
    newest_entries,
    get_saved_entries,
    get_updated_entries,
)
from quayside.storage.documents import DocumentLog
from quayside.storage.folders import Folder
from quayside.storage.merged import MergedTable


class DeploymentState:
    """One deployment's state document. Every change is saved as a new file to avoid partial writes."""

    def __init__(self, folder: Folder):
        self._saved = DocumentLog(folder)

    def document(self) -> dict[str, Any]:
        """Return the saved state, or an empty state if it is missing or unreadable."""
        try:
            latest = self._saved.latest()
        except (json.JSONDecodeError, UnicodeDecodeError):
            latest = None
        match latest:
            case {"resources": dict(resources)}:
                sections = {
                    name: section
                    for name, section in resources.items()
                    if isinstance(section, dict)
                }
                return {"last_run": latest.get("last_run"), "resources": sections}
        return {"last_run": None, "resources": {}}

    def get(
        self, resource_type: str, key: str, default: str | None = None
    ) -> str | None:
        value = self.document()["resources"].get(resource_type, {}).get(key)
        return default if value is None else value

    def stamp(self, last_run: datetime) -> None:
        """Record the start time of a run."""
        self._save(last_run, self.document()["resources"])

    def merge(
        self, last_run: datetime, resource_type: str, **entries: str | None
    ) -> None:
        """Upsert entries for one resource type, preserving all other keys, and record the run timestamp."""
        resources = self.document()["resources"]
        self._save(
            last_run,
            resources | {resource_type: resources.get(resource_type, {}) | entries},
        )

    def _save(self, last_run: datetime, resources: dict[str, Any]) -> None:
        self._saved.append(
            {
                "last_run": last_run.isoformat(timespec="microseconds"),
                "resources": resources,
            }
        )


class StateTable:
    """The state of all deployments, one row per key. Documents and updates may arrive out of order.

    See `MergedTable` for the `deferred` parameter.
    """

    def __init__(self, folder: Folder, deferred: int = 0):
        self._entries = MergedTable(folder, ENTRY_KEYS, newest_entries, deferred)

    def take_documents(self, states_df: DataFrame) -> None:
        self._entries.upsert(get_saved_entries(states_df))

    def apply_updates(self, updates_df: DataFrame) -> None:
        self._entries.upsert(get_updated_entries(updates_df))

    def values(self) -> DataFrame:
        return get_current_values(self._entries.read())
