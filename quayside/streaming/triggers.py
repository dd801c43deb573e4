"""Trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from quayside.storage.folders import Folder


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, base_folder: Folder, interval: str | None
) -> DataStreamWriter:
    """Checkpoint under `base_folder`. Trigger every `interval` (e.g. "1 minute"), or use `availableNow` if unset."""
    writer = writer.option("checkpointLocation", (base_folder / "checkpoint").path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
