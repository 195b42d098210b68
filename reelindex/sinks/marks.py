"""Storage for the watermarks that an incremental sync resumes from."""

import json
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from reelindex.files import Folder
from reelindex.model import TRACKED_TABLES, Watermarks
from reelindex.sinks.journal import CommitLog


def _parse_watermark(text: str) -> datetime:
    """Parse an ISO timestamp as a naive datetime, converting to UTC if it has an offset."""
    watermark = datetime.fromisoformat(text)
    return (
        watermark.astimezone(timezone.utc).replace(tzinfo=None)
        if watermark.tzinfo
        else watermark
    )


class WatermarkStore:
    """Stores the watermarks of all tracked tables. Saves are atomic, and history is retained."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._journal = CommitLog(spark, path)

    def load(self) -> Watermarks:
        _, latest_entry = self._journal.latest()
        return {source: _parse_watermark(text) for source, text in latest_entry.items()}

    def save(self, watermarks: Watermarks) -> None:
        """Replace all watermarks. Saving an empty mapping makes the next sync a backfill."""
        version, latest_entry = self._journal.latest()
        entry = {
            source: watermark.isoformat(sep=" ")
            for source, watermark in watermarks.items()
        }
        if entry != latest_entry:
            self._journal.commit(version + 1, entry)


class StateFiles:
    """Stores watermarks as one ``TABLE_state.json`` per table, for exchange with another loader."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def write(self, serialized_watermarks: Mapping[str, str | None]) -> None:
        """Write a state file per tracked table; a table with no watermark gets an empty object."""
        for source in TRACKED_TABLES:
            state = (
                {source: serialized_watermarks[source]}
                if serialized_watermarks.get(source)
                else {}
            )
            self._folder.write_text(self._name(source), json.dumps(state))

    def read(self) -> Watermarks:
        """Read the watermarks from the state files. A missing file means no watermark."""
        watermarks = {}
        for source in TRACKED_TABLES:
            filename = self._name(source)
            state = (
                json.loads(self._folder.read_text(filename))
                if self._folder.exists(filename)
                else {}
            )
            if state.get(source):
                watermarks[source] = _parse_watermark(state[source])
        return watermarks

    @staticmethod
    def _name(source: str) -> str:
        return f"{source}_state.json"
