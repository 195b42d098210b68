"""Atomic commits on plain files.

Data is always written to a new directory and becomes visible only when a small, versioned JSON
commit file references it, so readers never see partial writes from an interrupted job. Nothing is
deleted or overwritten, so a commit does not affect reads already in progress. Each
commit log expects a single writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from reelindex.files import Folder


class CommitLog:
    """Versioned JSON entries in ``PATH/_commits``. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = Folder(spark, f"{path}/_commits")

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the current version and its entry, or ``(0, {})`` if there are no commits."""
        filename = self._commits.last_name("*.json")
        if filename is None:
            return 0, {}
        return int(filename.removesuffix(".json")), json.loads(
            self._commits.read_text(filename)
        )

    def commit(self, version: int, entry: dict[str, Any]) -> None:
        """Publish an entry. Fails if another writer has already committed this version."""
        self._commits.publish_text(f"{version:012d}.json", json.dumps(entry))


def new_data_folder(version: int) -> str:
    """Return a relative directory path for a version's files, unique to each write attempt."""
    return f"data/{version:012d}-{uuid.uuid4().hex}"


class PublishedFolder:
    """A set of files that each run replaces atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._journal = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._journal.latest()[0] > 0

    def current(self) -> str:
        """Return the data directory of the latest commit."""
        _, entry = self._journal.latest()
        if not entry:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{entry['folder']}"

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a new output directory, and commit it if the block exits without an error."""
        version = self._journal.latest()[0] + 1
        version_dir = new_data_folder(version)
        yield f"{self.path}/{version_dir}"
        self._journal.commit(version, {"folder": version_dir})

    def archive_others(self, archive_path: str) -> None:
        """Move superseded and uncommitted output to ``archive_path``. Other files stay in place."""
        data_root = Folder(self._spark, f"{self.path}/data")
        current_path = self.current()
        for name in data_root.names(f"{'[0-9]' * 12}-{'[0-9a-f]' * 32}"):
            if not current_path.endswith(name):
                data_root.move(name, Folder(self._spark, archive_path))
