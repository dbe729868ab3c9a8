"""Versioned storage with atomic commits, on any file system that Spark can write to.

Each load is written to a new directory under ``loads``. It becomes visible to readers only when a small, numbered
commit file referencing it is created under ``commits``. Files are never overwritten, so a failed write leaves the
latest version intact, and a reader stays on the version it opened regardless of later commits.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from lacuna.sources import files

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")


class Version(NamedTuple):
    """A committed load: its 1-based version number, data directory and writer-supplied metadata (``content``)."""

    number: int
    folder: str
    content: Any


@dataclass(frozen=True)
class VersionHistory:
    """The commit log of a storage location."""

    spark: SparkSession
    location: str

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        matches = map(
            _COMMIT_FILE_PATTERN.fullmatch,
            files.list_folder(self.spark, self._path("commits")),
        )
        return sorted(int(match[1]) for match in matches if match)

    def open(self, version: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        version = max(self.numbers(), default=0) if version is None else version
        if (text := files.read_text(self.spark, self._record_path(version))) is None:
            raise FileNotFoundError(
                f"{self.location} has no committed version{f' {version}' if version else ''}."
            )
        record = json.loads(text)
        return Version(version, self._path("loads", record["load"]), record["content"])

    def commit(self, write_fn: Callable[[str], Any]) -> Version:
        """Commit a new version. ``write_fn`` writes to a new directory and returns JSON-serializable metadata.

        If it raises, the directory is deleted. Directories orphaned by a crash are harmless; see :meth:`unused`.
        """
        folder = self._path("loads", uuid.uuid4().hex)
        file_system, path = files.resolve_hadoop_path(self.spark, folder)
        file_system.mkdirs(path)
        try:
            metadata = write_fn(folder)
        except Exception:
            file_system.delete(path, True)
            raise
        return self._append(folder, metadata)

    def restore(self, version: int) -> Version:
        """Restore an earlier version by appending a commit that points to it. No data is copied."""
        target_version = self.open(version)
        return self._append(target_version.folder, target_version.content)

    def unused(self, keep: int = 1) -> list[str]:
        """List the directories not referenced by the last ``keep`` versions, for a retention policy to delete.

        In-progress loads are also listed, so the policy should skip recently created directories.
        """
        referenced = {
            self.open(version).folder for version in self.numbers()[-max(keep, 1) :]
        }
        return sorted(
            {
                self._path("loads", name)
                for name in files.list_folder(self.spark, self._path("loads"))
            }
            - referenced
        )

    def _append(self, folder: str, metadata: Any) -> Version:
        """Append a commit, retrying with the next version number on conflict with a concurrent writer."""
        record = json.dumps({"load": folder.rpartition("/")[2], "content": metadata})
        version = max(self.numbers(), default=0) + 1
        while not files.create_whole(self.spark, self._record_path(version), record):
            version += 1
        return Version(version, folder, metadata)

    def _record_path(self, version: int) -> str:
        return self._path("commits", f"{version:08d}.json")

    def _path(self, *segments: str) -> str:
        return "/".join([self.location.rstrip("/"), *segments])
