"""Atomic output replacement using versioned folders.

Overwriting a folder in place deletes the old output before the new one exists. Instead, each run
writes a new subfolder and commits it with a completion marker; readers use the latest committed version.
An interrupted run therefore has no visible effect, and stale files from an earlier run never leak into
a later one. This module never deletes anything and assumes a single writer per folder.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from reelcast.sources import files

COMPLETION_MARKER = "_COMPLETE.json"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{9})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """The location and metadata (``notes``) of one run's output."""

    number: int
    name: str
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A folder whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the context exits without an error."""
        number = self._next_number()
        name = f"v{number:09d}-{uuid.uuid4().hex[:8]}"
        version = Version(number, name, f"{self.path}/{name}", notes)
        yield version
        files.write_json(
            self.spark, f"{version.path}/{COMPLETION_MARKER}", version.notes
        )

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number, name in reversed(self._started()):
            path = f"{self.path}/{name}"
            marker_path = f"{path}/{COMPLETION_MARKER}"
            if files.exists(self.spark, marker_path):
                yield Version(
                    number, name, path, files.read_json(self.spark, marker_path)
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return version

    def superseded(self, keep_change_log: bool = True) -> list[str]:
        """Return the paths of older, unreferenced versions. They are safe to delete once no job is reading them.

        A keyed table's merge versions form its change log and are included only if ``keep_change_log`` is false.
        """
        current = self.current()
        referenced_names = set(current.notes.get("parts", []))
        if keep_change_log:
            referenced_names.update(
                version.name
                for version in self.history()
                if version.notes.get("is_merge")
            )
        older_names = (
            name for number, name in self._started() if number < current.number
        )
        return [
            f"{self.path}/{name}"
            for name in older_names
            if name not in referenced_names
        ]

    def _next_number(self) -> int:
        return max((number for number, _ in self._started()), default=0) + 1

    def _started(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [(int(match[1]), match[0]) for match in matches if match]


class SingleWriterFolder(VersionedFolder):
    """A versioned folder for use by its sole writer. It caches the last commit to avoid listing all versions."""

    _last: Version | None = None

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        with super().publish(**notes) as version:
            yield version
        self._last = version

    def latest(self) -> Version | None:
        return self._last or super().latest()

    def _next_number(self) -> int:
        return self._last.number + 1 if self._last else super()._next_number()
