"""Versioned output folders for atomic writes.

Spark's overwrite mode deletes the old data before the new data exists. Here each write goes to a new
folder ``version=<n>`` and is committed only once its marker ``_<n>.<kind>`` has been created. A failure
at any point leaves the previous state readable, and nothing is ever deleted. Assumes a single writer
at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from aerostrata.sources import files

# Operations that supersede all earlier versions.
RESET_OPERATIONS = ("replace", "link", "clear")

_MARKER_PATTERN = re.compile(r"_(\d+)\.([a-z]+)")
_VERSION_PATTERN = re.compile(r"(?:_|version=)(\d+)")


class Version(NamedTuple):
    """A committed write."""

    number: int
    kind: str


class VersionLog:
    """Commit log of the versions stored under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, version: Version) -> str:
        """Return the data folder of a version."""
        return f"{self.path}/version={version.number}"

    def live(self) -> list[Version]:
        """Return the active versions that make up the current state, oldest first."""
        markers = filter(
            None,
            map(_MARKER_PATTERN.fullmatch, files.list_names(self.spark, self.path)),
        )
        committed = sorted(Version(int(marker[1]), marker[2]) for marker in markers)
        last_reset = max(
            (
                version.number
                for version in committed
                if version.kind in RESET_OPERATIONS
            ),
            default=0,
        )
        return [version for version in committed if version.number >= last_reset]

    def current(self) -> str | None:
        """Return the folder of the latest version, for outputs that are always fully overwritten."""
        active = self.live()
        return self.folder(active[-1]) if active else None

    def note(self, version: Version | None = None) -> dict:
        """Return the commit metadata of a version, by default the latest."""
        version = version or max(self.live(), default=None)
        return (
            json.loads(files.read_text(self.spark, self._marker(version)))
            if version
            else {}
        )

    @contextmanager
    def write(self, kind: str = "replace", note: dict | None = None) -> Iterator[str]:
        """Yield the folder for a new version, and commit it if the block exits without an error."""
        version = Version(max(self._numbered().values(), default=0) + 1, kind)
        yield self.folder(version)
        files.create_text(self.spark, self._marker(version), json.dumps(note or {}))

    def mark(self, kind: str, note: dict | None = None) -> None:
        """Commit a metadata-only version."""
        with self.write(kind, note):
            pass

    def kept(self, version: Version) -> list[str]:
        """Return the subfolders of earlier versions that a ``replace`` version reuses instead of rewriting."""
        return self.note(version).get("kept", []) if version.kind == "replace" else []

    def obsolete(self) -> list[str]:
        """List the folders and markers of superseded or aborted writes that are eligible for cleanup."""
        active = self.live()
        if not active:
            return []
        stale = set(range(active[-1].number)) - {v.number for v in active}
        reused = set(self.kept(active[0]))
        reused_roots = {folder.partition("/")[0] for folder in reused}
        stale_entries = {
            name for name, number in self._numbered().items() if number in stale
        } - reused_roots
        subpaths = {
            f"{d}/{name}"
            for d in reused_roots
            for name in files.list_names(self.spark, f"{self.path}/{d}")
        }
        return [
            f"{self.path}/{name}" for name in sorted(stale_entries | subpaths - reused)
        ]

    def _numbered(self) -> dict[str, int]:
        """Map each folder and marker name to its version number, including uncommitted writes."""
        names = files.list_names(self.spark, self.path)
        return {
            name: int(match[1])
            for name in names
            if (match := _VERSION_PATTERN.match(name))
        }

    def _marker(self, version: Version) -> str:
        return f"{self.path}/_{version.number}.{version.kind}"
