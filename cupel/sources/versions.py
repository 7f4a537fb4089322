"""Atomic commits using versioned directories and manifests.

Spark cannot overwrite a directory while reading it, and an interrupted overwrite loses the table.
Every write therefore goes to a new directory, which becomes visible only once a manifest lists it.
Each commit adds a manifest, named by its version number, that lists all live directories. Readers
probe for the highest version number, so they need no directory listing however many versions
exist. Directories are never moved or deleted, which suits object stores. Concurrent writers are
not supported.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from cupel.sources import files

# Write modes: full snapshot, appended rows, a delta, or all deltas since the last REPLACE.
REPLACE = "replace"
APPEND = "append"
MERGE = "merge"
ALL_MERGES = "merges"


@dataclass(frozen=True)
class FolderVersion:
    """One version directory. Its ``label`` lets a retried job detect work already committed."""

    folder: str
    number: int
    mode: str
    label: str

    @property
    def holds_changes(self) -> bool:
        """Whether this version is a delta whose rows supersede earlier rows with the same key."""
        return self.mode in (MERGE, ALL_MERGES)


class VersionedFolder:
    """A directory of numbered versions tracked by manifests."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._last_seen: list[FolderVersion] = []

    def live_writes(self) -> list[FolderVersion]:
        """Return the versions that make up the current snapshot, oldest first."""
        live_versions = self._last_seen
        cached_number = live_versions[-1].number if live_versions else 0
        if (latest_number := self._newest_number(cached_number)) > cached_number:
            names = files.read_file(
                self.spark, self._manifest(latest_number)
            ).splitlines()
            live_versions = self._last_seen = [
                self._write_named(name) for name in names
            ]
        return list(live_versions)

    def labelled(self, label: str) -> list[FolderVersion]:
        """Return the live versions with the given label."""
        return [version for version in self.live_writes() if version.label == label]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._last_seen or self.live_writes())

    def next_number(self) -> int:
        """Return the version number of the next commit."""
        return max((version.number for version in self.live_writes()), default=0) + 1

    def superseded_folders(self) -> list[str]:
        """Return the committed or abandoned directories that later commits have made obsolete."""
        live_versions = self.live_writes()
        names = (
            folder.rsplit("/", 1)[1]
            for folder in files.find(self.spark, f"{self.path}/*-*")
        )
        candidates = (
            name
            for name in names
            if live_versions and int(name.split("-")[0]) <= live_versions[-1].number
        )
        return sorted(
            {f"{self.path}/{name}" for name in candidates}
            - {v.folder for v in live_versions}
        )

    @contextmanager
    def publishing(
        self, mode: str, label: str, replacing: Collection[FolderVersion] = ()
    ) -> Iterator[FolderVersion]:
        """Yield a new version to write, then commit it in place of ``replacing`` on success."""
        live_versions = self.live_writes()
        number = live_versions[-1].number + 1 if live_versions else 1
        # The random token keeps a retry from colliding with files left by a failed attempt.
        version = self._write_named(f"{number:08d}-{mode}-{uuid4().hex[:8]}-{label}")
        yield version
        live_versions = [
            *(v for v in live_versions if mode != REPLACE and v not in replacing),
            version,
        ]
        manifest_text = "\n".join(v.folder.rsplit("/", 1)[1] for v in live_versions)
        files.write_new_file(self.spark, self._manifest(number), manifest_text)
        self._last_seen = live_versions

    def _newest_number(self, lower_bound: int) -> int:
        """Find the latest manifest number by exponential search from ``lower_bound``."""
        step = 1
        while files.exists(self.spark, self._manifest(lower_bound + step)):
            lower_bound, step = lower_bound + step, 2 * step
        while step := step // 2:
            if files.exists(self.spark, self._manifest(lower_bound + step)):
                lower_bound += step
        return lower_bound

    def _manifest(self, number: int) -> str:
        return f"{self.path}/_manifests/{number:08d}"

    def _write_named(self, name: str) -> FolderVersion:
        number, mode, _, label = name.split("-", 3)
        return FolderVersion(f"{self.path}/{name}", int(number), mode, label)
