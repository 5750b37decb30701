"""Versioned outputs with atomic commits.

Each write goes to a new numbered folder and is committed by adding an empty marker file next to its
data. Readers use the latest committed folder, so they never see a partial write. This avoids folder
renames, which object stores do not support. Nothing is deleted here; `superseded` lists the folders
that a retention job may remove. Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feeworth.errors import InputError
from feeworth.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
# Manifest for writes that overwrite only some partitions. Lists every partition's folder, one per line.
PARTITION_LIST_FILE = "_PARTITIONS"
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d+)(?:-(?P<tag>[\w-]+))?\.(?P<kind>\w+)"
)


@dataclass(frozen=True, order=True)
class Version:
    """One version of an output. `kind` is the content type, such as "csv"; `tag` identifies the source operation or input."""

    number: int
    path: str
    tag: str
    kind: str


class VersionedFolder:
    """A folder that holds the version history of one output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @contextmanager
    def publishing(self, kind: str, tag: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an error."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        folder_name = "-".join(filter(None, [f"v{next_number:06d}", tag])) + f".{kind}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(folder_name):
            raise ValueError(f"A version cannot be named {folder_name!r}.")
        version = Version(next_number, f"{self.root}/{folder_name}", tag, kind)
        yield version
        files.write_text(self.spark, f"{version.path}/{PUBLISHED_MARKER}")

    def publish(
        self, write_fn: Callable[[str], None], kind: str, tag: str = ""
    ) -> Version:
        """Call `write_fn` with the path of a new version, then publish that version."""
        with self.publishing(kind, tag) as version:
            write_fn(version.path)
        return version

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(
            (
                version
                for version in self._attempts()
                if files.exists(self.spark, f"{version.path}/{PUBLISHED_MARKER}")
            ),
            None,
        )

    def current(self) -> Version:
        """Return the latest published version, or raise `InputError` if there is none."""
        version = self.latest()
        if version is None:
            raise InputError(
                f"Nothing has been written to {self.root} yet; run the job that makes it first."
            )
        return version

    def folders(self, version: Version) -> list[str]:
        """Return a version's data folders: the partitions in its manifest, or its own folder if it has no manifest."""
        manifest_path = f"{version.path}/{PARTITION_LIST_FILE}"
        if not files.exists(self.spark, manifest_path):
            return [version.path]
        return [
            f"{self.root}/{line}"
            for line in files.read_text(self.spark, manifest_path).splitlines()
        ]

    def superseded(self) -> list[str]:
        """Return older version folders, published or not, that the current version does not reference."""
        current = self.current()
        referenced_paths = {
            folder.rsplit("/", 2)[0] for folder in self.folders(current)
        }
        return [
            version.path
            for version in self._attempts()
            if version < current and version.path not in referenced_paths
        ]

    def _attempts(self) -> list[Version]:
        """List all versions still in storage, published or not, newest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.root),
            ),
        )
        versions = (
            Version(int(m["number"]), f"{self.root}/{m[0]}", m["tag"] or "", m["kind"])
            for m in matches
        )
        return sorted(versions, reverse=True)


def resolve_versioned_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest published version if `path` is a versioned output, otherwise `path` itself."""
    if not files.exists(spark, path):
        raise InputError(f"{path} is missing.")
    version = (
        VersionedFolder(spark, path).latest() if files.is_folder(spark, path) else None
    )
    return version.path if version else path.rstrip("/")
