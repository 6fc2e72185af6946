"""Versioned output folders with atomic commits.

    <root>/versions/00000002.<label>.<random>/...   output of one run
    <root>/commits/00000002.<label>.<random>        empty commit marker that publishes the version

Unlike renaming a folder, creating an empty file is atomic on every file system, including object stores.
Committed versions are immutable, so in-flight queries are safe; retention is left to the folder's owner.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetmart.errors import InputError, ParameterError, TargetError
from fleetmart.sources import files


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned folder that supports one writer at a time and any number of concurrent readers."""

    spark: SparkSession
    root: str

    def _commits(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/commits")

    def _version(self, name: str) -> Version:
        number, label, _ = name.split(".")
        return Version(int(number), label, f"{self.root}/versions/{name}")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [self._version(name) for name in self._commits()]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise InputError(f"nothing has been written to {self.root}")
        return versions[-1].path

    def unfinished(self) -> list[str]:
        """Return the paths of uncommitted versions."""
        version_names = files.list_names(self.spark, f"{self.root}/versions")
        return [
            f"{self.root}/versions/{name}"
            for name in sorted(set(version_names) - set(self._commits()))
        ]

    def require_unused(self, force: bool = False) -> "VersionedFolder":
        """Raise `TargetError` if the folder has committed versions or unexpected entries, unless `force` is set."""
        unexpected_entries = set(files.list_names(self.spark, self.root)) - {
            "versions",
            "commits",
        }
        if not force and (unexpected_entries or self._commits()):
            raise TargetError(
                f"{self.root} already exists; force the run to supersede it"
            )
        return self

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[Version]:
        """Yield a new version to write to. Commit it on success; delete it on error or a write conflict."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ParameterError(
                f"a label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        initial_commits = self._commits()
        number = self._version(initial_commits[-1]).number + 1 if initial_commits else 1
        name = f"{number:08d}.{label}.{uuid4().hex}"
        version = self._version(name)
        fs, hadoop_path = files.locate(self.spark, version.path)
        fs.mkdirs(hadoop_path)
        try:
            yield version
            if self._commits() != initial_commits:
                raise TargetError(f"another run wrote to {self.root} meanwhile")
        except BaseException:
            fs.delete(hadoop_path, True)
            raise
        files.write_text(self.spark, f"{self.root}/commits/{name}", "")
