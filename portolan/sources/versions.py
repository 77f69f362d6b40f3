"""Numbered versions of written data, of which readers see the newest complete one.

Each writer puts its files into a folder of its own.  A version comes into
being with one small file that says which folders belong to it; until then
readers see the version before, and a writer that fails leaves nothing but
files that no version names.  Nothing is renamed or overwritten except that
small file's own move into place, so this works on object stores too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from portolan.sources import storage

LOG = "_versions"


class Version(NamedTuple):
    """A published version: its number, from 1, and what its writer said about it."""

    number: int
    state: dict[str, Any]


class PublishedMeanwhileError(RuntimeError):
    """Another writer has published a version since this one read the current one."""


class Versions:
    """The versions under ``root``, a folder that holds nothing else."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    def numbers(self) -> list[int]:
        """The numbers of all versions ever published, ascending."""
        files = storage.child_files(self.spark, f"{self.root}/{LOG}")
        return sorted(int(f.removesuffix(".json")) for f in files if f.endswith(".json"))

    def _file(self, number: int) -> str:
        return f"{self.root}/{LOG}/{number:09d}.json"

    def version(self, number: int) -> Version:
        return Version(number, json.loads(storage.read_text(self.spark, self._file(number))))

    def current(self) -> Version | None:
        """The newest version; None if there is none yet."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def newest(self, keep: int) -> list[Version]:
        """The newest ``keep`` versions, oldest first."""
        return [self.version(n) for n in self.numbers()[-keep:]]

    def new_folder(self) -> str:
        """The name of a new folder under ``root`` for one writer's files."""
        name = uuid.uuid4().hex
        self._made.add(name)
        return name

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def publish(self, state: dict[str, Any], after: Version | None) -> Version:
        """Make ``state`` the newest version, if ``after`` is still the newest one."""
        number = after.number + 1 if after else 1
        try:
            storage.write_new_text(self.spark, self._file(number), json.dumps(state))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise PublishedMeanwhileError(f"version {number} of {self.root} exists already") from error
            raise
        return Version(number, state)

    def retire(self, keep: int, folders_of: Callable[[dict[str, Any]], set[str]]) -> list[str]:
        """Remove folders that only versions older than the newest ``keep`` use; return those that stay.

        Only folders that this object made are removed.  Those of earlier runs
        are returned, for the owner of the storage to delete.
        """
        if keep < 1:
            raise ValueError(f"at least one version must be kept, got {keep}")
        numbers = self.numbers()
        used = set().union(*(folders_of(self.version(n).state) for n in numbers[-keep:]))
        old = set().union(*(folders_of(self.version(n).state) for n in numbers[:-keep])) - used
        for folder in sorted(old & self._made):
            storage.remove(self.spark, self.path(folder))
        self._made -= old
        left = [self.path(f) for f in sorted(old)]
        return [p for p in left if storage.exists(self.spark, p)]
