"""Commit log for exactly-once writes across job restarts."""

import posixpath
import re
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from flowtally.sources.filesystem import ManagedFolder, list_subfolders

COMMITTED_GLOB = "[0-9]*"

_COMMITTED_NAME_PATTERN = re.compile(r"(\d{19})-(.*)")


class CommitLog:
    """A log of commits stored as ``<number>-<label>`` subdirectories.

    Data is written to a hidden staging directory and then renamed, so it becomes visible to
    readers atomically. Labels act as idempotency keys that let a rerun skip committed work.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        matches = filter(
            None, map(_COMMITTED_NAME_PATTERN.fullmatch, list_subfolders(spark, folder))
        )
        self._numbers = {unquote(match[2]): int(match[1]) for match in matches}

    def __contains__(self, label: str) -> bool:
        return label in self._numbers

    def _path(self, commit_number: int, label: str) -> str:
        return posixpath.join(
            self._folder, f"{commit_number:019d}-{quote(label, safe='')}"
        )

    def last_number(self) -> int:
        """Return the highest commit number, or 0 if the log is empty."""
        return max(self._numbers.values(), default=0)

    def paths(self, before: str | None = None) -> list[str]:
        """Return committed paths, oldest first, up to but excluding the label ``before``."""
        labels = takewhile(lambda label: label != before, self._numbers)
        return [self._path(self._numbers[label], label) for label in labels]

    def draft(self) -> ManagedFolder:
        """Return a new staging directory that is hidden from readers."""
        return ManagedFolder(self._spark, self._folder, "_draft")

    def commit(
        self, staging_dir: ManagedFolder, commit_number: int, label: str
    ) -> None:
        """Rename a staging directory to its committed path, making it visible to readers."""
        staging_dir.rename(self._path(commit_number, label))
        self._numbers[label] = commit_number
