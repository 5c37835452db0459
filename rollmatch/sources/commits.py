"""Atomic writes using commit markers.

Spark's ``overwrite`` mode deletes the old files before writing the new ones, and ``append`` duplicates rows when a
job is rerun. Here, every write goes to a new subfolder, ``<first commit>-<last commit>-<random>``, and becomes visible
only once its marker file exists. Nothing is overwritten, so an interrupted write cannot corrupt existing data. Each
path supports one writer at a time.

Before each write, a run deletes the superseded subfolders that it created, so streams do not accumulate them and a
reader stays valid for at least one more commit. Subfolders from other runs are never deleted;
:meth:`CommitLog.superseded` lists them for a retention job.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from rollmatch import files

COMMIT_MARKER = "_COMMITTED"

_PART_FOLDER_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")

_created_in_this_run: set[str] = set()


class CommitPart(NamedTuple):
    """A subfolder containing the data for commits ``first`` through ``last``."""

    first: int
    last: int
    path: str


class CommitLog:
    """The log of sequentially numbered commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def live(self, before: int | None = None) -> list[CommitPart]:
        """Return the minimal set of committed parts that covers each commit exactly once, newest first.

        If ``before`` is given, only earlier commits are included.
        """
        live_parts = []
        upper_bound = math.inf if before is None else before
        for part in sorted(self._all(), key=lambda part: (-part.last, part.first)):
            if part.last < upper_bound and files.exists(
                self.spark, f"{part.path}/{COMMIT_MARKER}"
            ):
                live_parts.append(part)
                upper_bound = part.first
        return live_parts

    def only(self, commit_id: int) -> CommitPart | None:
        """Return the committed part containing only this commit, if any. It may have been deleted after compaction."""
        parts = (part for part in self._all() if part.first == part.last == commit_id)
        return next(
            (
                part
                for part in parts
                if files.exists(self.spark, f"{part.path}/{COMMIT_MARKER}")
            ),
            None,
        )

    def upcoming(self) -> int:
        """Return the next commit ID."""
        parts = self.live()
        return parts[0].last + 1 if parts else 0

    @contextmanager
    def writing(
        self, first_commit: int, last_commit: int, note: str = ""
    ) -> Iterator[str]:
        """Yield a new folder for the given commit range, and commit it if the block exits without an error."""
        for stale_folder in _created_in_this_run.intersection(self.superseded()):
            files.remove(self.spark, stale_folder)
            _created_in_this_run.remove(stale_folder)
        folder = f"{self.path}/{first_commit:08d}-{last_commit:08d}-{uuid4().hex[:12]}"
        _created_in_this_run.add(folder)
        yield folder
        files.publish_text(self.spark, f"{folder}/{COMMIT_MARKER}", note)

    def note_of(self, part: CommitPart) -> str:
        return files.read_text(self.spark, f"{part.path}/{COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """List the folders that are not needed to read the current version or to replay a stream's last micro-batch.

        The result includes uncommitted writes, so call this only while the writer is idle.
        """
        required_parts = self.live() + self.live(before=self.upcoming() - 1)
        return sorted(part.path for part in self._all() if part not in required_parts)

    def _all(self) -> list[CommitPart]:
        matches = map(
            _PART_FOLDER_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
        )
        return [
            CommitPart(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]
