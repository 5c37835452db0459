"""Parquet tables with atomic, idempotent commits: a failed job leaves no partial write and a retry no duplicates."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rollmatch import files
from rollmatch.frames import keep_latest_per_key
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources.commits import CommitLog, CommitPart
from rollmatch.workspace import new_run_folder

COMPACTION_FAN_IN = 8

Check = Callable[[DataFrame], None]

_COMMIT, _DELETED = "_commit", "_deleted"

log = logging.getLogger(__name__)


class Table:
    """A table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = CommitLog(spark, path)

    def exists(self, before: int | None = None) -> bool:
        return bool(self.commits.live(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before commit ``before``."""
        parts = self.commits.live(before)
        if not parts:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return self._scan(parts)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> Self:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``check`` validates the written rows before the commit. If it raises, the table is left unchanged.
        """
        self._commit(rows, 0, self.commits.upcoming(), partition_by, check)
        return self

    def append(self, rows: DataFrame, commit_id: int | None = None) -> Self:
        """Append rows. Streams pass their batch number as ``commit_id`` so that a replayed batch is skipped."""
        next_commit_id = self.commits.upcoming()
        commit_id = next_commit_id if commit_id is None else commit_id
        if commit_id >= next_commit_id:
            self._commit(rows, commit_id, commit_id)
            self._compact_recent(commit_id)
        return self

    def append_and_read(self, rows: DataFrame, commit_id: int) -> DataFrame:
        """:meth:`append` the rows and read them back from storage, so that downstream steps do not recompute them.

        If a batch is replayed after its files were compacted and removed, ``rows`` is returned unchanged.
        """
        part = self.append(rows, commit_id).commits.only(commit_id)
        return rows if part is None else self._scan([part]).select(*rows.columns)

    def compact(self, since: int = 0) -> Self:
        """Compact the commits from ``since`` onward into one directory without changing the table's contents."""
        parts = [part for part in self.commits.live() if part.first >= since]
        if len(parts) > 1:
            self._commit(self._scan(parts), parts[-1].first, parts[0].last)
        return self

    def _compact_recent(self, commit_id: int) -> None:
        """Run tiered compaction (every 8 commits, every 64, ...) to limit directory count and write amplification."""
        span = 1
        while (commit_id + 1) % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span > 1:
            self.compact(since=commit_id + 1 - span)

    def _scan(self, parts: list[CommitPart]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.commits.note_of(parts[0])))
        return self._read_files([part.path for part in parts], schema)

    def _commit(
        self,
        rows: DataFrame,
        first: int,
        last: int,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        rows = self._stored_form(rows, last)
        # Store the schema in the commit metadata so that an empty table is still readable.
        with self.commits.writing(first, last, note=rows.schema.json()) as folder:
            self._write_files(rows, folder, partition_by)
            if check:
                check(self._read_files([folder], rows.schema))
        log.info("Wrote %s", folder)

    def _stored_form(self, rows: DataFrame, commit_id: int) -> DataFrame:
        return rows

    def _write_files(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        rows.write.parquet(folder, partitionBy=list(partition_by) or None)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.names)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only their own rows; reads and compaction merge them.

    For each key, the row with the highest ``newest`` values wins, with ties going to the latest commit. Deletes are
    stored as tombstones so that a late-arriving older row cannot undo them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = key
        self.newest = newest

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).where(~col(_DELETED)).drop(_DELETED, _COMMIT)

    def upsert(
        self,
        rows: DataFrame,
        commit_id: int | None = None,
        delete_flag: str | None = None,
    ) -> Self:
        """Upsert ``rows``, which must be unique by key, and delete the keys whose ``delete_flag`` column is true."""
        if delete_flag:
            rows = rows.fillna({delete_flag: False}).withColumnRenamed(
                delete_flag, _DELETED
            )
        return self.append(rows, commit_id)

    def _scan(self, parts: list[CommitPart]) -> DataFrame:
        """Merge upserts into the oldest part, usually most of the table, without shuffling its unaffected rows."""
        base = super()._scan(parts[-1:])
        if len(parts) == 1:
            return base
        upserts = super()._scan(parts[:-1])
        prefilter = Prefilter.of(upserts, *self.key)
        merged = keep_latest_per_key(
            prefilter.near(base).unionByName(upserts), self.key, [*self.newest, _COMMIT]
        )
        return prefilter.apart(base).unionByName(merged)

    def _stored_form(self, rows: DataFrame, commit_id: int) -> DataFrame:
        defaults = {_DELETED: lit(False), _COMMIT: lit(commit_id).cast("bigint")}
        return rows.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in rows.columns
            }
        )


class Store:
    """The root directory for a job's tables. Defaults to a new directory under the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_run_folder(spark, "tables")

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path_of(name))

    def keyed_table(
        self, name: str, key: Sequence[str], newest: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path_of(name), key, newest)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite table ``name`` with ``rows`` and return the saved data."""
        return self.table(name).replace(rows, partition_by).read()

    def superseded(self) -> list[str]:
        """List the table subdirectories that no run needs any more. Call this only while the job is idle."""
        tables = (
            self.table(name)
            for name in sorted(files.list_directory(self.spark, self.path))
        )
        return [folder for table in tables for folder in table.commits.superseded()]
