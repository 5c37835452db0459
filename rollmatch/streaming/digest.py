"""Bucketed snapshots of static inputs, so that stream-static joins shuffle only the micro-batch."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from rollmatch import files
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.skew.hot_keys import find_hot_keys, get_shuffle_partitions
from rollmatch.sources.tables import Store, Table

_N_BUCKETS = "n_buckets"


class BucketedSnapshot:
    """A snapshot bucketed by ``key``, built on the stream's first start and reused across batches and restarts.

    If a key can have many rows, pass as ``skewed_like`` a DataFrame with similar hot keys that is cheap to sample.
    Hot-key rows would skew a bucket, so they are stored separately and joined by broadcasting the batch's hot keys.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: str,
        rows: DataFrame,
        skewed_like: DataFrame | None = None,
    ):
        bucketed_table = _BucketedTable(store, f"{name}_buckets", key)
        hot_table = store.table(f"{name}_hot")
        if not bucketed_table.exists():
            hot_keys = skewed_like is not None and find_hot_keys(skewed_like, [key])
            groups = (
                SkewAwareGroups.of(rows, [key], hot_keys)
                if hot_keys
                else SkewAwareGroups(rows, None, [key])
            )
            # Writing the buckets last marks the snapshot complete. Overwrite any hot rows left by an interrupted build.
            if hot_keys or hot_table.exists():
                hot_table.replace(groups.hot if hot_keys else rows.limit(0))
            bucketed_table.replace(groups.ordinary)
        self._key = key
        self._groups = SkewAwareGroups(
            bucketed_table.read(),
            hot_table.read() if hot_table.exists() else None,
            [key],
        )

    def rows(self) -> DataFrame:
        return self._groups.rows()

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return exactly the snapshot rows whose key occurs in the batch (a semi join)."""
        key = self._key
        bucketed_rows = self._groups.ordinary
        hot_rows = self._groups.hot
        batch_keys = (
            batch.select(key)
            .distinct()
            .repartition(bucketed_rows.schema[key].metadata[_N_BUCKETS], key)
        )
        matched = bucketed_rows.join(batch_keys.hint("shuffle_hash"), key, "left_semi")
        if hot_rows is None:
            return matched
        # Safe to broadcast: there are at most MAX_HOT_KEYS hot keys.
        batch_hot_keys = batch_keys.join(
            broadcast(hot_rows.select(key).distinct()), key, "left_semi"
        )
        return matched.unionByName(
            hot_rows.join(broadcast(batch_hot_keys), key, "left_semi")
        )


class _BucketedTable(Table):
    """A bucketed table. Spark only supports bucketing through the catalog, so the files are registered temporarily."""

    def __init__(self, store: Store, name: str, key: str):
        super().__init__(store.spark, store.path_of(name))
        self._key = key

    def _stored_form(self, rows: DataFrame, commit_id: int) -> DataFrame:
        return rows.withMetadata(
            self._key, {_N_BUCKETS: get_shuffle_partitions(self.spark)}
        )

    def _write_files(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        n_buckets = rows.schema[self._key].metadata[_N_BUCKETS]
        writer = (
            rows.repartition(n_buckets, self._key)
            .write.format("parquet")
            .bucketBy(n_buckets, self._key)
        )
        with self._external_table() as name:
            writer.option("path", files.qualify_path(self.spark, folder)).saveAsTable(
                name
            )

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        (folder,) = folders
        bucket_spec = f"CLUSTERED BY ({self._key}) INTO {schema[self._key].metadata[_N_BUCKETS]} BUCKETS"
        with self._external_table() as name:
            statement = f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION {{path}}"
            self.spark.sql(statement, path=files.qualify_path(self.spark, folder))
            return self.spark.table(name).withMetadata(
                self._key, schema[self._key].metadata
            )

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
        name = f"rollmatch_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
