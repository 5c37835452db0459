"""Helpers for running this package's Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollmatch import files
from rollmatch.workspace import new_run_folder

type Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | Sequence]
"""The columns of an output batch, in schema order."""

MAX_BATCH_BYTES = 2 << 20
"""Approximate size limit for a batch of text, since intermediate arrays are many times larger than the text."""


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of small batches, and return the rows it yields."""
    schema, to_table = _prepare_arrow_output(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches, max_batch_bytes)):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    added_schema: str,
    keep: Sequence[str] = ("doc_id",),
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns plus the ``added_schema`` columns, which ``func`` computes per batch."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ([*batch.select(keep).columns, *func(batch)] for batch in batches)

    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(added_schema)]
    )
    return map_partitions(df, append_columns, schema, max_batch_bytes)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    schema, to_table = _prepare_arrow_output(df, schema)
    return df.groupBy(*group_cols).applyInArrow(
        lambda group: to_table(func(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped on ``key_col``."""
    schema, to_table = _prepare_arrow_output(left, schema)
    return (
        left.groupBy(key_col)
        .cogroup(right.groupBy(key_col))
        .applyInArrow(lambda a, b: to_table(func(a, b)), schema)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of roughly ``max_batch_bytes`` of string and binary data."""
    for batch in batches:
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // max_batch_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _prepare_arrow_output(
    df: DataFrame, schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.Table]]:
    _ship_library(df.sparkSession.sparkContext)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return schema, lambda columns: pa.Table.from_arrays(
        list(columns), schema=arrow_schema
    )


@cache
def _ship_library(context: SparkContext) -> None:
    """Distribute the library's source to the executors once, so it does not need to be installed on them."""
    spark = SparkSession.active()
    package_dir = Path(files.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    path = f"{new_run_folder(spark, 'library')}.zip"
    files.write_bytes_atomically(spark, path, archive.getvalue())
    files.delete_on_exit(spark, path)
    context.addPyFile(path)
