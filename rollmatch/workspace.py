"""Storage and caching of intermediate results, so that jobs can recover from executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollmatch import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollmatch-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path. An application's paths share one parent directory, so they can be expired together."""
    return f"{get_shared_folder(spark)}/rollmatch-{spark.sparkContext.applicationId}/{name}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a new directory under the shared folder.

    Unlike ``checkpoint()``, Parquet gives downstream steps column pruning, filter pushdown and accurate size
    statistics. The files are deleted when the application exits, or earlier inside :func:`short_lived_steps`.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, "step")
    rows.write.parquet(folder, mode="errorifexists")
    temp_folders = _temp_folders.get()
    if temp_folders is None:
        files.delete_on_exit(spark, folder)
    else:
        temp_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so that streams do not accumulate temporary files."""
    folders = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            files.remove(spark, folder)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is written, without waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def persisted(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use otherwise idle cores, and return their results.

    The steps inherit the caller's job group. If one fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
