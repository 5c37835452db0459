"""Hadoop FileSystem helpers for operations that Spark's readers and writers lack, on any supported file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that other libraries resolve it to the same location as Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the directory's entries, or an empty list if the path is not a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch the listing as one string: a Py4J call per entry would take seconds for thousands of entries.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under the path and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that this application created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a directory that this application created for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
