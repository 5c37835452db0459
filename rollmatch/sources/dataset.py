"""Readers for the input tables in a data directory. Each is ``<name>.parquet``, a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch import files
from rollmatch.schema import TABLE_SCHEMAS

RAW_TEXT_TABLES = {"feed_pages": "page_id", "load_records": "record_id"}
"""Tables that take far longer to parse than to read, mapped to their unique key column."""

_SPLIT_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return _repartition_raw_text(df, data_dir, name)


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the feed snapshot and the roster, in the argument order the operators expect."""
    return read_table(spark, data_dir, "feed_people"), read_table(
        spark, data_dir, "roster"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read the table as a file stream, splitting any backlog into micro-batches of about ``max_batch_bytes``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    return _repartition_raw_text(
        reader.parquet(table_path(data_dir, f"{{{name}}}")), data_dir, name
    )


def _repartition_raw_text(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a raw text table that has too few input splits to use all cores. Other input is not shuffled."""
    if name not in RAW_TEXT_TABLES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = files.get_file_count_and_size(
        df.sparkSession, table_path(data_dir, name)
    )
    return (
        df.repartition(cores, RAW_TEXT_TABLES[name])
        if n_files + n_bytes // _SPLIT_BYTES < cores
        else df
    )
