"""Readers for the tables in a corpus directory, and the column expressions all operators use to read documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from rollmatch import files
from rollmatch.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if its files are too few and too small to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    n_files, n_bytes = files.get_file_count_and_size(
        spark, table_path(data_dir, "documents")
    )
    return (
        docs.repartition(parallelism)
        if n_files + n_bytes // _ROW_GROUP_BYTES < parallelism
        else docs
    )


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file, by default in ``TOKENIZER_DIR``. It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column, keeping its name: nulls become empty strings and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def text_digest() -> Column:
    """Return a 128-bit digest of the text, wide enough to make collisions negligible across a trillion texts."""
    return substring(unhex(sha2(whole_text(), 256)), 1, 16).alias("digest")


def to_keyed_rows(docs: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its ``key``, to avoid column name collisions.

    The key is also a struct, because struct equality is null-safe for its fields in joins.
    """
    keyed_df = docs.select(struct(*key_cols).alias("key"), struct("*").alias("row"))
    # A persisted key has nullable fields. Cast now, since an implicit cast in the join would cause an extra shuffle.
    return keyed_df.withColumn(
        "key", col("key").cast(keyed_df.schema["key"].dataType.toNullable())
    )


def deduplicate_keyed_rows(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate :func:`to_keyed_rows` output by key, keeping the row whose non-text columns have the lowest hash.

    Rows that share a key must have the same text. ``dropDuplicates`` is nondeterministic: it keeps the first row it
    sees, which can change when a task is retried.
    """
    ranked = keyed_df.withColumn(
        "rank", xxhash64(to_json(col("row").dropFields("text")))
    )
    return ranked.groupBy("key").agg(min_by("row", "rank").alias("row"))
