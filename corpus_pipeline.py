"""Pipeline from raw documents to token ids: quality filtering, deduplication, secret redaction, mixing and encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the quality labels. Its output is
materialized as Parquet and read by the next stage, so losing an executor recomputes at most part of one stage. Every
stage accepts an empty table, nulls in any column and texts of any length. All but the last preserve every column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rollmatch.llm.byte_bpe import encode_texts
from rollmatch.llm.corpus import read_corpus_table, read_documents, get_tokenizer_path
from rollmatch.llm.jobs import BYTE_RANKS_FILE, STEPPED_MIX
from rollmatch.llm.mixing import mix_documents
from rollmatch.llm.near_duplicates import drop_near_duplicates
from rollmatch.llm.quality import filter_by_quality_score
from rollmatch.llm.secret_scan import redact_secrets
from rollmatch.workspace import materialize, prompt_shuffle_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than not. Duplicate rows are kept or dropped together."""
    return filter_by_quality_score(
        docs,
        read_corpus_table(spark, sf_dir, "labels"),
        host=col("source"),
        path=col("lang"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for changed texts. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving ids. Texts without words are dropped."""
    return mix_documents(docs, STEPPED_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, token ``ids`` and ``n_tokens``. Null and empty texts have no ids."""
    return encode_texts(docs, get_tokenizer_path(BYTE_RANKS_FILE)).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_dedup", drop_copies),
    ("secret_redaction", redact),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized corpus."""
    docs = read_documents(spark, sf_dir)
    with prompt_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
