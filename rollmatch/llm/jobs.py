"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and runs one operator over an entire table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from rollmatch.llm.byte_bpe import round_trip
from rollmatch.llm.corpus import read_corpus_table, read_documents, get_tokenizer_path
from rollmatch.llm.mixing import MixConfig, plan_mix
from rollmatch.llm.near_duplicates import near_duplicate_classes
from rollmatch.llm.quality import score_quality
from rollmatch.llm.records import read_token_records, write_token_records
from rollmatch.llm.secret_scan import BASE_RULES, find_secrets
from rollmatch.llm.token_counts import count_tokens
from rollmatch.llm.top_k import quantize, search_top_k
from rollmatch.llm.toxicity import ToxicityModel
from rollmatch.workspace import new_run_folder

CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

STEPPED_MIX = MixConfig(weights=(1, 2, 3), share=1.0, max_repeats=3)
"""A mix with the same word count as the corpus, assigning weights 1, 2 and 3 to the sources round-robin."""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, including repeats, with its source's size and target."""
    plan = plan_mix(read_documents(spark, data_dir), STEPPED_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its smallest ``doc_id``."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as "kind:start:end", with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability. Labels for a quarter of the ids are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    scored = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir)).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using ``source`` as the host and ``lang`` as the path.

    Labels for a quarter of the ids are held out for evaluation.
    """
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, _read_training_labels(spark, data_dir), col("source"), col("lang")
    )
    prediction_cols = [
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).alias("keep"),
    ]
    return scored.select(
        "doc_id", *prediction_cols, "text_score", "host_rate", "path_rate"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    return round_trip(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_RANKS_FILE)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as binary token records, then read them back to report each one's offset and checksum."""
    folder = folder or new_run_folder(spark, "token_records")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        docs, get_tokenizer_path("word_bpe_49k.json"), folder, EOS_TOKEN_ID
    )
    n_tokens = expr("octet_length(ids) div 4").alias("n_tokens")
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_records(spark, folder, packed=True).select(
        "doc_id", "start", n_tokens, checksum
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return search_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
