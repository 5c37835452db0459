import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollmatch.llm import jobs
from rollmatch.llm.corpus import get_tokenizer_path
from rollmatch.llm.token_counts import count_tokens
from tests.helpers import to_multiset, read_rows
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_document_rows,
    make_edge_case_documents,
    make_prose,
    make_edge_case_texts,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def compute_reference_counts(tokenizer_file: str, rows: list[dict]) -> list[tuple]:
    path = get_tokenizer_path(tokenizer_file)
    id_text_pairs = ids_and_texts(rows)
    texts = [text for _, text in id_text_pairs]
    if tokenizer_file.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    return [
        (doc_id, len(text.encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(id_text_pairs, encoded, strict=True)
    ]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rows = make_edge_case_documents() + make_document_rows(
        make_edge_case_texts(150, 600)
    )
    counts = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), chunk_chars=150, overlap=60
    ).collect()
    assert to_multiset(row[:3] for row in counts) == to_multiset(
        compute_reference_counts(name, rows)
    )
    assert max(row.n_chunks for row in counts) > 100


def test_overlap_grows_only_for_texts_without_stable_token_boundary(spark):
    rows = make_document_rows(
        [
            make_prose(1500, 1),
            make_prose(700, 2) + " " * 700 + make_prose(700, 3),
            "a" * 9001,
            "ab" * 4500,
        ]
    )
    counts = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        chunk_chars=200,
        overlap=100,
    )
    counts = counts.orderBy("doc_id").collect()
    assert [row[:3] for row in counts] == compute_reference_counts(
        SENTENCEPIECE_MODEL_FILE, rows
    )
    prose_chunks, whitespace_run_chunks, repeated_char_chunks, _ = (
        row.n_chunks for row in counts
    )
    assert prose_chunks > 40 > whitespace_run_chunks > repeated_char_chunks == 1


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    expected = compute_reference_counts(
        SENTENCEPIECE_MODEL_FILE, make_document_rows(["a�b"], 0)
    )
    assert to_multiset(
        count_tokens(docs_df, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).drop(
            "n_chunks"
        )
    ) == to_multiset(expected)


def test_empty_table(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ).collect()
        == []
    )


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    expected = [
        (*row, row[2] > 4096)
        for row in compute_reference_counts(
            SENTENCEPIECE_MODEL_FILE, read_rows(sample_dir, "documents")
        )
    ]
    assert to_multiset(
        jobs.token_counts(spark, sample_dir).drop("n_chunks")
    ) == to_multiset(expected)
