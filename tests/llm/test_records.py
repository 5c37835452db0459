import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollmatch.llm import jobs
from rollmatch.llm.corpus import get_tokenizer_path
from rollmatch.llm.json_tokenizers import batch_encoder, supports_segment_encoding
from rollmatch.llm.record_files import (
    CorruptRecordError,
    Record,
    frame,
    scan_shard,
    write_shard,
)
from rollmatch.llm.records import read_shuffled, read_token_records, write_token_records
from tests.helpers import to_multiset, read_rows
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_document_rows,
    make_edge_case_documents,
    make_edge_case_texts,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def encode_with_reference_tokenizer(path: str, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_segment_encoding_matches_reference_tokenizer(name):
    texts = [
        *make_edge_case_texts(4000, 40),
        " ".join(f"{chr(codepoint)} x{chr(codepoint)}y" for codepoint in range(0x250)),
    ]
    assert batch_encoder(get_tokenizer_path(name))(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(get_tokenizer_path(name), texts)


def test_falls_back_to_full_text_encoding_for_multi_word_tokens(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    path = str(tmp_path / "phrases.json")
    tokenizer.add_tokens(["new york"])
    tokenizer.save(path)
    assert not supports_segment_encoding(tokenizer)
    assert batch_encoder(path)(
        pa.array(["in new york"])
    ).to_pylist() == encode_with_reference_tokenizer(path, ["in new york"])


def test_record_frame_byte_layout():
    def masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", ((crc // 2**15 + crc % 2**15 * 2**17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 1, 2, 300, 2)
    assert frame(Record(7, np.array([300, 2]))) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_scan_detects_truncation_bit_flips_and_trailing_bytes(tmp_path):
    path = str(tmp_path / "shard")
    shard_file = tmp_path / "shard.rec"
    assert write_shard(
        path,
        iter([Record(None, np.array([70_000])), Record(1, np.array([5, 2]))]),
        1000,
    ) == (2, 3)
    assert [(doc_id, ids.tolist()) for doc_id, ids in scan_shard(path, 2)] == [
        (None, [70_000]),
        (1, [5, 2]),
    ]
    # The file is corrupted on purpose.
    original = shard_file.read_bytes()
    for i in range(len(original)):
        for corrupted in (
            original[:i],
            original[:i] + bytes([original[i] ^ 1]) + original[i + 1 :],
            original + original[i:],
        ):
            shard_file.write_bytes(corrupted)
            with pytest.raises(CorruptRecordError):
                list(scan_shard(path, 2))


def test_edge_case_documents_round_trip_with_ordered_and_shuffled_reads(
    spark, tmp_path
):
    rows = make_edge_case_documents() + make_document_rows(
        make_edge_case_texts(200, 60)
    )
    output_dir = str(tmp_path / "a corpus")
    write_token_records(
        documents(spark, rows),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        output_dir,
        end_id=2,
        shard_bytes=2000,
    )
    # Simulate an orphaned shard from a failed task. It is not in the manifest, so readers must ignore it.
    write_shard(
        f"{output_dir}/shard-000000-0000-lost", iter([Record(1, np.array([9]))]), 1000
    )

    records = read_token_records(spark, output_dir).orderBy("start").collect()
    doc_ids, texts = zip(*ids_and_texts(rows), strict=True)
    expected = [
        (doc_id, *ids, 2)
        for doc_id, ids in zip(
            doc_ids,
            encode_with_reference_tokenizer(
                get_tokenizer_path(WORD_TOKENIZER_FILE), texts
            ),
        )
    ]
    assert to_multiset((row.doc_id, *row.ids) for row in records) == to_multiset(
        expected
    )
    assert [row.doc_id for row in records] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in records] == list(
        accumulate((len(row.ids) for row in records[:-1]), initial=0)
    )
    assert len(list((tmp_path / "a corpus").glob("*.idx"))) > 8

    shuffled, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert shuffled != sorted(shuffled, key=lambda row: row.start) == records


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (
        documents(spark, []),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        str(tmp_path),
        2,
    )
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(*write_args)
    assert (
        read_token_records(spark, str(tmp_path)).collect()
        == read_shuffled(spark, str(tmp_path), 0).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_records(*write_args)


def test_job_reports_record_offsets_lengths_and_checksums(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(ids_and_texts(read_rows(sample_dir, "documents"))), strict=True
    )
    sequences = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(
            get_tokenizer_path(WORD_TOKENIZER_FILE), texts
        )
    ]
    lengths = list(map(len, sequences))
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, sequences)
    )
    assert to_multiset(jobs.token_records(spark, sample_dir)) == to_multiset(expected)
