import codecs
import random
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from rollmatch.llm import jobs
from rollmatch.llm.byte_bpe import Codec, decode_ids, encode_texts
from rollmatch.llm.corpus import get_tokenizer_path
from rollmatch.llm.segments import BYTE_LEVEL_PATTERN, SegmentEncoder
from rollmatch.llm.transducer import StreamDecoder, Transducer, Vocabulary
from tests.helpers import to_multiset, frame, read_rows
from tests.llm.samples import (
    documents,
    ids_and_texts,
    make_edge_case_documents,
    make_prose,
    make_edge_case_texts,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def vocabulary(name: str = jobs.BYTE_RANKS_FILE) -> Vocabulary:
    return Vocabulary.read(get_tokenizer_path(name))


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_transducer_matches_tiktoken(name):
    texts = [
        *make_edge_case_texts(3000, 40),
        "=" * 3000,
        "-" * 1333,
        " " * 999,
        "ÃÂ" * 300,
        make_prose(2000, 0).replace(" ", ""),
    ]
    expected = list(map(make_reference_encoder(vocabulary(name).ranks), texts))
    assert Codec(vocabulary(name)).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_on_random_merges_with_small_arc_limit(seed):
    rng = random.Random(seed)
    ranks = dict(BYTE_RANKS)
    tokens = [b"a", b"b", b"c"]
    while len(tokens) < 40:
        token = rng.choice(tokens) + rng.choice(tokens)
        if len(make_reference_encoder(ranks, ".+")(token.decode())) == 2:
            ranks[token] = len(ranks)
            tokens.append(token)
    transducer = Transducer(Vocabulary(ranks), max_arcs=50)
    reference_encode = make_reference_encoder(ranks, ".+")
    for _ in range(50):
        text = b"".join(rng.choices(tokens, k=rng.randrange(12)))
        assert transducer.encode(text) == reference_encode(text.decode())


@pytest.mark.parametrize("unit", [b"a", b"=", b"ab", b"theretherein", "ÃÂ".encode()])
def test_lookahead_is_bounded(unit):
    transducer = Transducer(vocabulary())
    state = Transducer.START
    max_lookahead = 0
    for _ in range(2000):
        _, state = transducer.advance(state, unit)
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 3 * max(vocabulary().lengths.values())


def test_pretokenization_matches_tiktoken_across_unicode_planes():
    texts = [
        f"a{chr(codepoint)}'s 1{chr(codepoint)}'t"
        for codepoint in range(0, 0x40000, 61)
        if not 0xD800 <= codepoint < 0xE000
    ]
    assert Codec(vocabulary()).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(vocabulary().ranks), texts)
    )


def test_custom_split_pattern():
    pattern = r"\p{N}{1,3}|[^\p{N}\n]+|\n"
    texts = make_edge_case_texts(200, 40)
    expected = list(map(make_reference_encoder(vocabulary().ranks, pattern), texts))
    assert Codec(vocabulary(), pattern).encode(pa.array(texts)).to_pylist() == expected


def test_segment_cache_eviction_does_not_change_output():
    encoder = SegmentEncoder(
        lambda segments: [list(segment.encode()) for segment in segments],
        generation_size=20,
    )
    for seed in range(10):
        texts = [make_prose(30, seed), "", make_prose(5, seed + 1)]
        assert encoder(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_stream_decoder_emits_each_character_once_it_is_complete():
    decoder = StreamDecoder(Vocabulary(BYTE_RANKS))
    assert [decoder.feed([byte]) for byte in "aé😀".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_stream_decoder_replaces_invalid_utf8_regardless_of_chunk_boundaries():
    # The byte streams are corrupted on purpose.
    rng = random.Random(0)
    decoder = StreamDecoder(Vocabulary(BYTE_RANKS))
    edge_case_bytes = b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    for _ in range(2000):
        chunks = [rng.choices(edge_case_bytes, k=rng.randrange(5)) for _ in range(4)]
        decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
        assert decoded == codecs.decode(b"".join(map(bytes, chunks)), errors="replace")


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})


def test_edge_case_documents_round_trip(spark):
    rows = make_edge_case_documents()
    path = get_tokenizer_path(jobs.BYTE_RANKS_FILE)
    encode = make_reference_encoder(vocabulary().ranks)
    encoded_df = encode_texts(documents(spark, rows), path)
    expected = [(doc_id, *encode(text)) for doc_id, text in ids_and_texts(rows)]
    assert to_multiset(
        (doc_id, *ids) for doc_id, ids in encoded_df.collect()
    ) == to_multiset(expected)
    assert to_multiset(decode_ids(encoded_df, path)) == to_multiset(ids_and_texts(rows))


def test_handles_null_token_ids_and_empty_input(spark):
    path = get_tokenizer_path(jobs.BYTE_RANKS_FILE)
    sequences_df = frame(
        spark, "doc_id bigint, ids array<int>", [(1, None), (2, [64, None, 65])]
    )
    assert to_multiset(decode_ids(sequences_df, path)) == to_multiset(
        [(1, ""), (2, "ab")]
    )
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []


def test_job_hashes_token_ids_and_decoded_text(spark, sample_dir):
    encode = make_reference_encoder(vocabulary().ranks)
    expected = []
    for doc_id, text in ids_and_texts(read_rows(sample_dir, "documents")):
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(jobs.bpe_round_trip(spark, sample_dir)) == to_multiset(expected)
