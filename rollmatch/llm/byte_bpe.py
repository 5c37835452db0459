"""Byte-level BPE tokenization of a corpus. It needs no shuffle, and each worker caches one transducer across tasks."""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from rollmatch.llm.corpus import whole_text
from rollmatch.llm.segments import BYTE_LEVEL_PATTERN, SegmentEncoder
from rollmatch.llm.tasks import Columns, map_rows
from rollmatch.llm.transducer import StreamDecoder, Transducer, Vocabulary

_DECODE_BATCH_SIZE = 8192

_CACHE_GENERATION_SIZE = 120_000
"""The segment cache is smaller than for other tokenizers, to leave memory for the transducer's arcs."""


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Tokenize each document into ``ids``, encoding each match of ``pattern`` independently.

    Strings that look like special tokens are treated as ordinary text. Null and empty texts produce no ids, long texts
    are not truncated, and duplicate rows are preserved.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [_load_codec(ranks_path, pattern).encode(batch["text"])]

    return map_rows(docs.select("doc_id", whole_text()), encode_batch, "ids array<int>")


def decode_ids(sequences: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``text``.

    Null ids are skipped, and invalid UTF-8 bytes decode to U+FFFD. An unknown id raises an error.
    """
    ids_df = sequences.select("doc_id", "ids")
    return map_rows(
        ids_df,
        lambda batch: [
            _load_codec(ranks_path, BYTE_LEVEL_PATTERN).decode(batch["ids"])
        ],
        "text string",
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Encode like :func:`encode_texts` and add the ``decoded`` text in the same pass, to validate a vocabulary."""

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        codec = _load_codec(ranks_path, pattern)
        ids = codec.encode(batch["text"])
        return [ids, codec.decode(ids)]

    texts = docs.select("doc_id", whole_text())
    return map_rows(texts, encode_and_decode, "ids array<int>, decoded string")


class Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = BYTE_LEVEL_PATTERN):
        self._vocabulary = vocabulary
        self._transducer = Transducer(vocabulary)
        # This regex engine classifies letters and digits as tiktoken does; the regex module uses a newer Unicode.
        self._matches = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str
        self._by_segment = (
            SegmentEncoder(self._transduce, _CACHE_GENERATION_SIZE)
            if pattern == BYTE_LEVEL_PATTERN
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_segment:
            return self._by_segment(texts)
        return pa.array(self._transduce(texts.to_pylist()), pa.list_(pa.int32()))

    def decode(self, sequences: pa.ListArray) -> list[str]:
        decoder = StreamDecoder(self._vocabulary)
        texts = []
        for sequence in sequences:
            ids = sequence.values.drop_null().to_numpy() if sequence.is_valid else []
            chunks = [
                decoder.feed(ids[start : start + _DECODE_BATCH_SIZE])
                for start in range(0, len(ids), _DECODE_BATCH_SIZE)
            ]
            texts.append("".join(chunks) + decoder.finish())
        return texts

    def _transduce(self, texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            ids = []
            for piece, _ in self._matches(text):
                ids += self._transducer.encode(piece.encode())
            yield ids


@lru_cache(maxsize=1)
def _load_codec(ranks_path: str, pattern: str) -> Codec:
    return Codec(Vocabulary.read(ranks_path), pattern)
