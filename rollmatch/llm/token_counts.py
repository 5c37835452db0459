"""Exact token counts, using overlap resynchronisation to spread each large document across many tasks.

A large text is split into overlapping chunks, which are encoded independently with offsets. Tokens near the edges of
a chunk may be wrong because context is missing. Adjacent chunks are therefore merged at a position in their overlap
that is a token boundary in both and is *stable*, meaning the vocabulary guarantees that no context can move it. If
an overlap has no such position, the text is rechunked with a larger overlap.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor

from rollmatch.frames import union_all
from rollmatch.llm.corpus import text_digest, whole_text
from rollmatch.llm.json_tokenizers import load_json_tokenizer, supports_segment_encoding
from rollmatch.llm.repeats import repeat_rows
from rollmatch.llm.tasks import Columns, map_partitions, map_rows
from rollmatch.skew.hot_keys import repartition_for_fanout
from rollmatch.workspace import materialize

OVERLAP_GROWTH_FACTOR = 8
"""Multiplier applied to the overlap when retrying documents whose chunks failed to align."""

_NUM_CANDIDATE_BOUNDARIES = 4
_DOCUMENT_COLUMNS = ["doc_id", "digest", "n_bytes"]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks encoded) for each document.

    The tokenizer is a SentencePiece ``.model`` or a Hugging Face ``.json`` file. Counts match encoding the whole
    text in one call, without BOS or EOS tokens. Null and empty texts have zero tokens, and duplicate rows are
    preserved. Texts that fit in one chunk are counted without a shuffle. A long span with no stable boundary, such
    as a run of one letter, ends up in a single chunk.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk")
    texts = docs.select("doc_id", whole_text()).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    is_large = col("n_bytes") > chunk_chars + overlap
    single_chunk_counts = map_rows(
        texts.where(~is_large),
        lambda batch: [
            _load_tokenizer(tokenizer_path).count(batch["text"].to_pylist())
        ],
        "n_tokens bigint",
        keep=["doc_id", "n_bytes"],
    )
    result_dfs = [single_chunk_counts.withColumn("n_chunks", lit(1))]

    pending_df = large_df = texts.where(is_large).withColumn("digest", text_digest())
    while True:
        merged_df = materialize(
            _merge_chunk_counts(
                _encode_chunks(pending_df, tokenizer_path, chunk_chars, overlap)
            )
        )
        aligned_df = repeat_rows(merged_df.where("aligned"), "n_copies")
        result_dfs.append(
            aligned_df.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        unaligned_df = merged_df.where(~col("aligned"))
        if unaligned_df.isEmpty():
            return union_all(result_dfs)
        pending_df = large_df.join(unaligned_df, "digest", "left_semi")
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap)


def _encode_chunks(
    texts: DataFrame, tokenizer_path: str, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and the candidate boundaries in its ``head`` and ``tail`` overlaps.

    Both columns map a boundary's position to the number of tokens before it.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = _load_tokenizer(tokenizer_path)
        rows = []
        for text in batch["text"].to_pylist():
            spans = tokenizer.spans(text)
            head, tail = (
                _find_stable_boundaries(tokenizer, text, spans, start, overlap)
                for start in (0, chunk_chars)
            )
            rows.append(
                (
                    len(spans),
                    list(islice(head, _NUM_CANDIDATE_BOUNDARIES)),
                    list(islice(tail, _NUM_CANDIDATE_BOUNDARIES)),
                )
            )
        return list(zip(*rows, strict=True))

    schema = texts.select(*_DOCUMENT_COLUMNS, lit(0).alias("chunk"), "text").schema
    chunks = map_partitions(
        texts,
        partial(_split_into_chunks, chunk_chars=chunk_chars, overlap=overlap),
        schema,
    )
    chunks = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("n_copies"))
    added_schema = "n_tokens bigint, head map<int, bigint>, tail map<int, bigint>"
    return map_rows(
        repartition_for_fanout(chunks, "doc_id", "digest", "chunk"),
        encode_batch,
        added_schema,
        [*_DOCUMENT_COLUMNS, "chunk", "n_copies"],
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap: int
) -> Iterator[Columns]:
    for batch in batches:
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            starts = range(0, max(len(text) - overlap, 1), chunk_chars)
            chunks = [text[start : start + chunk_chars + overlap] for start in starts]
            yield [
                *batch.select(_DOCUMENT_COLUMNS).take([row_idx] * len(chunks)).columns,
                list(range(len(chunks))),
                chunks,
            ]


def _find_stable_boundaries(
    tokenizer: "_Pieces | _Words",
    text: str,
    spans: Sequence[tuple[int, int]],
    start: int,
    length: int,
) -> Iterator[tuple[int, int]]:
    """Yield each stable token boundary in an overlap as its relative position and the number of tokens before it."""
    overlap_text = text[start : start + length]
    for position in range(1, len(overlap_text)):
        n_tokens_before = bisect_left(spans, start + position, key=itemgetter(0))
        is_boundary = (
            not n_tokens_before or spans[n_tokens_before - 1][1] <= start + position
        )
        if is_boundary and tokenizer.is_stable(overlap_text, position):
            yield position, n_tokens_before


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each document's tokens between merge points. The total is valid only if all its overlaps are ``aligned``."""
    next_head = lead("head").over(
        Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("chunk")
    )
    common_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys("next_head"))
    )
    net_tokens = try_element_at("tail", common_boundary) - try_element_at(
        "next_head", common_boundary
    )
    net_tokens = when(isnull("next_head"), col("n_tokens")).otherwise(net_tokens)
    return (
        chunks.withColumn("next_head", next_head)
        .groupBy(*_DOCUMENT_COLUMNS, "n_copies")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            every(net_tokens.isNotNull()).alias("aligned"),
            F.count("*").cast("int").alias("n_chunks"),
        )
    )


class _Pieces:
    """Wrapper for a SentencePiece model, which encodes the whole text as a single sequence."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._pieces = frozenset(map(self._model.id_to_piece, range(len(self._model))))
        self._longest = max(map(len, self._pieces))

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        return self._model.encode_as_offset_mapping(text)["offsets"]

    def is_stable(self, text: str, position: int) -> bool:
        """Check that no vocabulary piece spans ``position``, so nothing merges there and both sides are independent.

        This requires context as long as the longest piece on each side, and normalisation must leave it unchanged.
        """
        radius = self._longest
        if not radius <= position <= len(text) - radius:
            return False
        window = text[position - radius : position + radius]
        escaped_window = window.replace(" ", "▁")
        if not self._model.normalize(f"x{window}x").endswith(f"x{escaped_window}x"):
            return False
        spanning_substrings = (
            escaped_window[start:end]
            for start in range(radius)
            for end in range(radius + 1, start + radius + 1)
        )
        return self._pieces.isdisjoint(spanning_substrings)


class _HuggingFaceTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer, which may pre-tokenize the text into words."""

    def __init__(self, path: str):
        self._model = load_json_tokenizer(path)
        self._splits_words = supports_segment_encoding(self._model)

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]

    def spans(self, text: str) -> list[tuple[int, int]]:
        return self._model.encode(text, add_special_tokens=False).offsets

    def is_stable(self, text: str, position: int) -> bool:
        """Check for a single space between words: it always starts a new word, and words are encoded independently."""
        prev_char = text[position - 1]
        char = text[position]
        next_char = text[position + 1 : position + 2]
        return (
            self._splits_words
            and char == " "
            and prev_char.isalnum()
            and next_char.isalnum()
        )


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> _Pieces | _HuggingFaceTokenizer:
    return _HuggingFaceTokenizer(path) if path.endswith(".json") else _Pieces(path)
