"""Word-level encoding cache for tokenizers that never merge across word boundaries.

Texts are split into *segments* before a space or newline that is followed by a visible character, and before a
punctuation mark that follows an ASCII letter. The pre-tokenization patterns below always end a match at these
positions, regardless of context, so a text's tokens are the concatenation of its segments' tokens.
"""

from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa

from rollmatch.llm.arrays import to_list_array, to_flat_bytes

# Published pre-tokenization patterns for byte-level BPE, and for vocabularies that mark word ends and drop whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

PUNCTUATION_MARKS = '.,;:!?"()*#$%&/='

BATCH_BYTES = 8 << 20
"""Batch size in bytes. Segments need little working memory, and larger batches contain more duplicate segments."""

# Exclude the four UTF-8 lead bytes of non-ASCII whitespace, and "<": a special token terminates the preceding text.
_BEGINS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3<" for byte in range(256)]
)
_IS_PUNCTUATION = np.array([chr(byte) in PUNCTUATION_MARKS for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class SegmentEncoder:
    """Encodes batches of texts, passing only uncached segments to ``encode_fn``.

    Short segments are stored in a two-generation cache. An entry that goes unused for a full generation is evicted.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[Sequence[int]]],
        generation_size: int = 300_000,
    ):
        self._encode = encode_fn
        self._generation_size = generation_size
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = split_segments(texts)
        dict_array = segments.dictionary_encode()
        packed = pa.array(
            self._packed_ids(
                dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        ids, byte_offsets = to_flat_bytes(packed.take(dict_array.indices))
        return to_list_array(ids.view(np.int32), byte_offsets[text_offsets] // 4)

    def _packed_ids(
        self, segments: list[bytes], max_cached_length: int = 48
    ) -> list[bytes]:
        if len(self._young) >= self._generation_size:
            self._young, self._old = {}, self._young
        packed = list(map(self._young.get, segments))
        young_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i in young_misses:
            packed[i] = self._old.pop(segments[i], None)
        uncached = [i for i in young_misses if packed[i] is None]
        for i, ids in zip(
            uncached,
            self._encode([segments[i].decode() for i in uncached]),
            strict=True,
        ):
            packed[i] = pack(f"{len(ids)}i", *ids)
        self._young.update(
            (segments[i], packed[i])
            for i in young_misses
            if len(segments[i]) <= max_cached_length
        )
        return packed


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat binary array of segments, and return it with each text's offset into that array."""
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    idx = np.flatnonzero(data[:-1] < ord("A"))
    byte = data[idx]
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_boundary[idx] = (is_space & _BEGINS_VISIBLE[data[idx + 1]]) | (
        _IS_PUNCTUATION[byte] & _IS_LETTER[data[idx - 1]]
    )
    # Never split before a text's last byte, since the lookahead there reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(bounds, offsets)
