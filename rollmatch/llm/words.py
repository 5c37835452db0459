"""Vectorized tokenization of text batches into hashed words and shingles, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollmatch.llm.arrays import (
    generate_odd_multipliers,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    splitmix64,
    to_flat_bytes,
)

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 prefix and byte length of the characters in the Latin-1, general and CJK punctuation blocks.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


class WordBatch(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``.

    ``heads`` holds the first eight bytes of each word as a little-endian integer.
    """

    hashes: np.ndarray
    heads: np.ndarray
    n_bytes: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets of all ``width``-word shingles. A shorter text has one, or none without words."""
        word_counts = np.diff(self.offsets)
        padded = np.zeros(len(self.hashes) + width * (len(word_counts) + 1), np.uint64)
        padded_indices = np.arange(len(self.hashes)) + width * row_indices(self.offsets)
        padded[padded_indices] = self.hashes
        sums = sum(
            padded[n : len(padded) - width + n] * factor
            for n, factor in enumerate(generate_odd_multipliers(width, 1))
        )
        n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
        is_shingle_start = positions_in_row(self.offsets) < np.repeat(
            n_shingles, word_counts
        )
        return splitmix64(sums[padded_indices[is_shingle_start]]), lengths_to_offsets(
            n_shingles
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Lower-case the texts and split on whitespace and punctuation. Scripts without spaces are split into clauses."""
    data, text_offsets = to_flat_bytes(pc.utf8_lower(texts))
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    in_word = _IS_WORD_BYTE[data]
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        in_word[positions[:, None] + np.arange(length)] = False

    continues_word = np.roll(in_word, 1) & in_word
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    n_bytes = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
    return WordBatch(
        *_hashes_and_prefixes(data, starts, n_bytes),
        n_bytes,
        np.searchsorted(starts, text_offsets)
    )


def _hashes_and_prefixes(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash non-empty byte slices in 8-byte chunks, and return the hashes and the first chunk of each slice."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    chunk_counts = (lengths + 7) // 8
    offsets = lengths_to_offsets(chunk_counts)
    byte_offsets = 8 * positions_in_row(offsets)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)
    ]
    hashes = np.add.reduceat(
        splitmix64(
            chunks + byte_offsets.astype(np.uint64) * generate_odd_multipliers(1, 2)
        ),
        offsets[:-1],
    )
    return hashes, chunks[offsets[:-1]].view(np.int64)
