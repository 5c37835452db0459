"""TF-IDF vectors of word shingles, with document frequencies computed over the whole corpus.

A shingle's weight is ``(1 + ln tf) * (1 + ln(N / df) / ln N)``, where ``df`` is the number of distinct texts that
contain it and ``N`` is the total number of distinct texts plus one. The IDF factor stays between 1 and 2. A plain
``ln(N / df)`` would down-weight the shared content of heavily copied pages, so the largest duplicate clusters would
be missed.

Texts are hash-partitioned by digest into *blocks* of a few megabytes, and shingles into the same number of *shards*.
Each block sends its partial counts to each shard as one packed row (a *cell*), and gets back the document frequencies
of the shingles that occur in multiple texts. No stage produces a row per occurrence, and a shingle that occurs in
every text costs only one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from rollmatch.llm.arrays import lookup_sorted, lengths_to_offsets
from rollmatch.llm.tasks import Columns, split_batches, map_cogroups, map_groups
from rollmatch.llm.weighted_minhash import LshBanding
from rollmatch.llm.words import split_words
from rollmatch.skew.hot_keys import get_shuffle_partitions, repartition_for_fanout

BLOCK_BYTES = 4 << 20

_KEY_BITS = 40
"""Hash bits that identify a shingle within a shard. About one in a million collides and is counted with another."""

_CELL_SCHEMA = "shard int, block int, keys binary, counts binary"
VECTOR_SCHEMA = (
    "digest binary, total double, rarity double, features binary, weights binary, buckets array<bigint>, "
    "rarest array<bigint>, heaviest_partner array<double>"
)


def build_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    shingle_size: int,
    threshold: float,
    banding: LshBanding,
) -> DataFrame:
    """Build vectors for the ``digest`` and ``text`` rows that could reach ``threshold`` similarity with another text.

    A shingle unique to one text can never match, so texts with too many unique shingles are dropped, and ``features``
    and ``weights`` contain only shared shingles. The ``total`` weight and the LSH ``buckets`` are computed from the
    full vector. ``rarity`` is the mean inverse document frequency. For ``rarest`` and ``heaviest_partner``, see
    :func:`select_prefix_shingles`.
    """
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        min(get_shuffle_partitions(texts.sparkSession), n_texts),
        1,
    )
    counter = _DocumentFrequencyCounter(
        min(n_blocks, 1 << 64 - _KEY_BITS), n_texts, shingle_size, threshold, banding
    )
    texts_with_block = texts.withColumn(
        "block", pmod(xxhash64("digest"), n_blocks).cast("int")
    )
    # Both consumers of the blocks reuse the same exchange, so the texts are shuffled only once.
    blocks = repartition_for_fanout(texts_with_block, "block").dropDuplicates(
        ["block", "digest"]
    )
    partial_counts = repartition_for_fanout(
        map_groups(blocks, ["block"], counter.count_block, _CELL_SCHEMA), "shard"
    )
    global_counts = repartition_for_fanout(
        map_groups(partial_counts, ["shard"], counter.sum_shard, _CELL_SCHEMA), "block"
    )
    return map_cogroups(
        blocks, global_counts, "block", counter.weigh_block, VECTOR_SCHEMA
    )


def select_prefix_shingles(
    weights: np.ndarray, doc_freqs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the prefix-filter shingles: those that could be the rarest one shared with a similar text.

    If a shingle is the rarest shared one, the overlap is limited to it and the more frequent shingles. This gives an
    upper bound on the other text's total weight, which is also returned (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008).
    """
    order = np.argsort(doc_freqs, kind="stable")
    suffix_weights = np.cumsum(weights[order[::-1]], dtype=np.float64)[::-1]
    total = suffix_weights[0]
    in_prefix = (doc_freqs[order] > 1) & (suffix_weights >= threshold * total)
    return order[in_prefix], suffix_weights[in_prefix] * (1 + 1 / threshold) - total


@dataclass(frozen=True)
class _DocumentFrequencyCounter:
    n_shards: int
    n_texts: int
    width: int
    threshold: float
    banding: LshBanding

    def count_block(self, block: pa.Table) -> Columns:
        """Return one row per shard with the block's shingle keys and their document frequencies within the block."""
        features = np.concatenate(
            [features for features, _ in self._term_counts(block)]
        )
        keys, counts = np.unique(self._keys(features), return_counts=True)
        shards, shard_sizes = np.unique(keys >> _KEY_BITS, return_counts=True)
        cells = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(shard_sizes))]
        packed = (
            [_pack_byte_planes(values[cell]) for cell in cells]
            for values in (keys, counts.astype(np.uint32))
        )
        return [shards, [block["block"][0].as_py()] * len(cells), *packed]

    def sum_shard(self, cells: pa.Table) -> Columns:
        """Return, per block, the global document frequencies of its shingles that occur in more than one text."""
        keys, counts, offsets = _unpack_cells(cells)
        _, inverse = np.unique(keys, return_inverse=True)
        frequencies = np.minimum(np.bincount(inverse, counts), 2**32 - 1).astype(
            np.uint32
        )[inverse]
        shared_indices = [
            start + np.flatnonzero(frequencies[start:end] > 1)
            for start, end in pairwise(offsets)
        ]
        packed = (
            [_pack_byte_planes(values[idx]) for idx in shared_indices if len(idx)]
            for values in (keys, frequencies)
        )
        return [
            *cells.select(["shard", "block"])
            .filter([len(idx) > 0 for idx in shared_indices])
            .columns,
            *packed,
        ]

    def weigh_block(self, block: pa.Table, global_counts: pa.Table) -> Columns:
        keys, frequencies, _ = _unpack_cells(global_counts.sort_by("shard"))
        columns = [[] for _ in VECTOR_SCHEMA.split(",")]
        for digest, (features, term_freqs) in zip(
            block["digest"].to_pylist(), self._term_counts(block), strict=True
        ):
            doc_freqs = lookup_sorted(keys, frequencies, self._keys(features), 1)
            idf = 2 - np.log(doc_freqs) / math.log(self.n_texts + 1)
            weights = ((1 + np.log(term_freqs)) * idf).astype(np.float32)
            total = weights.sum(dtype=np.float64)
            is_shared = doc_freqs > 1
            if (
                total
                and weights.sum(dtype=np.float64, where=is_shared)
                >= self.threshold * total
            ):
                prefix_indices, max_partner_weights = select_prefix_shingles(
                    weights, doc_freqs, self.threshold
                )
                row = (
                    digest,
                    total,
                    idf.mean(),
                    features[is_shared].tobytes(),
                    weights[is_shared].tobytes(),
                )
                row += (
                    self.banding.buckets(features, weights),
                    features[prefix_indices].view(np.int64),
                    max_partner_weights,
                )
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
        return columns

    def _term_counts(self, block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct shingles in ascending order, with their term frequencies."""
        for batch in split_batches(block.to_batches()):
            shingles, offsets = split_words(batch["text"]).shingles(self.width)
            for start, end in pairwise(offsets):
                yield np.unique(shingles[start:end], return_counts=True)

    def _keys(self, features: np.ndarray) -> np.ndarray:
        """Build each shingle's key from its shard id (high bits) and its truncated hash (low bits)."""
        shards = (features >> _KEY_BITS) * self.n_shards >> 64 - _KEY_BITS
        return shards << _KEY_BITS | features & (1 << _KEY_BITS) - 1


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialise values by byte plane (all first bytes, then all second bytes, etc.) to improve shuffle compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack_byte_planes(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    itemsize = np.dtype(kind).itemsize
    planes = [
        np.frombuffer(cell, np.uint8).reshape(itemsize, -1)
        for cell in [b"", *cells.to_pylist()]
    ]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).ravel().view(kind)


def _unpack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and counts of all cells, and each cell's offset into them."""
    sizes = pc.binary_length(cells["keys"]).to_numpy() // 8
    return (
        _unpack_byte_planes(cells["keys"], np.uint64),
        _unpack_byte_planes(cells["counts"], np.uint32),
        lengths_to_offsets(sizes),
    )
