"""Document fingerprinting with closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (a substring of ``k`` characters) is an *anchor* if its first or last s-mer has the lowest hash of all its
s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors in any context. Consecutive
anchors are at most ``k - s`` apart, so every shared passage of ``2k - s - 1`` characters contains at least one.
"""

import base64
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollmatch.llm.arrays import generate_odd_multipliers
from rollmatch.llm.corpus import whole_text
from rollmatch.llm.tasks import Columns, map_rows

_MATCH_SCHEMA = (
    "likeness double, passages array<struct<start int, other_start int, length int>>"
)
_CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True, eq=False)
class Fingerprint:
    """The 32-bit hashes of a text's anchors, and their ascending positions in code points."""

    hashes: np.ndarray
    positions: np.ndarray

    def __str__(self) -> str:
        """Serialize to Base64: all hashes, followed by the delta-encoded positions at one byte per anchor."""
        deltas = self.positions.astype(np.uint8)
        deltas[1:] -= deltas[:-1]
        return base64.b64encode(
            self.hashes.astype("<u4").tobytes() + deltas.tobytes()
        ).decode()

    @classmethod
    def parse(cls, serialized: str) -> Self:
        data = base64.b64decode(serialized)
        count = len(data) // 5
        return cls(
            np.frombuffer(data, "<u4", count),
            np.frombuffer(data[4 * count :], np.uint8).cumsum(dtype=np.int64),
        )

    @cached_property
    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys encoding each anchor's (hash, occurrence index), and the corresponding anchor positions."""
        packed = np.sort(self.hashes.astype(np.int64) << 31 | self.positions)
        positions = packed & 0x7FFFFFFF
        hashes = packed - positions
        return hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes), positions


class Match(NamedTuple):
    """The fraction of two texts' anchors that match, and the shared passages as (start, other start, length)."""

    likeness: float
    passages: list[tuple[int, int, int]]


@dataclass(frozen=True)
class Syncmers:
    k: int = 24
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and from 1 to 255 less than k")

    def fingerprint(self, text: str) -> Fingerprint:
        """Fingerprint a text. One too short to have an anchor is hashed whole, so it matches only identical texts."""
        hashes, positions = [], []
        for start in range(0, len(text) - self.k + 1, _CHARS_AT_ONCE):
            code_points = np.frombuffer(
                text[start : start + _CHARS_AT_ONCE + self.k - 1].encode("utf-32-le"),
                "<u4",
            )
            anchor_idx = self._anchor_positions(code_points)
            kmers = np.ndarray(
                (len(code_points) - self.k + 1, self.k),
                code_points.dtype,
                code_points,
                strides=(4, 4),
            )
            hashes.append(
                (kmers[anchor_idx] @ _hash_multipliers(self.k) >> 32).astype(np.uint32)
            )
            positions.append(anchor_idx + start)
        if not any(map(len, hashes)):
            return Fingerprint(
                np.array([zlib.crc32(text.encode())], np.uint32), np.zeros(1, np.int64)
            )
        return Fingerprint(np.concatenate(hashes), np.concatenate(positions))

    def match(self, source: Fingerprint, other: Fingerprint) -> Match:
        """Pair equal anchors in order of occurrence, and chain overlapping pairs with the same shift into passages.

        An isolated pair is discarded as a chance match unless it has the same position in both texts.
        """
        (keys, positions), (other_keys, other_positions) = (
            source.occurrences,
            other.occurrences,
        )
        other_idx = np.minimum(other_keys.searchsorted(keys), len(other_keys) - 1)
        is_paired = other_keys[other_idx] == keys
        starts = positions[is_paired]
        if not len(starts):
            return Match(0.0, [])
        shifts = other_positions[other_idx[is_paired]] - starts
        sorted_pairs = np.sort((shifts << 32) + starts)
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(np.diff(sorted_pairs) > self.k) + 1,
                [len(sorted_pairs)],
            ]
        )
        first = sorted_pairs[bounds[:-1]]
        last = sorted_pairs[bounds[1:] - 1]
        chain_sizes = np.diff(bounds)
        starts, shifts = first & 0xFFFFFFFF, first >> 32
        is_valid = (chain_sizes > 1) | (shifts == 0)
        n_matched = int(chain_sizes[is_valid].sum())
        passages = np.stack([starts, starts + shifts, last - first + self.k], axis=1)[
            is_valid
        ]
        return Match(
            n_matched / (len(keys) + len(other_keys) - n_matched),
            sorted(map(tuple, passages.tolist())),
        )

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash of each s-mer (window of ``s`` code points)."""
        count = len(code_points) - self.s + 1
        multiplier = np.uint32(0x9E3779B1)
        hashes = code_points[:count] * multiplier
        for offset in range(1, self.s):
            hashes += code_points[offset : offset + count]
            hashes *= multiplier
        return hashes

    def _anchor_positions(self, code_points: np.ndarray) -> np.ndarray:
        smer_hashes = window_min = self.inner_hashes(code_points)
        max_offset, covered = self.k - self.s, 0
        while covered < max_offset:
            step = min(covered + 1, max_offset - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        return np.flatnonzero(
            (smer_hashes[:-max_offset] == window_min)
            | (smer_hashes[max_offset:] == window_min)
        )


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    return generate_odd_multipliers(count, 3)


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Compute each document's ``fingerprint`` without a shuffle.

    Identical texts have identical fingerprints, and null is treated as empty. Long texts are processed in chunks,
    which does not affect the result. Duplicate rows are preserved.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return [[str(scheme.fingerprint(text)) for text in batch["text"].to_pylist()]]

    return map_rows(
        docs.select("doc_id", whole_text()), fingerprint_batch, "fingerprint string"
    )


def compare_texts(
    rows: DataFrame,
    other_cols: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    scheme: Syncmers = Syncmers(),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as earlier versions of the document.

    The result contains the ``keep`` columns, the text's ``fingerprint``, and for each of ``other_cols`` a struct of the
    same name with that column's ``fingerprint``, the ``likeness`` (similarity from 0 to 1) and the shared ``passages``.
    Null is treated as empty, and two empty texts have similarity 1. Duplicate rows are preserved.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        fingerprints = [scheme.fingerprint(text) for text in batch["text"].to_pylist()]
        columns = [list(map(str, fingerprints))]
        for name in other_cols:
            pairs = zip(
                fingerprints,
                map(scheme.fingerprint, batch[name].to_pylist()),
                strict=True,
            )
            columns.append(
                [(str(other), *scheme.match(source, other)) for source, other in pairs]
            )
        return columns

    added_schema = ", ".join(
        [
            "fingerprint string",
            *(
                f"`{name}` struct<fingerprint string, {_MATCH_SCHEMA}>"
                for name in other_cols
            ),
        ]
    )
    return map_rows(
        rows.select(*keep, *map(whole_text, ["text", *other_cols])),
        compare_batch,
        added_schema,
        keep,
    )
