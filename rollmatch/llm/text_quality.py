"""Text-only quality classifier: an additive logistic model over statistics that require no word list."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmatch.llm.arrays import row_indices, row_sums, to_flat_bytes
from rollmatch.llm.tasks import map_rows
from rollmatch.llm.training import LogisticModel
from rollmatch.llm.words import split_words

# Character classes whose ratios are used as features: uppercase letters, digits, punctuation, symbols and newlines.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!#$%&*+<=>@\\^_`{|}~",
    "\n",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 6

_KNOTS = np.linspace(0, 1, 12, endpoint=False)
"""Knots of each statistic's piecewise linear curve, which lets the model penalise both low and high values."""


@dataclass(frozen=True)
class TextClassifier:
    curves: LogisticModel

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Self:
        """Fit on a bounded sample of ``doc_id``, ``text`` and ``label``. Collects the statistics, not the texts."""
        stats_df = map_rows(
            labelled_df,
            lambda batch: [list(compute_text_statistics(batch["text"]))],
            "values array<double>",
            ["doc_id", "label"],
        )
        sample = (
            stats_df.groupBy("doc_id", "label")
            .agg(F.max("values").alias("values"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            sample["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_STATISTICS)
        )
        return cls(
            LogisticModel.fit(
                _piecewise_linear_basis(features), sample["label"].to_numpy(), ridge=0.3
            )
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is high quality."""
        return self.curves.logits(
            _piecewise_linear_basis(compute_text_statistics(texts))
        )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text of character, length, word and repetition features, each in [0, 1]."""
    data, offsets = to_flat_bytes(texts)
    class_ids = _BYTE_TO_CLASS[data]
    n_classes = len(_CHARACTER_CLASSES) + 1
    positions = np.flatnonzero(class_ids)
    counts = np.bincount(
        row_indices(np.searchsorted(positions, offsets)) * n_classes
        + class_ids[positions],
        minlength=len(texts) * n_classes,
    )
    class_ratios = (
        counts.reshape(-1, n_classes)[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    inv_n_words = 1 / np.maximum(n_words, 1)
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(
        words.hashes, words.offsets
    )
    duplicate_shingle_ratio, _ = _repetition_ratios(*words.shingles(4))
    columns = [
        np.sqrt(class_ratios),
        np.log1p(n_words) / np.log(4096),
        row_sums(words.n_bytes, words.offsets) * inv_n_words / 16,
        row_sums(words.n_bytes <= 3, words.offsets) * inv_n_words,
        duplicate_word_ratio,
        np.sqrt(top_word_ratio),
        duplicate_shingle_ratio,
    ]
    return np.minimum(np.column_stack(columns), 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of values that duplicate an earlier one and the top value's relative frequency."""
    keys, counts = np.unique(
        row_indices(offsets) << 40 | (hashes >> 24).astype(np.int64), return_counts=True
    )
    lengths = np.maximum(np.diff(offsets), 1)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, keys >> 40, counts)
    return (
        np.bincount(keys >> 40, counts - 1, len(lengths)) / lengths,
        max_counts / lengths,
    )


def _piecewise_linear_basis(features: np.ndarray) -> np.ndarray:
    """Expand each feature into one ramp per knot, rising from 0 at that knot to 1 at the next."""
    ramps = np.clip((features[:, :, None] - _KNOTS) * len(_KNOTS), 0, 1)
    return ramps.reshape(len(features), _N_STATISTICS * len(_KNOTS))
