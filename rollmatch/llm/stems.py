"""Map rare words to their stems so that inflected forms of a word share counts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
)

from rollmatch.llm.arrays import splitmix64
from rollmatch.llm.model_tables import ModelTable
from rollmatch.llm.tasks import Columns, map_rows
from rollmatch.skew.joins import lookup_join
from rollmatch.workspace import materialize

STEM_BYTES = range(3, 9)
"""Allowed stem lengths, in UTF-8 bytes."""

_MASKS = np.array([(1 << 8 * length) - 1 for length in STEM_BYTES], np.uint64).view(
    np.int64
)


def candidate_stems(head: Column) -> Column:
    """Return a word's distinct stem-length prefixes. ``head`` is its first eight bytes as a little-endian integer."""
    return array_distinct(array(*(head.bitwiseAND(mask) for mask in _MASKS.tolist())))


@dataclass(frozen=True)
class Stems:
    """Lookup tables of stems and of the codes of words that are never stemmed, each with a positive ``strength``.

    A word's best stem is the one with the highest strength. Ties are broken by the lowest numeric value.
    """

    stems: ModelTable
    whole_words: ModelTable

    @property
    def is_held_whole(self) -> bool:
        return self.stems.is_held_whole and self.whole_words.is_held_whole

    def pool(
        self, codes: np.ndarray, heads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word's code with that of its best stem, if any, and return the codes and unresolved heads.

        A word that cannot be resolved from the in-memory entries keeps its code and head for :meth:`pool_open`. All
        other heads are set to 0.
        """
        idx = np.arange(len(codes))
        if self.stems.is_held_whole:
            idx = idx[
                np.isin(heads & _MASKS[0], self.stems.keys & _MASKS[0], kind="table")
            ]
        word_strength = self.whole_words.get(codes[idx], 0)[:, 0]
        prefixes = heads[idx, None] & _MASKS
        strengths = self.stems.get(prefixes.ravel(), 0).reshape(prefixes.shape)
        stem_strength = strengths.max(axis=1)
        best_stems = np.where(
            strengths == stem_strength[:, None], prefixes, np.iinfo(np.int64).max
        ).min(axis=1)

        may_stem = ~(word_strength > 0) & (stem_strength != 0)
        is_unresolved = np.isnan(word_strength + stem_strength)
        stemmed = codes.copy()
        unresolved_heads = np.zeros_like(heads)
        stemmed[idx[may_stem & ~is_unresolved]] = _hash_stems(
            best_stems[may_stem & ~is_unresolved]
        )
        unresolved_heads[idx] = np.where(may_stem & is_unresolved, heads[idx], 0)
        return stemmed, unresolved_heads

    def pool_open(self, df: DataFrame, code_col: str, head_col: str) -> DataFrame:
        """Use joins to stem the words that :meth:`pool` left unresolved, updating ``code_col`` and dropping ``head_col``."""
        if self.is_held_whole:
            return df.drop(head_col)

        def compute_stem_codes(batch: pa.RecordBatch) -> Columns:
            return [_hash_stems(batch["stem"].to_numpy())]

        resolved = df.where(col(head_col) == 0)
        unresolved = df.where(col(head_col) != 0)
        distinct_words = materialize(unresolved.select(code_col, head_col).distinct())
        prefixes = distinct_words.withColumn(
            "stem", explode(candidate_stems(col(head_col)))
        )
        matched = self.stems.attach(prefixes, "stem", "as_stem").where(
            isnotnull("as_stem")
        )
        rare_words = self.whole_words.attach(
            matched, code_col, "as_whole", distinct_words
        ).where(isnull("as_whole"))
        best_stems = rare_words.groupBy(code_col, head_col).agg(
            F.min(struct(-col("as_stem.strength"), "stem"))["stem"].alias("stem")
        )
        stem_codes = map_rows(
            best_stems, compute_stem_codes, "pooled int", keep=[code_col, head_col]
        )
        stemmed = lookup_join(
            unresolved, stem_codes, [code_col, head_col], "left"
        ).withColumn(code_col, coalesce("pooled", code_col))
        return materialize(resolved.unionByName(stemmed.drop("pooled")).drop(head_col))


def _hash_stems(stems: np.ndarray) -> np.ndarray:
    return splitmix64(stems.view(np.uint64)).astype(np.int32)
