"""Model lookup tables of any size. Tasks keep the most frequent entries in memory; the rest are resolved by a join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
)

from rollmatch.llm.arrays import lookup_sorted
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join

_BLOOM_FILTER_SIZE = 2**24 - 3
"""Bloom filter size in bits (a prime). The filter lets a task rule out most absent keys without a join."""


@dataclass(frozen=True)
class ModelTable:
    """All ``entries``, the in-memory ``values`` sorted by key, and a Bloom filter (``marks``) of the remaining keys."""

    entries: DataFrame
    keys: np.ndarray
    values: np.ndarray
    marks: np.ndarray | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        values: dict[str, Column],
        frequency: Column,
        max_held: int,
    ) -> Self:
        """Build a table from a materialized ``df`` with unique integer keys.

        Tasks keep the top ``max_held`` entries by ``frequency`` in memory.
        """
        df = df.select(
            key.alias("key"),
            frequency.alias("uses"),
            *(value.alias(n) for n, value in values.items())
        )
        top = df.orderBy(desc("uses"), "key").limit(max_held + 1).toArrow()
        in_memory = top.slice(0, max_held).sort_by("key")
        bloom_filter = None
        if len(top) > max_held:
            cutoff_frequency, cutoff_key = (
                top[name][max_held].as_py() for name in ("uses", "key")
            )
            tied = (df["uses"] == cutoff_frequency) & (df["key"] >= cutoff_key)
            bloom_filter = _build_bloom_filter(
                df.where((df["uses"] < cutoff_frequency) | tied)
            )
        value_matrix = np.column_stack([in_memory[name].to_numpy() for name in values])
        return cls(
            df.select("key", struct(*values).alias("value")),
            in_memory["key"].to_numpy(),
            value_matrix,
            bloom_filter,
        )

    def __getstate__(self) -> dict:
        """Exclude the ``entries`` DataFrame when the table is pickled for a task."""
        return {name: value for name, value in vars(self).items() if name != "entries"}

    @property
    def is_held_whole(self) -> bool:
        return self.marks is None

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key's values: ``default`` if definitely absent, or NaN if only :meth:`attach` can resolve it."""
        if self.is_held_whole:
            return lookup_sorted(self.keys, self.values, query_keys, default)
        result = lookup_sorted(self.keys, self.values, query_keys, np.nan)
        miss_indices = np.flatnonzero(np.isnan(result[:, 0]))
        block_indices, bit_offsets = np.divmod(
            query_keys[miss_indices] % _BLOOM_FILTER_SIZE, 64
        )
        result[miss_indices[((self.marks[block_indices] >> bit_offsets) & 1) == 0]] = (
            default
        )
        return result

    def attach(
        self, df: DataFrame, on: str, name: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Left join the table on the key ``on``, adding its values as the struct ``name`` (null for absent keys).

        If ``df`` is expensive to compute, pass a cheaper ``keys_df`` with the same keys for hot key detection.
        """
        entries = self.entries.toDF(on, name)
        if self.is_held_whole:
            return df.join(broadcast(entries), on, "left")
        return lookup_join(
            df,
            entries,
            [on],
            "left",
            find_hot_keys(df if keys_df is None else keys_df, [on]),
        )


def join_with_bounded_broadcast(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, max_held: int
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table, broadcasting it only if it has at most ``max_held`` rows."""
    return (
        df.join(broadcast(lookup), on, how)
        if lookup.count() <= max_held
        else lookup_join(df, lookup, on, how)
    )


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    bit_positions = df.select(
        pmod("key", lit(_BLOOM_FILTER_SIZE)).cast("int").alias("place")
    )
    bits = bit_or(expr("shiftleft(1L, place % 64)")).alias("bits")
    blocks = (
        bit_positions.groupBy(shiftright("place", 6).alias("cell")).agg(bits).toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_SIZE // 64 + 1, np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter
