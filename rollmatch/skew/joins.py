"""Salted equi-joins that return the same rows as a regular join while spreading each hot key across many tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

from rollmatch.skew.hot_keys import (
    HotKeys,
    find_hot_keys,
    get_max_salt_buckets,
    sample_keys,
    repartition_for_fanout,
)

_LEFT_LANE = "_left_lane"
_RIGHT_LANE = "_right_lane"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key, using an inner/left/semi/anti join.

    Detecting hot keys evaluates ``df``. If that is expensive, pass the ``hot`` keys of a cheaper DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup, list(on), how)
    return (
        hot.scatter(df, _LEFT_LANE)
        .join(hot.replicate(lookup, _LEFT_LANE), [*on, _LEFT_LANE], how)
        .drop(_LEFT_LANE)
    )


def skewed_inner_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    return _SaltGrid.plan(left, right, xxhash64(*on)).join(left, right, on, "inner")


def full_outer_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Full outer join on a single non-null column, adding the flags ``in_left`` and ``in_right``."""
    grid = _SaltGrid.plan(left, right, col(on))
    joined = grid.join(
        left.withColumn("in_left", lit(True)),
        right.withColumn("in_right", lit(True)),
        [on],
        "full",
    )
    # A key that is hot on one side must exist there, so a replica that hit an empty bucket has matches in other ones.
    is_extra_replica = (isnull("in_left") & grid.left.is_hot()) | (
        isnull("in_right") & grid.right.is_hot()
    )
    return joined.where(~is_extra_replica).fillna(False, ["in_left", "in_right"])


@dataclass(frozen=True)
class _SaltGrid:
    """Salt buckets for both sides of a join. Each row pair is joined in exactly one (left salt, right salt) cell."""

    left: HotKeys
    right: HotKeys
    multiplies_rows: bool

    @classmethod
    def plan(cls, left: DataFrame, right: DataFrame, key: Column) -> Self:
        """Allocate buckets by input share and cells by output share for each key with m left and n right rows."""
        sample = sample_keys(key, left, right)
        max_buckets = get_max_salt_buckets(left.sparkSession)
        sizes = {
            value: (m, n)
            for value, (m, n) in sample.frequent.items()
            if sample.is_worth_splitting(m + n + m * n)
        }
        n_pairs = sum(m * n for m, n in sizes.values())
        left_buckets, right_buckets = {}, {}
        for value, (m, n) in sizes.items():
            n_left = math.ceil(max_buckets * m / sample.n_rows)
            n_right = math.ceil(max_buckets * n / sample.n_rows)
            if m and n:
                n_cells = math.ceil(max_buckets * m * n / (sample.n_rows + n_pairs))
                # Replication is minimized when each cell has the same number of rows from both sides.
                n_left = max(
                    n_left, min(n_cells, math.ceil(math.sqrt(n_cells * m / n)))
                )
                n_right = max(n_right, math.ceil(n_cells / n_left))
            left_buckets[value], right_buckets[value] = n_left, n_right
        return cls(
            HotKeys.among(key, left_buckets),
            HotKeys.among(key, right_buckets),
            n_pairs > sample.n_rows,
        )

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        salt_cols = []
        if self.left:
            left = self.left.scatter(left, _LEFT_LANE)
            right = self.left.replicate(right, _LEFT_LANE)
            salt_cols.append(_LEFT_LANE)
        if self.right:
            left = self.right.replicate(left, _RIGHT_LANE)
            right = self.right.scatter(right, _RIGHT_LANE)
            salt_cols.append(_RIGHT_LANE)
        if self.multiplies_rows:
            left = repartition_for_fanout(left, *on, *salt_cols)
            right = repartition_for_fanout(right, *on, *salt_cols)
        if salt_cols:
            # Spark's size estimates ignore replicated rows, so it might broadcast a side that is no longer small.
            right = right.hint("merge")
        return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)
