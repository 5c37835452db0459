"""Add group-level aggregates to each row, with one shuffle for ordinary groups and none for hot groups.

A window is the cheapest approach and keeps each group in one partition for downstream steps, but it would also send
an entire hot group to a single task. Hot groups therefore stay in their input partitions: they are aggregated
map-side, and the small result is broadcast and joined back to their rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, struct

from rollmatch.skew.hot_keys import HotKeys, find_hot_keys
from rollmatch.workspace import materialize, persisted, run_concurrently


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by the ``on`` columns, treating null as a regular value. ``hot`` is None if no group is hot."""

    ordinary: DataFrame
    hot: DataFrame | None
    on: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], hot_keys: HotKeys | None = None
    ) -> Self:
        """Split ``rows`` into ordinary and hot groups. The input is evaluated repeatedly, so it should be cheap."""
        hot_keys = find_hot_keys(rows, on) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(rows, None, on)
        is_hot = hot_keys.is_hot()
        return cls(rows.where(~is_hot), rows.where(is_hot), on)

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    @contextmanager
    def computed(self, apart: Column | None = None) -> Iterator[Self]:
        """Compute the groups once for all actions in the block. Caching, unlike a table write, preserves partitioning.

        Groups matching ``apart`` are materialized with the hot groups, in the same pass that populates the cache.
        """
        with persisted(self.ordinary) as cached_df:
            actions = [lambda: self.set_apart(apart).map_hot(materialize)]
            if apart is None:
                actions.append(cached_df.count)
            yield run_concurrently(cached_df.sparkSession, *actions)[0]

    def set_apart(self, condition: Column | None) -> Self:
        """Also treat groups matching ``condition`` as hot. It must be true for all rows of a group or false for all."""
        if condition is None:
            return self
        hot_df = self.map_ordinary(lambda df: df.where(condition)).rows()
        return replace(self, ordinary=self.ordinary.where(~condition), hot=hot_df)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that processes each group independently.

        Once the ordinary groups have been shuffled, its aggregates and windows reuse that partitioning.
        """
        return self.map_ordinary(transform).map_hot(transform)

    def map_ordinary(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(self, ordinary=transform(self.ordinary))

    def map_hot(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        return self if self.hot is None else replace(self, hot=transform(self.hot))

    def where(self, condition: Column) -> Self:
        return self.map(lambda df: df.where(condition))

    def with_totals(self, within: Sequence[str] = (), **aggregates: Column) -> Self:
        """Add aggregates over each row's group, optionally subdivided by the ``within`` columns."""
        group_cols = [*self.on, *within]
        window = Window.partitionBy(*group_cols)
        ordinary_df = self.ordinary.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        # A hot group can have any number of subgroups, only some of which are hot themselves.
        add_totals = with_group_totals if within else _with_broadcast_totals
        return replace(self, ordinary=ordinary_df).map_hot(
            lambda df: add_totals(df, group_cols, **aggregates)
        )


def with_group_totals(
    rows: DataFrame, on: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row: a skew-aware equivalent of ``aggregate.over(Window.partitionBy(*on))``."""
    return SkewAwareGroups.of(rows, on).with_totals(**aggregates).rows()


def _with_broadcast_totals(
    hot_rows: DataFrame, on: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates with a broadcast join.

    The broadcast has one row per hot group, and sampling detects at most ``MAX_HOT_KEYS`` of those.
    """
    group_key = struct(*on)
    totals = hot_rows.groupBy(*on).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    totals = totals.select(group_key.alias("_group"), *aggregates)
    return hot_rows.join(broadcast(totals), group_key == col("_group")).drop("_group")
