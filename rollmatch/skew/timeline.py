"""Ordered window functions that avoid processing a hot group in a single task.

Ordinary groups use regular windows. Hot groups are range-partitioned into consecutive slices; windows run within each
slice, and a second window over one summary row per slice carries values across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    max_by,
    min_by,
    nvl2,
    spark_partition_id,
    struct,
)

from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.workspace import materialize

_SLICE, _SLICE_ID = "_slice", "_slice_id"


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], slice_col: str
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into evenly sized slices and add the partition ID as ``slice_col``.

    Range boundaries are resampled on every execution, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(slice_col, spark_partition_id())


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. Only one total per slice is collected to the driver."""
    sliced_df = materialize(assign_range_slices(df, order_by, _SLICE))
    slice_totals = dict(sliced_df.groupBy(_SLICE).agg(F.sum(value)).collect())
    offsets = accumulate(
        (slice_totals.get(i, 0) for i in range(max(slice_totals, default=0))), initial=0
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col(_SLICE)]
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.withColumn(
        name, offset + F.sum(value).over(running_window) - value
    ).drop(_SLICE)


@dataclass(frozen=True)
class _SlicedWindowFunction:
    """A window function and the expressions needed to evaluate it across the slices of a hot group."""

    over_rows: Callable[[WindowSpec], Column]
    """Applies the function over a regular window."""

    summary: Column
    """The aggregate that reduces a slice to the value that other slices need."""

    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries and the window over the group's slices."""

    in_slice: Callable[[Column, WindowSpec], Column]
    """Computes the final result from the carry-over value and the window over the slice's rows."""


def _running_sum(value: Column) -> _SlicedWindowFunction:
    def apply_window(window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    return _SlicedWindowFunction(
        apply_window,
        summary=F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(window) - summary,
        in_slice=lambda carry, window: carry + apply_window(window),
    )


def _lag_or_lead(
    value_col: str, offset: int, boundary_value: Column
) -> _SlicedWindowFunction:
    def apply_window(window: WindowSpec) -> Column:
        return lag(value_col, offset).over(window)

    return _SlicedWindowFunction(
        apply_window,
        summary=boundary_value,
        carry=lambda summary, window: lag(summary, offset).over(window),
        in_slice=lambda carry, window: nvl2(
            lag(_SLICE, offset).over(window), apply_window(window), carry
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """Skew-aware groups whose rows are ordered by the ``order`` columns."""

    groups: SkewAwareGroups
    order: Sequence[str]

    @classmethod
    def of(cls, groups: SkewAwareGroups, order: Sequence[str]) -> Self:
        return cls(
            groups.map_hot(
                lambda df: materialize(
                    assign_range_slices(df, [*groups.on, *order], _SLICE)
                )
            ),
            order,
        )

    def rows(self) -> DataFrame:
        return self.groups.map_hot(lambda df: df.drop(_SLICE)).rows()

    def where(self, condition: Column) -> Self:
        return replace(self, groups=self.groups.where(condition))

    def with_previous(self, name: str, value_col: str) -> Self:
        """Add ``value_col`` from the group's previous row (lag). The sort key must be unique within each group."""
        return self._with_functions(
            {name: _lag_or_lead(value_col, 1, max_by(value_col, struct(*self.order)))}
        )

    def with_next(self, name: str, value_col: str) -> Self:
        """Add ``value_col`` from the group's next row (lead). The sort key must be unique within each group."""
        return self._with_functions(
            {name: _lag_or_lead(value_col, -1, min_by(value_col, struct(*self.order)))}
        )

    def with_running_sums(self, within: Sequence[str] = (), **values: Column) -> Self:
        """Add inclusive running sums of non-null values per group, optionally subdivided by the ``within`` columns."""
        return self._with_functions(
            {name: _running_sum(value) for name, value in values.items()}, within
        )

    def _with_functions(
        self, functions: Mapping[str, _SlicedWindowFunction], within: Sequence[str] = ()
    ) -> Self:
        group_cols = [*self.groups.on, *within]
        slice_id = struct(*group_cols, _SLICE)
        group_window = Window.partitionBy(*group_cols).orderBy(*self.order)
        summary_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
        slice_window = Window.partitionBy(_SLICE_ID).orderBy(*self.order)

        def apply_per_group(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: fn.over_rows(group_window) for name, fn in functions.items()}
            )

        def apply_per_slice(df: DataFrame) -> DataFrame:
            summaries = df.groupBy(*group_cols, _SLICE).agg(
                *(fn.summary.alias(name) for name, fn in functions.items())
            )
            carry_cols = (
                fn.carry(col(name), summary_window).alias(name)
                for name, fn in functions.items()
            )
            carry_df = summaries.select(slice_id.alias(_SLICE_ID), *carry_cols)
            result_cols = {
                name: fn.in_slice(col(name), slice_window)
                for name, fn in functions.items()
            }
            return (
                df.withColumn(_SLICE_ID, slice_id)
                .join(carry_df, _SLICE_ID)
                .withColumns(result_cols)
                .drop(_SLICE_ID)
            )

        return replace(
            self,
            groups=self.groups.map_ordinary(apply_per_group).map_hot(apply_per_slice),
        )
