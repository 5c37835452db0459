"""Row counts for both sources, grouped by key and optional additional columns.

Most reports start from these counts instead of a join. A key with m feed rows and n roster rows joins to m * n pairs,
but pair-level metrics can be derived from ``feed_rows`` and ``roster_rows``, so the pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from rollmatch.frames import filter_not_null, union_all
from rollmatch.schema import FEED, KEY, ROSTER, SIDES
from rollmatch.skew.groups import SkewAwareGroups

ROW_COUNT_COLUMNS = ("feed_rows", "roster_rows")
KEY_TOTAL_COLUMNS = ("feed_total", "roster_total")


def pool(feed: DataFrame, roster: DataFrame, *columns: Column | str) -> DataFrame:
    """Union the given columns of both sources, adding a ``side`` column that identifies each row's source."""
    sources = {FEED: feed, ROSTER: roster}
    return union_all(
        df.select(lit(side).alias("side"), *columns) for side, df in sources.items()
    )


def count_rows_per_side(combined: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count ``feed_rows`` and ``roster_rows`` per group in the output of :func:`pool`."""
    return combined.groupBy(*group_columns).agg(
        *(count_if(col("side") == side).alias(f"{side}_rows") for side in SIDES)
    )


def count_by_key(feed: DataFrame, roster: DataFrame, *columns: str) -> DataFrame:
    """Count ``feed_rows`` and ``roster_rows`` for each non-null key and combination of ``columns``."""
    return count_rows_per_side(
        filter_not_null(pool(feed, roster, KEY, *columns), KEY), KEY, *columns
    )


def count_with_key_totals(combined: DataFrame, *columns: str) -> SkewAwareGroups:
    """Count rows like :func:`count_by_key`, adding the key's ``feed_total`` and ``roster_total`` to every row.

    Hot keys are pre-aggregated before the shuffle. Other keys would barely shrink, so their rows stay unaggregated,
    each with a count of 1 for its own side.
    """
    unit_counts = [
        (col("side") == side).cast("bigint").alias(f"{side}_rows") for side in SIDES
    ]
    counts = (
        SkewAwareGroups.of(filter_not_null(combined, KEY), [KEY])
        .map_ordinary(lambda df: df.select(KEY, *columns, *unit_counts))
        .map_hot(lambda df: count_rows_per_side(df, KEY, *columns))
    )
    return counts.with_totals(
        feed_total=F.sum("feed_rows"), roster_total=F.sum("roster_rows")
    )


def count_matched_by_key(combined: DataFrame, *columns: str) -> SkewAwareGroups:
    """Count rows like :func:`count_by_key`, but only for keys present in both sources."""
    return (
        count_with_key_totals(combined, *columns)
        .where(is_matched())
        .map(lambda df: roll_up_counts(df, KEY, *columns))
    )


def is_matched() -> Column:
    """Return whether a row from :func:`count_with_key_totals` has a key that is present in both sources."""
    return least(*KEY_TOTAL_COLUMNS) > 0


def roll_up_counts(counts: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Aggregate row counts to a coarser grain."""
    return counts.groupBy(*group_columns).agg(*side_count_aggregates())


def side_count_aggregates() -> list[Column]:
    """Return the aggregate expressions of :func:`roll_up_counts`, for use alongside other aggregates."""
    return [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]


def is_in_source(side: str) -> Column:
    """Return whether a counted group has any rows in the given source."""
    return col(f"{side}_rows") > 0


def is_in_both_sources() -> Column:
    return is_in_source(FEED) & is_in_source(ROSTER)


def pair_count() -> Column:
    """Return the number of feed-roster pairs that a join would produce for a counted group."""
    return col("feed_rows") * col("roster_rows")
