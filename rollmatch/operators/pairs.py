"""Row-level reconciliation: joins that find the matched and unmatched feed and roster rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, when

from rollmatch.frames import filter_not_null, union_all, prefix_columns
from rollmatch.functions.keys import presence
from rollmatch.operators.tallies import pool
from rollmatch.schema import FEED_PREFIX, KEY, PERSON_FIELDS, SIDES
from rollmatch.skew.groups import with_group_totals
from rollmatch.skew.joins import full_outer_join, skewed_inner_join, lookup_join

_DETAIL_COLUMNS = PERSON_FIELDS[1:]
_FEED_DETAIL_COLUMNS = [FEED_PREFIX + name for name in _DETAIL_COLUMNS]


def outer_join_sources(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Full outer join the sources on the key and label each row with its ``presence``.

    Rows with a null key never match, bypass the shuffle, and have a null presence.
    """
    joined = full_outer_join(
        filter_not_null(roster, KEY).select(*PERSON_FIELDS),
        _prepare_keyed_feed(feed),
        KEY,
    )
    in_roster = col("in_left")
    in_feed = col("in_right")
    keyed = joined.select(
        when(in_roster, col(KEY)).alias(KEY),
        *_DETAIL_COLUMNS,
        when(in_feed, col(KEY)).alias(FEED_PREFIX + KEY),
        *_FEED_DETAIL_COLUMNS,
        presence(in_feed, in_roster).alias("presence"),
    )
    null_key_feed, null_key_roster = (
        df.where(isnull(KEY)).select(*PERSON_FIELDS) for df in (feed, roster)
    )
    return union_all(
        [keyed, null_key_roster, prefix_columns(null_key_feed, FEED_PREFIX)]
    )


def compare_matches(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Inner join the sources on the key and add an equality flag per detail column (null if either value is null)."""
    pairs = skewed_inner_join(
        filter_not_null(roster, KEY).select("row_id", *PERSON_FIELDS),
        _prepare_keyed_feed(feed),
        [KEY],
    )
    equality_flags = (
        (col(name) == col(FEED_PREFIX + name)).alias(f"same_{name}")
        for name in _DETAIL_COLUMNS
    )
    return pairs.select(
        "row_id", *PERSON_FIELDS, *_FEED_DETAIL_COLUMNS, *equality_flags
    )


def join_on_key_and_job(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Inner join the sources on key and job. The job is part of the join key, not a post-join filter."""
    feed, roster = (
        filter_not_null(df, KEY, "job").select(*PERSON_FIELDS) for df in (feed, roster)
    )
    pairs = skewed_inner_join(
        roster, prefix_columns(feed, FEED_PREFIX, ["name", "company"]), [KEY, "job"]
    )
    feed_join_columns = {FEED_PREFIX + name: col(name) for name in (KEY, "job")}
    return pairs.withColumns(feed_join_columns).select(
        *PERSON_FIELDS, FEED_PREFIX + KEY, *_FEED_DETAIL_COLUMNS
    )


def find_unmatched_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose non-null key does not occur in ``other``."""
    return lookup_join(
        filter_not_null(df, KEY), other.select(KEY).distinct(), [KEY], "left_anti"
    ).select(*df.columns)


def mark_presence(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Union the sources, labeling each row with its ``side`` and the ``presence`` of its key."""
    combined = pool(feed, roster, *PERSON_FIELDS)
    flagged = with_group_totals(
        combined, [KEY], **{side: bool_or(col("side") == side) for side in SIDES}
    )
    return flagged.select(
        *combined.columns,
        when(isnotnull(KEY), presence(*map(col, SIDES))).alias("presence"),
    )


def _prepare_keyed_feed(feed: DataFrame) -> DataFrame:
    return prefix_columns(
        filter_not_null(feed, KEY).select(*PERSON_FIELDS), FEED_PREFIX, _DETAIL_COLUMNS
    )
