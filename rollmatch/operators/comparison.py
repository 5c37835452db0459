"""Compare each person's records across the two sources and merge them into a golden record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from rollmatch.frames import (
    filter_not_null,
    keep_latest_per_key,
    create_literal_df,
    union_all,
)
from rollmatch.functions.aggregates import nulls_last_ordering, percent, total
from rollmatch.functions.keys import presence
from rollmatch.functions.text import clean_text, null_if_empty
from rollmatch.operators.near_text import find_similar_pairs
from rollmatch.operators.tallies import (
    ROW_COUNT_COLUMNS,
    is_in_source,
    is_in_both_sources,
    is_matched,
    count_with_key_totals,
    count_matched_by_key,
    pair_count,
    pool,
    roll_up_counts,
    side_count_aggregates,
    count_by_key,
)
from rollmatch.schema import FEED, KEY, ROSTER, SHARED_ATTRIBUTES, SIDES
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.workspace import materialize


def matched_attributes(feed: DataFrame, roster: DataFrame) -> SkewAwareGroups:
    """Return ``count_with_key_totals`` for matched keys, over all shared attributes cast to strings."""
    combined = pool(
        feed, roster, KEY, *(col(name).cast("string") for name in SHARED_ATTRIBUTES)
    )
    return count_with_key_totals(combined, *SHARED_ATTRIBUTES).where(is_matched())


def compute_attribute_agreement(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """For each shared attribute, count matched pairs that agree, differ or lack a value, and the keys that agree."""
    pair_counts = (
        matched_attributes(feed, roster).map(_count_pairs_per_attribute).rows()
    )
    all_attributes = create_literal_df(
        feed.sparkSession, ({"attribute": name} for name in SHARED_ATTRIBUTES)
    )
    agreeing_keys = count_if(col("equal") > 0)
    return (
        union_all([pair_counts, all_attributes])
        .groupBy("attribute")
        .agg(
            total("equal").alias("equal_pairs"),
            total(col("comparable") - col("equal")).alias("different_pairs"),
            total(col("pairs") - col("comparable")).alias("missing_pairs"),
            agreeing_keys.alias("agreeing_keys"),
            percent(agreeing_keys, count(KEY)).alias("agreeing_percent"),
        )
    )


def _count_pairs_per_attribute(counted: DataFrame) -> DataFrame:
    """Count all ``pairs``, ``comparable`` pairs (both values non-null) and ``equal`` pairs per key and attribute."""
    attributes = create_map(
        *(part for name in SHARED_ATTRIBUTES for part in (lit(name), name))
    )
    unpivoted = counted.select(
        KEY, *ROW_COUNT_COLUMNS, explode(attributes).alias("attribute", "value")
    )
    has_value = isnotnull("value")
    feed_non_null, roster_non_null = (
        total(when(has_value, col(f"{side}_rows"))) for side in SIDES
    )
    return (
        roll_up_counts(unpivoted, KEY, "attribute", "value")
        .groupBy(KEY, "attribute")
        .agg(
            total(when(has_value, pair_count())).alias("equal"),
            (feed_non_null * roster_non_null).alias("comparable"),
            (F.sum("feed_rows") * F.sum("roster_rows")).alias("pairs"),
        )
    )


def classify_job_differences(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify each matched key's closest pair of titles as identical, cosmetic, typo, different or unknown."""

    def group_by_cleaned_title(job_counts: DataFrame) -> DataFrame:
        title = null_if_empty(clean_text("job")).alias("title")
        return job_counts.groupBy(KEY, title).agg(
            *side_count_aggregates(), bool_or(is_in_both_sources()).alias("identical")
        )

    has_title = isnotnull("title")
    title_counts = count_matched_by_key(pool(feed, roster, KEY, "job"), "job").map(
        group_by_cleaned_title
    )
    titles = materialize(
        title_counts.with_totals(
            settled=bool_or(has_title & is_in_both_sources())
        ).rows()
    )
    similar_pairs = find_similar_pairs(
        titles.where(has_title & ~col("settled")),
        "title",
        is_in_source(FEED),
        is_in_source(ROSTER),
        within=[KEY],
    )
    typos = similar_pairs.select(KEY, lit(True).alias("typo"))
    verdict = (
        when(
            ~bool_or(has_title & is_in_source(FEED))
            | ~bool_or(has_title & is_in_source(ROSTER)),
            "unknown",
        )
        .when(bool_or(has_title & col("identical")), "identical")
        .when(bool_or(has_title & is_in_both_sources()), "cosmetic")
        .when(bool_or("typo"), "typo")
        .otherwise("different")
    )
    return union_all([titles, typos]).groupBy(KEY).agg(verdict.alias("verdict"))


def find_position_mismatches(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the (job, company) positions of matched keys whose row counts differ between the sources."""
    positions = count_matched_by_key(
        pool(feed, roster, KEY, "job", "company"), "job", "company"
    ).rows()
    kind = when(~is_in_source(ROSTER), "missing_in_roster").when(
        ~is_in_source(FEED), "missing_in_feed"
    )
    return positions.where(col("feed_rows") != col("roster_rows")).withColumn(
        "kind", kind.otherwise("count_differs")
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys added, removed, or changed in their set of (name, job, company) between two snapshots."""
    record_counts = count_by_key(old, new, "name", "job", "company").withColumnsRenamed(
        {"feed_rows": "old_rows", "roster_rows": "new_rows"}
    )
    key_counts = record_counts.groupBy(KEY).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        bool_or(least("old_rows", "new_rows") == 0).alias("differs"),
    )
    change = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_counts.where("differs").select(
        KEY, change.alias("change"), "old_rows", "new_rows"
    )


def build_golden_records(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Build one record per key from the latest roster row, filling missing values from the first feed row.

    Job and company always come from the same row; ``post_source`` identifies its source.
    """
    latest_roster = keep_latest_per_key(
        filter_not_null(roster, KEY).select(
            KEY, "updated_at", "row_id", struct("name", "job", "company").alias(ROSTER)
        ),
        [KEY],
        ["updated_at", "row_id"],
    )
    feed_fields = ("name", "job", "company", "address")
    first_row = min_by(struct(*feed_fields), nulls_last_ordering("id", *feed_fields))
    first_feed = filter_not_null(feed, KEY).groupBy(KEY).agg(first_row.alias(FEED))
    use_feed_position = isnull(ROSTER) | (isnull("roster.job") & isnotnull("feed.job"))
    return latest_roster.join(first_feed, KEY, "full").select(
        KEY,
        presence(isnotnull(FEED), isnotnull(ROSTER)).alias("presence"),
        coalesce("roster.name", "feed.name").alias("name"),
        when(use_feed_position, col("feed.job"))
        .otherwise(col("roster.job"))
        .alias("job"),
        when(use_feed_position, col("feed.company"))
        .otherwise(col("roster.company"))
        .alias("company"),
        when(use_feed_position, FEED).otherwise(ROSTER).alias("post_source"),
        "feed.address",
    )
