"""Reconciliation breakdowns by job title, employer and cohort. All metrics count distinct keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from rollmatch.frames import filter_not_null, union_all
from rollmatch.functions.dates import calendar_date
from rollmatch.operators.overlap import different_job_percent
from rollmatch.operators.page_rank import page_rank
from rollmatch.operators.tallies import (
    is_in_source,
    is_in_both_sources,
    count_matched_by_key,
    pool,
    count_by_key,
)
from rollmatch.schema import FEED, KEY, ROSTER, SIDES, PLACEHOLDER_BIRTHDATE
from rollmatch.skew.groups import SkewAwareGroups, with_group_totals
from rollmatch.skew.joins import skewed_inner_join
from rollmatch.workspace import materialize

ALL = "all"

FEW_EMPLOYERS = 100
"""Keys with more employers than this in both sources are treated as hubs instead of expanded into pairwise moves."""


def job_transition_shares(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count matched keys by feed title and roster title, with their ``share`` of the feed title's transitions."""
    counts = materialize(
        _count_transitions(
            materialize(_count_known_values(feed, roster, "job").rows()), "job"
        )
    )
    share = (col("n_keys") / col("all_keys")).alias("share")
    return with_group_totals(counts, ["feed_job"], all_keys=F.sum("n_keys")).select(
        *counts.columns, share
    )


def net_moves(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the matched people who stayed at, left or joined each employer between the feed and the roster."""
    employments = _count_known_values(feed, roster, "company").rows()
    return (
        employments.groupBy("company")
        .agg(
            count_if(is_in_both_sources()).alias("n_stayed"),
            count_if(~is_in_source(ROSTER)).alias("n_left"),
            count_if(~is_in_source(FEED)).alias("n_joined"),
        )
        .withColumn("net", col("n_joined") - col("n_left"))
    )


def rank_employers(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank employers by weighted PageRank over matched people's moves from feed employer to roster employer."""
    employer_counts = {
        "n_senders": count_if(is_in_source(FEED)),
        "n_receivers": count_if(is_in_source(ROSTER)),
    }
    employments = materialize(
        _count_known_values(feed, roster, "company")
        .with_totals(**employer_counts)
        .rows()
    )
    is_hub = least(*employer_counts) > FEW_EMPLOYERS
    edges = (
        _count_transitions(employments.where(~is_hub), "company")
        .toDF("src", "dst", "weight")
        .where("src <> dst")
    )
    hubs = employments.where(is_hub).select(
        KEY, "company", is_in_source(FEED), is_in_source(ROSTER), *employer_counts
    )
    ranks = page_rank(
        edges, hubs.toDF("hub", "node", "sends", "receives", *employer_counts)
    )
    return ranks.toDF("company", "score", "moves_in", "moves_out")


def by_company(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count total, matched and same-job keys for each roster employer, including the null employer."""
    company_counts = _count_people(
        _flag_matches(roster.select(KEY, "job", "company"), feed), "company"
    )
    return company_counts.select("*", different_job_percent())


def by_cohort(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count total, matched and same-job feed keys by sex and birth decade; ``all`` marks subtotals and the total."""
    sex, birthdate = col("sex"), col("birthdate")
    has_valid_birthdate = calendar_date(birthdate) > lit(PLACEHOLDER_BIRTHDATE).cast(
        "date"
    )
    cohorts = feed.select(
        KEY,
        "job",
        when(sex.isin("F", "f"), "F")
        .when(sex.isin("M", "m"), "M")
        .otherwise("other")
        .alias("sex_group"),
        when(has_valid_birthdate, concat(birthdate.substr(1, 3), lit("0")))
        .otherwise("unknown")
        .alias("decade"),
    )

    # A key can be in several cohorts, so subtotals count distinct keys instead of summing the cohort counts.
    def add_subtotal_rows(rows: DataFrame) -> DataFrame:
        for dimension in ("sex_group", "decade"):
            rows = rows.withColumn(dimension, explode(array(dimension, lit(ALL))))
        return rows

    return _count_people(
        _flag_matches(cohorts, roster).map(add_subtotal_rows), "sex_group", "decade"
    )


def job_mix(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each title's key count and share per source, including unmatched keys, and the ratio of the shares."""
    job_counts = (
        filter_not_null(count_by_key(feed, roster, "job"), "job")
        .groupBy("job")
        .agg(*(count_if(is_in_source(side)).alias(f"{side}_keys") for side in SIDES))
    )
    job_counts = materialize(job_counts)
    shares = {
        f"{side}_share": try_divide(
            f"{side}_keys", job_counts.select(F.sum(f"{side}_keys")).scalar()
        )
        for side in SIDES
    }
    return job_counts.withColumns(shares).withColumn(
        "share_ratio", try_divide("roster_share", "feed_share")
    )


def _count_known_values(
    feed: DataFrame, roster: DataFrame, column: str
) -> SkewAwareGroups:
    """Count rows by key and ``column``, for keys that have a non-null ``column`` value in both sources."""
    return count_matched_by_key(
        filter_not_null(pool(feed, roster, KEY, column), column), column
    )


def _count_transitions(value_counts: DataFrame, column: str) -> DataFrame:
    """Count ``n_keys`` per (feed value, roster value) pair from materialized :func:`_count_known_values` rows."""
    feed_values, roster_values = (
        value_counts.where(is_in_source(side)).select(
            KEY, col(column).alias(f"{side}_{column}")
        )
        for side in SIDES
    )
    transitions = skewed_inner_join(feed_values, roster_values, [KEY])
    return transitions.groupBy(f"feed_{column}", f"roster_{column}").agg(
        count("*").alias("n_keys")
    )


def _flag_matches(rows: DataFrame, other: DataFrame) -> SkewAwareGroups:
    """Flag distinct rows with a non-null key that match ``other`` on key (``matched``) and job too (``same_job``)."""
    is_other = isnotnull("is_other")
    combined = filter_not_null(
        union_all([rows, other.select(KEY, "job", lit(True).alias("is_other"))]), KEY
    )
    return (
        SkewAwareGroups.of(combined, [KEY])
        .map_ordinary(lambda df: df.repartition(KEY))
        .map_hot(lambda df: materialize(df.distinct()))
        .with_totals(within=["job"], same_job=bool_or(is_other & isnotnull("job")))
        .with_totals(matched=bool_or(is_other))
        .where(~is_other)
    )


def _count_people(flagged: SkewAwareGroups, *group_cols: str) -> DataFrame:
    flags = [bool_or(flag).alias(flag) for flag in ("matched", "same_job")]
    key_flags = flagged.map(
        lambda rows: rows.groupBy(KEY, *group_cols).agg(*flags)
    ).rows()
    return key_flags.groupBy(*group_cols).agg(
        count("*").alias("n_keys"),
        count_if("matched").alias("matched_keys"),
        count_if("same_job").alias("same_job_keys"),
    )
