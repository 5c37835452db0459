"""Key-level reconciliation: metrics computed from per-key row counts, without materializing the joined pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from rollmatch.frames import create_literal_df, union_all
from rollmatch.functions.aggregates import percent, total
from rollmatch.functions.keys import presence
from rollmatch.operators.tallies import (
    KEY_TOTAL_COLUMNS,
    count_rows_per_side,
    is_in_source,
    is_in_both_sources,
    is_matched,
    pair_count,
    pool,
    roll_up_counts,
    side_count_aggregates,
    count_by_key,
)
from rollmatch.schema import BOTH, FEED, KEY, PRESENCES, ROSTER, SIDES
from rollmatch.skew.groups import SkewAwareGroups

NO_KEY = "no_key"
REPORT_COUNTS = (*(f"{name}_keys" for name in PRESENCES), "same_job_pairs")

_SAMPLE_RESOLUTION = 1_000_000


def build_key_ledger(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per key with ``presence``, ``feed_rows``, ``roster_rows`` and ``same_job_pairs``."""
    return build_ledger_from_job_counts(count_by_key(feed, roster, "job"))


def build_ledger_from_job_counts(job_counts: DataFrame) -> DataFrame:
    """Compute the result of :func:`build_key_ledger` from row counts by key and job."""
    same_job_pairs = total(when(isnotnull("job"), pair_count())).alias("same_job_pairs")
    key_counts = job_counts.groupBy(KEY).agg(*side_count_aggregates(), same_job_pairs)
    return key_counts.select(
        KEY, _presence().alias("presence"), "feed_rows", "roster_rows", "same_job_pairs"
    )


def build_overlap_report(ledger: DataFrame) -> DataFrame:
    """Build a one-row report of keys per presence class, same-job pairs and the percentage of different jobs."""
    return _aggregate_report(ledger.withColumn("n_keys", lit(1)))


def build_report_from_groups(key_groups: SkewAwareGroups) -> DataFrame:
    """Build the overlap report from ``count_with_key_totals`` output with a job column, without reshuffling it."""
    # A key's row counts sum to its totals, so dividing the summed counts by the totals gives the number of keys.
    n_keys = expr("sum(feed_rows + roster_rows) DIV (feed_total + roster_total)").alias(
        "n_keys"
    )
    size_counts = key_groups.rows().groupBy(*KEY_TOTAL_COLUMNS).agg(n_keys)
    presence_counts = size_counts.select(
        presence(col("feed_total") > 0, col("roster_total") > 0).alias("presence"),
        "n_keys",
    )
    return _aggregate_report(
        union_all(
            [
                presence_counts,
                filter_shared_jobs(key_groups).select(
                    pair_count().alias("same_job_pairs")
                ),
            ]
        )
    )


def filter_shared_jobs(key_groups: SkewAwareGroups) -> DataFrame:
    """Return row counts for each key and job found in both sources, from ``count_with_key_totals`` output by job."""
    return (
        key_groups.where(is_matched())
        .map(lambda df: roll_up_counts(df, KEY, "job"))
        .rows()
        .where(is_shared_job())
    )


def with_change_rate(report: DataFrame) -> DataFrame:
    """Add ``different_job_percent``. It subtracts pairs from keys, so duplicate keys can make it negative."""
    matched_keys = col("both_keys")
    return report.withColumn(
        "different_job_percent",
        percent(matched_keys - col("same_job_pairs"), matched_keys),
    )


def is_shared_job() -> Column:
    """Return whether a row of per-job counts has a non-null job title that occurs in both sources."""
    return isnotnull("job") & is_in_both_sources()


def compute_job_outcomes(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each key's row counts, ``same_job`` (any title is shared) and ``jobs_known`` (both sides have a title)."""
    feed_has_job, roster_has_job = (
        bool_or(isnotnull("job") & is_in_source(side)) for side in SIDES
    )
    return (
        count_by_key(feed, roster, "job")
        .groupBy(KEY)
        .agg(
            *side_count_aggregates(),
            bool_or(is_shared_job()).alias("same_job"),
            (feed_has_job & roster_has_job).alias("jobs_known"),
        )
    )


def different_job_percent() -> Column:
    """Return the percentage of ``matched_keys`` that are not ``same_job_keys``; always between 0 and 100, or null."""
    matched_keys = col("matched_keys")
    return percent(matched_keys - col("same_job_keys"), matched_keys).alias(
        "different_job_percent"
    )


def compute_change_rate_by_key(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the job change rate, counting each matched key once. Unknown jobs count as different."""
    counts = (
        compute_job_outcomes(feed, roster)
        .where(is_in_both_sources())
        .agg(
            count("*").alias("matched_keys"),
            count_if("same_job").alias("same_job_keys"),
            count_if(~col("jobs_known")).alias("unknown_job_keys"),
        )
    )
    return counts.select("*", different_job_percent())


def compute_control_totals(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count keys, source rows and full outer join rows for each presence class and ``no_key``; always four rows."""
    key_counts = count_rows_per_side(pool(feed, roster, KEY), KEY).withColumn(
        "presence", when(isnull(KEY), NO_KEY).otherwise(_presence())
    )
    presence_classes = create_literal_df(
        feed.sparkSession, ({"presence": name} for name in (*PRESENCES, NO_KEY))
    )
    joined_rows = when(col("presence") == BOTH, pair_count()).otherwise(
        col("feed_rows") + col("roster_rows")
    )
    return (
        union_all([key_counts, presence_classes])
        .groupBy("presence")
        .agg(
            count(KEY).alias("n_keys"),
            total("feed_rows").alias("feed_rows"),
            total("roster_rows").alias("roster_rows"),
            total(joined_rows).alias("joined_rows"),
        )
    )


def find_top_fanout_keys(
    feed: DataFrame, roster: DataFrame, n_keys: int = 100
) -> DataFrame:
    """Return the matched keys with the largest join fan-out, with their rank (``place``) and share of all pairs."""
    matched = (
        count_by_key(feed, roster)
        .where(is_in_both_sources())
        .withColumn("n_pairs", pair_count())
    )
    total_pairs = matched.select(F.sum(col("n_pairs").cast("double"))).scalar()
    sort_order = (desc("n_pairs"), KEY)
    return (
        matched.orderBy(*sort_order)
        .limit(n_keys)
        .select(
            KEY,
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "feed_rows",
            "roster_rows",
            "n_pairs",
            (col("n_pairs") / total_pairs).alias("pair_share"),
        )
    )


def summarize_key_multiplicity(ledger: DataFrame) -> DataFrame:
    """Return key counts and same-job metrics for each combination of feed and roster row counts per key."""
    return ledger.groupBy("feed_rows", "roster_rows").agg(
        count("*").alias("n_keys"),
        F.sum("same_job_pairs").alias("same_job_pairs"),
        count_if(col("same_job_pairs") > 0).alias("same_job_keys"),
    )


def sample_people(df: DataFrame, fraction: float) -> DataFrame:
    """Keep all rows for a ``fraction`` of the keys. Sampling is by key hash, so it is consistent across sources."""
    hash_bucket = pmod(xxhash64(KEY), lit(_SAMPLE_RESOLUTION))
    return df.where(isnotnull(KEY) & (hash_bucket < fraction * _SAMPLE_RESOLUTION))


def _aggregate_report(metrics: DataFrame) -> DataFrame:
    key_counts = (
        total(when(col("presence") == name, col("n_keys"))).alias(f"{name}_keys")
        for name in PRESENCES
    )
    return with_change_rate(
        metrics.agg(*key_counts, total("same_job_pairs").alias("same_job_pairs"))
    )


def _presence() -> Column:
    return presence(is_in_source(FEED), is_in_source(ROSTER))
