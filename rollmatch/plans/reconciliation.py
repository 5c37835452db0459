"""Core reconciliation plans: the end-to-end job, row-level comparisons and summary metrics."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.frames import prefix_columns
from rollmatch.job import Source, reconcile
from rollmatch.operators import overlap, pairs
from rollmatch.plans.shared_sql import (
    BOTH_SOURCES_CTE,
    PAGE_RECORDS_CTE,
    OVERLAP_REPORT_CTE,
)
from rollmatch.schema import FEED_PREFIX, PERSON_FIELDS
from rollmatch.sources.dataset import read_sources, read_table, table_path
from rollmatch.sources.feed import ingest_feed
from rollmatch.sources.tables import Store


def reconcile_sources(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the end-to-end job on the raw feed responses and the roster; return the profiles read back from the CSV.

    Returns one row per matched key, with each source's job/company entries unescaped and repeated once per joined
    row pair. The report, the CSV and any malformed responses are written to ``folder``; the report and two previews
    are also logged.
    """
    store = Store(spark, folder)
    feed = Source(lambda: ingest_feed(read_table(spark, data_dir, "feed_pages"), store))
    roster = Source(lambda: read_table(spark, data_dir, "roster"))
    return reconcile(spark, feed, roster, store.path).profiles


PAIR_PROFILES_SQL = f"""
WITH {PAGE_RECORDS_CTE},
tokens AS (
    SELECT emd5, '{{"' || f.job || '":"' || f.company || '"}}' AS feed_token,
                 '{{"' || r.job || '":"' || r.company || '"}}' AS roster_token
    FROM page_records f JOIN roster r USING (emd5)
)
SELECT emd5, '[' || coalesce(string_agg(feed_token, ',' ORDER BY feed_token), '') || ']' AS feed_json,
             '[' || coalesce(string_agg(roster_token, ',' ORDER BY roster_token), '') || ']' AS roster_json
FROM tokens GROUP BY emd5
"""


def reconcile_from_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job with caching to snapshot the roster, then rerun it from snapshots only and return that report.

    The feed table is already a snapshot. The rerun gets no source readers, which demonstrates that a restart does not
    depend on either source. The output schema matches :func:`reconcile_metrics`.
    """
    store = Store(spark, folder)
    feed, roster = _build_cached_sources(store, data_dir)
    reconcile(spark, feed, roster, store.path, cache=True)
    return reconcile(
        spark, feed, Source(snapshot_path=roster.snapshot_path), store.path, cache=True
    ).report


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job's single-row report directly from the two tables, without writing any output.

    Counts the distinct keys found in both sources or in only one, and the row pairs that match on key and job. The
    percentage compares those pairs with the matched keys, so it can be negative; it is null if no keys match.
    """
    return overlap.build_overlap_report(
        overlap.build_key_ledger(*read_sources(spark, data_dir))
    )


OVERLAP_REPORT_SQL = (
    f"WITH feed AS (FROM feed_people), {OVERLAP_REPORT_CTE} FROM report"
)


def reconcile_trial_run(
    spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 500
) -> DataFrame:
    """Match at most ``limit`` rows per source (0 for all) and label each row's presence. Snapshots are not truncated.

    Returns one row per selected input row. The selection is arbitrary, so the overlap is underestimated; use
    ``sampled_reconciliation`` for an unbiased estimate.
    """
    sources = _build_cached_sources(Store(spark, folder), data_dir)
    return pairs.mark_presence(
        *(source.open(spark, cache=True, limit=limit) for source in sources)
    )


def _build_cached_sources(store: Store, data_dir: str) -> tuple[Source, Source]:
    """Return snapshot-backed sources. The feed table is already a snapshot; the roster's is saved in ``store``."""
    roster = Source(
        lambda: read_table(store.spark, data_dir, "roster"),
        store.path_of("roster_snapshot"),
    )
    return Source(snapshot_path=table_path(data_dir, "feed_people")), roster


def reconcile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the sources on the key, labeling each row as present in both or in only one.

    A key with m feed rows and n roster rows produces m * n rows. An unmatched row appears once, with nulls for the
    other source; if its key is null, its ``presence`` is null too.
    """
    return pairs.outer_join_sources(*read_sources(spark, data_dir))


OUTER_JOIN_SQL = """
SELECT r.emd5, r.name, r.job, r.company,
       f.emd5 AS feed_emd5, f.name AS feed_name, f.job AS feed_job, f.company AS feed_company,
       CASE WHEN f.emd5 = r.emd5 THEN 'both' WHEN f.emd5 IS NOT NULL THEN 'feed_only'
            WHEN r.emd5 IS NOT NULL THEN 'roster_only' END AS presence
FROM roster r FULL JOIN feed_people f ON f.emd5 = r.emd5
"""


def matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the sources on the key and flag which fields match.

    Returns one row per record pair. ``same_name``, ``same_job`` and ``same_company`` use exact equality and are null
    if either value is null.
    """
    return pairs.compare_matches(*read_sources(spark, data_dir))


MATCHED_PAIRS_SQL = """
SELECT row_id, emd5, r.name, r.job, r.company, f.name AS feed_name, f.job AS feed_job, f.company AS feed_company,
       f.name = r.name AS same_name, f.job = r.job AS same_job, f.company = r.company AS same_company
FROM roster r JOIN feed_people f USING (emd5)
"""


def same_job_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record pairs that match on both key and job title.

    These are the rows counted by the report's ``same_job_pairs`` column. Names and companies may differ.
    """
    return pairs.join_on_key_and_job(*read_sources(spark, data_dir))


SAME_JOB_PAIRS_SQL = (
    f"SELECT * EXCLUDE (presence) FROM ({OUTER_JOIN_SQL}) WHERE job = feed_job"
)


def feed_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records whose key is not in the roster.

    Duplicates are preserved. Records with a null key are excluded because they do not identify a person.
    """
    feed, roster = read_sources(spark, data_dir)
    return prefix_columns(
        pairs.find_unmatched_rows(feed.select(*PERSON_FIELDS), roster), FEED_PREFIX
    )


FEED_ONLY_ROWS_SQL = f"""
SELECT feed_emd5, feed_name, feed_job, feed_company FROM ({OUTER_JOIN_SQL}) WHERE presence = 'feed_only'
"""


def roster_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows whose key is not in the feed.

    All rows of an unmatched key are returned. Rows with a null key are excluded because they do not identify a person.
    """
    feed, roster = read_sources(spark, data_dir)
    return pairs.find_unmatched_rows(roster.select("row_id", *PERSON_FIELDS), feed)


ROSTER_ONLY_ROWS_SQL = """
SELECT row_id, emd5, name, job, company FROM roster ANTI JOIN feed_people USING (emd5) WHERE emd5 IS NOT NULL
"""


def presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals: key and row counts for matched, feed-only, roster-only and null-key records.

    Always returns four rows. ``feed_rows`` and ``roster_rows`` sum to the source row counts, and ``joined_rows`` to
    the row count of :func:`reconcile_pairs`, which verifies that no rows were dropped.
    """
    return overlap.compute_control_totals(*read_sources(spark, data_dir))


PRESENCE_COUNTS_SQL = f"""
WITH {BOTH_SOURCES_CTE},
joined AS (
    SELECT coalesce(emd5, feed_emd5) AS emd5, coalesce(presence, 'no_key') AS presence FROM ({OUTER_JOIN_SQL})
),
classed AS (
    SELECT side, s.emd5, presence
    FROM both_sources s JOIN (SELECT DISTINCT * FROM joined) j ON s.emd5 IS NOT DISTINCT FROM j.emd5
)
SELECT c.presence, count(DISTINCT emd5) AS n_keys,
       count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'roster') AS roster_rows,
       (SELECT count(*) FROM joined WHERE joined.presence = c.presence) AS joined_rows
FROM (VALUES ('both'), ('feed_only'), ('roster_only'), ('no_key')) c(presence) LEFT JOIN classed USING (presence)
GROUP BY c.presence
"""


def job_change_rate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of matched keys with a different job title, counting each key once.

    Returns a single row. A key has the same job if any title appears in both sources. Keys with no title in one
    source count as different and are also reported as ``unknown_job_keys``.
    """
    return overlap.compute_change_rate_by_key(*read_sources(spark, data_dir))


CHANGE_RATE_BY_KEY_SQL = """
SELECT count(DISTINCT emd5) AS matched_keys,
       count(DISTINCT emd5) FILTER (f.job = r.job) AS same_job_keys,
       matched_keys - count(DISTINCT emd5) FILTER (f.job IS NOT NULL AND r.job IS NOT NULL) AS unknown_job_keys,
       (matched_keys - same_job_keys) / nullif(matched_keys, 0) * 100 AS different_job_percent
FROM feed_people f JOIN roster r USING (emd5)
"""


def key_status_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save each key's match status, partitioned by presence, so that every report metric can be audited.

    Returns one row per key in either source, with its row count in each source and its number of same-job pairs.
    """
    ledger = overlap.build_key_ledger(*read_sources(spark, data_dir))
    return Store(spark, folder).save("ledger", ledger, partition_by=["presence"])


KEY_LEDGER_SQL = f"""
WITH {BOTH_SOURCES_CTE},
same_job AS (SELECT emd5, count(*) AS n FROM feed_people JOIN roster USING (emd5, job) GROUP BY emd5)
SELECT emd5, CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) || '_only' END AS presence,
       count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'roster') AS roster_rows,
       coalesce(max(n), 0) AS same_job_pairs
FROM both_sources LEFT JOIN same_job USING (emd5) WHERE emd5 IS NOT NULL GROUP BY emd5
"""


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the join cardinality and how much duplicate keys inflate the same-job count.

    Returns one row per combination of per-key feed and roster row counts.
    """
    return overlap.summarize_key_multiplicity(
        overlap.build_key_ledger(*read_sources(spark, data_dir))
    )


KEY_MULTIPLICITY_SQL = f"""
SELECT feed_rows, roster_rows, count(*) AS n_keys, sum(same_job_pairs)::BIGINT AS same_job_pairs,
       count(*) FILTER (same_job_pairs > 0) AS same_job_keys
FROM ({KEY_LEDGER_SQL}) GROUP BY feed_rows, roster_rows
"""


def join_fanout_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 keys with the largest join fan-out.

    ``pair_share`` is each key's fraction of all joined pairs, which shows how much it contributes to the join cost and
    to the metrics. Ties are broken by ascending key.
    """
    return overlap.find_top_fanout_keys(*read_sources(spark, data_dir))


TOP_FANOUT_KEYS_SQL = f"""
SELECT emd5, row_number() OVER (ORDER BY feed_rows * roster_rows DESC, emd5)::INT AS place, feed_rows, roster_rows,
       feed_rows * roster_rows AS n_pairs, n_pairs / sum(n_pairs) OVER () AS pair_share
FROM ({KEY_LEDGER_SQL}) WHERE presence = 'both' QUALIFY place <= 100
"""
