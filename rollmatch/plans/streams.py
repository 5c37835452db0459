"""Streaming jobs that process all available input and then stop. Rerunning with the same ``folder`` resumes them."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans.shared_sql import (
    JSON_PROFILES_CTE,
    PAGE_RECORDS_CTE,
    OVERLAP_REPORT_CTE,
    CURRENT_ROSTER_CTE,
)
from rollmatch.sources.dataset import read_sources, read_table, stream_table
from rollmatch.sources.tables import Store
from rollmatch.streaming.change_jobs import FeedChangePairs, RosterPresence
from rollmatch.streaming.feed_jobs import (
    CurrentFeed,
    CurrentProfiles,
    HourlyMatchRate,
    RunningReport,
)


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert feed records into a current-state table as responses arrive, including late and retried responses.

    Returns one row per feed id, from its latest fetch. Records with a null id and malformed responses are quarantined.
    """
    return CurrentFeed(Store(spark, folder)).catch_up(
        stream_table(spark, data_dir, "feed_pages")
    )


CURRENT_FEED_SQL = f"""
WITH {PAGE_RECORDS_CTE}
SELECT id, address, birthdate, company, emd5, job, name, sex, page_id, fetched_at FROM page_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, row_no DESC) = 1
"""


def stream_reconcile_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the overlap and job change report as responses arrive.

    Returns the ``reconcile_metrics`` report over all records processed so far. Each micro-batch's report is retained.
    """
    job = RunningReport(Store(spark, folder), read_table(spark, data_dir, "roster"))
    return job.catch_up(stream_table(spark, data_dir, "feed_pages"))


PAGES_REPORT_SQL = f"WITH {PAGE_RECORDS_CTE}, feed AS (FROM page_records), {OVERLAP_REPORT_CTE} FROM report"


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each matched key's JSON profiles of distinct job/company entries as responses arrive.

    Returns one row per matched key, with every entry ever seen in each source. Entries are deduplicated, so retries
    are idempotent.
    """
    job = CurrentProfiles(Store(spark, folder), read_table(spark, data_dir, "roster"))
    return job.catch_up(stream_table(spark, data_dir, "feed_pages"))


DISTINCT_PROFILES_SQL = f"""
WITH {PAGE_RECORDS_CTE},
posts AS (
    SELECT 'feed' AS side, emd5, job, company FROM page_records UNION SELECT 'roster', emd5, job, company FROM roster
), {JSON_PROFILES_CTE}
FROM json_profiles
"""


def stream_hourly_match_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track hourly feed health metrics: malformed responses, rows delivered and the match rate against the roster.

    Returns one row per hour in which pages were fetched. A late-arriving page updates the hour of its fetch time.
    """
    job = HourlyMatchRate(Store(spark, folder), read_table(spark, data_dir, "roster"))
    return job.catch_up(stream_table(spark, data_dir, "feed_pages"))


HOURLY_MATCH_RATE_SQL = f"""
WITH {PAGE_RECORDS_CTE},
marked AS (SELECT page_id, row_no, emd5 IN (SELECT emd5 FROM roster) AS matched FROM page_records)
SELECT date_trunc('hour', p.fetched_at) AS hour_start, count(DISTINCT page_id) AS n_pages,
       count(*) FILTER (body IS NULL) AS bad_pages, count(row_no) AS n_rows, count(*) FILTER (matched) AS matched_rows,
       matched_rows / nullif(n_rows, 0) * 100 AS matched_percent
FROM feed_pages p LEFT JOIN readable_pages USING (page_id) LEFT JOIN marked USING (page_id) GROUP BY 1
"""


def stream_roster_presence(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the roster's CDC stream and update the presence of each affected key, handling deletes and key changes.

    Returns one row per key that appears in a change event or previously belonged to a changed row, with its current
    roster row count. A late-arriving change never overwrites a newer one.
    """
    job = RosterPresence(Store(spark, folder), *read_sources(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "roster_changes"))


AFFECTED_PRESENCE_SQL = f"""
WITH {CURRENT_ROSTER_CTE},
affected AS (SELECT emd5 FROM roster_changes UNION SELECT emd5 FROM roster SEMI JOIN roster_changes USING (row_id))
SELECT emd5, count(row_id) AS roster_rows,
       CASE WHEN emd5 IN (SELECT emd5 FROM feed_people) THEN if(roster_rows > 0, 'both', 'feed_only')
            ELSE if(roster_rows > 0, 'roster_only', 'absent') END AS presence
FROM affected LEFT JOIN roster_after USING (emd5) WHERE emd5 IS NOT NULL GROUP BY emd5
"""


def stream_feed_change_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each feed record to roster changes for its key within 24 hours of the fetch, and flag job title mismatches.

    Appends one row per pair of feed record and insert or update event as soon as both have arrived, however late.
    """
    job = FeedChangePairs(Store(spark, folder))
    pages, changes = (
        stream_table(spark, data_dir, name) for name in ("feed_pages", "roster_changes")
    )
    return job.catch_up(job.interleave(pages, changes))


FEED_CHANGE_PAIRS_SQL = f"""
WITH {PAGE_RECORDS_CTE}
SELECT DISTINCT page_id, row_no, change_id, emd5, f.job AS feed_job, c.job AS roster_job, f.job = c.job AS same_job
FROM page_records f JOIN roster_changes c USING (emd5)
WHERE op <> 'D' AND changed_at BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at + INTERVAL 24 HOUR
"""
