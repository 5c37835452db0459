"""Jobs that process the roster's change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import history
from rollmatch.operators.deliveries import audit_changes
from rollmatch.operators.incremental import (
    RosterMirror,
    compute_key_statuses,
    update_statuses,
)
from rollmatch.plans.shared_sql import PAGE_RECORDS_CTE, CURRENT_ROSTER_CTE
from rollmatch.schema import KEY
from rollmatch.sources.dataset import read_sources, read_table
from rollmatch.sources.feed import page_records, parse_pages
from rollmatch.sources.tables import Store

_ROW_STATES_CTE = """
row_events AS (
    SELECT row_id, TIMESTAMP '-infinity' AS since, true AS present, emd5, job, company FROM roster
    UNION ALL
    SELECT row_id, changed_at, op <> 'D', emd5, job, company FROM roster_changes
    QUALIFY row_number() OVER (PARTITION BY row_id, changed_at ORDER BY change_id DESC) = 1
),
row_states AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY row_id ORDER BY since) AS until
    FROM row_events QUALIFY present
)"""


def roster_apply_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the roster once, then keep it current by merging its change log instead of re-extracting it.

    Returns the roster with each row's latest change applied. The merge is idempotent and handles late-arriving changes.
    """
    mirror = RosterMirror(spark, Store(spark, folder).path_of("roster_mirror"))
    if not mirror.table.exists():
        mirror.load(read_table(spark, data_dir, "roster"))
    mirror.merge(read_table(spark, data_dir, "roster_changes"))
    return mirror.read()


CURRENT_ROSTER_SQL = f"WITH {CURRENT_ROSTER_CTE} FROM roster_after"


def roster_job_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and save the SCD Type 2 history of each roster row's key, job and company.

    Returns one row per version. A new version starts only when a tracked column changes or a deleted row is
    reinserted. ``valid_from`` is null for the initial extract's version, and ``valid_to`` is null for the current one.
    """
    versions = history.build_row_versions(
        *(read_table(spark, data_dir, name) for name in ("roster", "roster_changes"))
    )
    return Store(spark, folder).save("history", versions)


ROW_VERSIONS_SQL = f"""
WITH {_ROW_STATES_CTE},
marked AS (
    SELECT *, lag((until, emd5, job, company)) OVER (PARTITION BY row_id ORDER BY since)
                  IS DISTINCT FROM (since, emd5, job, company) AS starts
    FROM row_states
)
SELECT row_id, version_no, emd5, job, company, nullif(min(since), TIMESTAMP '-infinity') AS valid_from,
       nullif(max(until), TIMESTAMP 'infinity') AS valid_to
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY row_id ORDER BY since)::INT AS version_no FROM marked)
GROUP BY ALL
"""


def reconcile_incremental(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Initialize the key status table once, update it from the change log and return the keys whose status changed.

    A status is same_job, different_job, feed_only, roster_only or absent. Only keys affected by the log are
    recomputed, and the stored statuses match those of a full recomputation.
    """
    feed, roster = read_sources(spark, data_dir)
    status_table = Store(spark, folder).keyed_table("statuses", [KEY])
    if not status_table.exists():
        status_table.replace(compute_key_statuses(feed, roster))
    return update_statuses(
        status_table, feed, roster, read_table(spark, data_dir, "roster_changes")
    )


STATUS_CHANGES_SQL = f"""
WITH {CURRENT_ROSTER_CTE},
joined AS (
    SELECT 'before' AS moment, f.emd5 AS feed_key, r.emd5 AS roster_key, f.job = r.job AS same_job
    FROM feed_people f FULL JOIN roster r ON f.emd5 = r.emd5
    UNION ALL
    SELECT 'after', f.emd5, r.emd5, f.job = r.job FROM feed_people f FULL JOIN roster_after r ON f.emd5 = r.emd5
),
statuses AS (
    SELECT moment, coalesce(feed_key, roster_key) AS emd5,
           CASE WHEN count(roster_key) = 0 THEN 'feed_only' WHEN count(feed_key) = 0 THEN 'roster_only'
                WHEN bool_or(same_job) THEN 'same_job' ELSE 'different_job' END AS status
    FROM joined WHERE emd5 IS NOT NULL GROUP BY moment, emd5
)
SELECT emd5, coalesce(min(status) FILTER (moment = 'before'), 'absent') AS status_before,
       coalesce(min(status) FILTER (moment = 'after'), 'absent') AS status_after
FROM statuses GROUP BY emd5 HAVING status_before <> status_after
"""


def daily_overlap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day overlap counts from the change log.

    Returns one row per day from the first change to the last, including days without changes. The feed is treated as
    static.
    """
    return history.compute_daily_overlap(
        *read_sources(spark, data_dir), read_table(spark, data_dir, "roster_changes")
    )


DAILY_OVERLAP_SQL = f"""
WITH {_ROW_STATES_CTE},
days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS report_date
    FROM roster_changes
),
feed_keys AS (SELECT DISTINCT emd5 FROM feed_people WHERE emd5 IS NOT NULL)
SELECT report_date, count(DISTINCT f.emd5) AS both_keys, (SELECT count(*) FROM feed_keys) - both_keys AS feed_only_keys,
       count(DISTINCT r.emd5) - both_keys AS roster_only_keys
FROM days LEFT JOIN row_states r ON since < report_date + 1 AND report_date + 1 <= until
          LEFT JOIN feed_keys f ON f.emd5 = r.emd5
GROUP BY report_date
"""


def reconcile_as_of_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed record to the roster as of its fetch time, so that later updates do not count as mismatches.

    Returns one row per record with a non-null key, with the number of roster rows that had that key at fetch time and
    the number of those with the same job.
    """
    pages, roster, changes = (
        read_table(spark, data_dir, name)
        for name in ("feed_pages", "roster", "roster_changes")
    )
    return history.match_as_of_fetch(page_records(parse_pages(pages)), roster, changes)


AS_OF_FETCH_SQL = f"""
WITH {PAGE_RECORDS_CTE}, {_ROW_STATES_CTE}
SELECT page_id, row_no, f.emd5, count(r.row_id) AS roster_rows, count(*) FILTER (f.job = r.job) AS same_job_rows
FROM page_records f LEFT JOIN row_states r ON f.emd5 = r.emd5 AND since <= fetched_at AND fetched_at < until
WHERE f.emd5 IS NOT NULL GROUP BY ALL
"""


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open reconciliation breaks with their start times, so that the oldest can be prioritized.

    Returns one row per key that is feed_only, roster_only or different_job after all changes. ``since`` is null if
    the status dates from the initial extract. ``n_turns`` counts status transitions; a high value indicates flapping.
    """
    return history.find_open_breaks(
        *read_sources(spark, data_dir), read_table(spark, data_dir, "roster_changes")
    )


OPEN_BREAKS_SQL = f"""
WITH {_ROW_STATES_CTE},
moments AS (
    SELECT emd5, TIMESTAMP '-infinity' AS moment FROM feed_people
    UNION SELECT emd5, since FROM row_states
    UNION SELECT emd5, until FROM row_states WHERE isfinite(until)
),
statuses AS (
    SELECT m.emd5, moment,
           CASE WHEN bool_or(f.job = r.job) THEN 'same_job'
                WHEN count(f.emd5) > 0 THEN if(count(r.emd5) > 0, 'different_job', 'feed_only')
                ELSE if(count(r.emd5) > 0, 'roster_only', 'absent') END AS status
    FROM moments m LEFT JOIN feed_people f ON f.emd5 = m.emd5
                   LEFT JOIN row_states r ON r.emd5 = m.emd5 AND since <= moment AND moment < until
    WHERE m.emd5 IS NOT NULL GROUP BY m.emd5, moment
),
turns AS (FROM statuses QUALIFY status <> lag(status, 1, 'absent') OVER (PARTITION BY emd5 ORDER BY moment))
SELECT emd5, arg_max(status, moment) AS status, nullif(max(moment), TIMESTAMP '-infinity') AS since,
       count(*) FILTER (isfinite(moment)) AS n_turns
FROM turns GROUP BY emd5 HAVING arg_max(turns.status, moment) NOT IN ('same_job', 'absent')
"""


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the change log by day for duplicate deliveries, late arrivals and signs of missing events.

    Returns one row per day with changes. Inserts of existing rows, and updates or deletes of nonexistent rows, suggest
    that a new full extract is needed.
    """
    return audit_changes(
        read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "roster_changes"),
    )


CHANGE_AUDIT_SQL = """
WITH events AS (
    SELECT row_id, changed_at, change_id, op, arrived_at, count(*) AS copies,
           CASE WHEN op <> 'D' THEN to_json([emd5, name, job, company, birthdate::VARCHAR]) END AS state
    FROM roster_changes GROUP BY ALL
    UNION ALL BY NAME
    SELECT row_id, to_json([emd5, name, job, company, birthdate::VARCHAR]) AS state FROM roster
)
SELECT changed_at::DATE AS change_date, count(*) AS n_changes, sum(copies - 1)::BIGINT AS repeated_deliveries,
       count(*) FILTER (arrived_at >= changed_at + INTERVAL 1 HOUR) AS late_changes,
       count(*) FILTER (op = 'I' AND met IS NOT NULL) AS inserts_of_present_rows,
       count(*) FILTER (op <> 'I' AND met IS NULL) AS changes_to_absent_rows,
       count(*) FILTER (state = met) AS changes_without_effect
FROM (SELECT *, lag(state) OVER (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, change_id) AS met FROM events)
WHERE change_id IS NOT NULL GROUP BY change_date
"""
