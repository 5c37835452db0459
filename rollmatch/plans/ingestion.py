"""Jobs that ingest raw responses into feed tables."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators.comparison import diff_snapshots
from rollmatch.operators.deliveries import audit_pages, count_fields
from rollmatch.plans.shared_sql import PAGE_RECORDS_CTE
from rollmatch.schema import FEED
from rollmatch.sources.dataset import read_table
from rollmatch.sources.feed import ingest_pages, ingest_feed
from rollmatch.sources.snapshots import snapshot
from rollmatch.sources.tables import Store


def feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the records from all parseable responses with prefixed column names, and quarantine the other responses.

    Returns one row per record, identified by ``page_id`` and its position ``row_no``. All eight fields are strings. A
    truncated response yields no records, and a retried response yields duplicates.
    """
    return ingest_pages(read_table(spark, data_dir, "feed_pages"), Store(spark, folder))


FEED_ROWS_SQL = f"""
WITH {PAGE_RECORDS_CTE}
SELECT page_id, row_no, address AS feed_address, birthdate AS feed_birthdate, company AS feed_company,
       emd5 AS feed_emd5, id AS feed_id, job AS feed_job, name AS feed_name, sex AS feed_sex
FROM page_records
"""


def feed_snapshot_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the stored feed snapshot from the raw responses and return the keys that differ.

    A key is reported as added, removed, or changed if its set of (name, job, company) tuples differs; duplicate counts
    are ignored. The first run compares against the feed table, and later runs against the previous run's snapshot.
    """
    store = Store(spark, folder)
    old_snapshot = snapshot(
        spark, store.path_of(FEED), lambda: read_table(spark, data_dir, "feed_people")
    )
    return diff_snapshots(
        old_snapshot, ingest_feed(read_table(spark, data_dir, "feed_pages"), store)
    )


SNAPSHOT_DIFFERENCES_SQL = f"""
WITH {PAGE_RECORDS_CTE},
stale AS (
    SELECT emd5, count(*) AS n, list_sort(list(DISTINCT [name, job, company])) AS held FROM feed_people GROUP BY emd5
),
fresh AS (
    SELECT emd5, count(*) AS n, list_sort(list(DISTINCT [name, job, company])) AS held FROM page_records GROUP BY emd5
)
SELECT emd5, CASE WHEN stale.n IS NULL THEN 'added' WHEN fresh.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(stale.n, 0) AS old_rows, coalesce(fresh.n, 0) AS new_rows
FROM stale FULL JOIN fresh USING (emd5)
WHERE emd5 IS NOT NULL AND stale.held IS DISTINCT FROM fresh.held
"""


def feed_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw response against its declared row count and detect retries.

    Returns one row per page. ``status`` is the first applicable of not_json, no_rows, undeclared, count_mismatch and
    ok. For a duplicate page, ``repeat_of`` is the lowest page ID with the same payload.
    """
    return audit_pages(read_table(spark, data_dir, "feed_pages"))


PAGE_AUDIT_SQL = f"""
WITH {PAGE_RECORDS_CTE},
counted AS (
    SELECT page_id, len(elements) AS n_rows,
           CASE WHEN json_type(body, '$.num_rows') LIKE '%BIGINT' THEN try_cast(body ->> 'num_rows' AS BIGINT) END
               AS n_declared
    FROM readable_pages
)
SELECT page_id,
       CASE WHEN json_valid(payload) IS NOT TRUE THEN 'not_json' WHEN n_rows IS NULL THEN 'no_rows'
            WHEN n_declared IS NULL THEN 'undeclared' WHEN n_declared <> n_rows THEN 'count_mismatch'
            ELSE 'ok' END AS status,
       n_rows, n_declared,
       CASE WHEN payload IS NOT NULL THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS repeat_of
FROM feed_pages LEFT JOIN counted USING (page_id)
"""


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields present in the responses to detect schema drift, such as unexpected or missing fields.

    Returns one row per expected or observed field name, with the first and last fetch time at which it appeared.
    """
    return count_fields(read_table(spark, data_dir, "feed_pages"))


FIELD_COUNTS_SQL = f"""
WITH {PAGE_RECORDS_CTE},
carried AS (
    SELECT fetched_at, unnest(list_distinct(json_keys(element))) AS field
    FROM (SELECT fetched_at, unnest(elements) AS element FROM readable_pages)
),
expected AS (SELECT unnest(['address', 'birthdate', 'company', 'emd5', 'id', 'job', 'name', 'sex']) AS field)
SELECT field, count(expected.field) > 0 AS in_schema, count(fetched_at) AS rows_with,
       (SELECT count(*) FROM page_records) - rows_with AS rows_without,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM carried FULL JOIN expected USING (field) GROUP BY 1
"""
