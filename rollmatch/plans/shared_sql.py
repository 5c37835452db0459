"""DuckDB CTEs and expressions shared by the SQL queries of several jobs."""

PAGE_RECORDS_CTE = """
readable_pages AS (
    SELECT page_id, fetched_at, body, json_extract(body, '$.rows[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_pages)
    WHERE json_type(body, '$.rows') = 'ARRAY'
      AND len(list_filter(json_type(body, '$.rows[*]'), lambda kind: kind <> 'OBJECT')) = 0
),
page_records AS (
    SELECT page_id, fetched_at, row_no::INT AS row_no,
           element ->> 'address' AS address, element ->> 'birthdate' AS birthdate, element ->> 'company' AS company,
           element ->> 'emd5' AS emd5, element ->> 'id' AS id, element ->> 'job' AS job,
           element ->> 'name' AS name, element ->> 'sex' AS sex
    FROM (SELECT page_id, fetched_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS row_no
          FROM readable_pages)
)"""

BOTH_SOURCES_CTE = """
both_sources AS (
    SELECT 'feed' AS side, emd5, name, job, company, birthdate FROM feed_people
    UNION ALL
    SELECT 'roster', emd5, name, job, company, birthdate::VARCHAR FROM roster
)"""

CLEAN_KEY_EXPR = r"translate(trim(emd5, e' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CURRENT_ROSTER_CTE = """
roster_after AS (
    SELECT * FROM roster WHERE row_id NOT IN (SELECT row_id FROM roster_changes)
    UNION ALL
    SELECT row_id, emd5, name, job, company, birthdate, changed_at
    FROM roster_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'D'
)"""

OVERLAP_REPORT_CTE = """
report AS (
    SELECT *, (both_keys - same_job_pairs) / nullif(both_keys, 0) * 100 AS different_job_percent
    FROM (SELECT count(DISTINCT f.emd5) FILTER (r.emd5 IS NOT NULL) AS both_keys,
                 count(DISTINCT f.emd5) FILTER (r.emd5 IS NULL) AS feed_only_keys,
                 count(DISTINCT r.emd5) FILTER (f.emd5 IS NULL) AS roster_only_keys,
                 count(*) FILTER (f.job = r.job) AS same_job_pairs
          FROM feed f FULL JOIN roster r ON f.emd5 = r.emd5)
)"""
"""Requires a CTE named ``feed``."""

JSON_PROFILES_CTE = """
json_profiles AS (
    SELECT emd5,
           '[' || coalesce(string_agg(token, ',' ORDER BY job, company) FILTER (side = 'feed'), '') || ']' AS feed_json,
           '[' || coalesce(string_agg(token, ',' ORDER BY job, company) FILTER (side = 'roster'), '') || ']'
               AS roster_json
    FROM (SELECT *, '{' || to_json(job) || ':' || to_json(company) || '}' AS token FROM posts WHERE emd5 IS NOT NULL)
    GROUP BY emd5
    HAVING count(DISTINCT side) = 2
)"""
"""Requires a CTE named ``posts`` with the columns side, emd5, job and company."""
