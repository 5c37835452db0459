"""Data quality audits and cleansing jobs for the two sources."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import quality
from rollmatch.plans.shared_sql import BOTH_SOURCES_CTE, CLEAN_KEY_EXPR
from rollmatch.schema import KEY
from rollmatch.sources.dataset import read_sources, read_table
from rollmatch.sources.tables import Store


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of both sources: missing values, cardinality, maximum length and most frequent value.

    Returns one row per source and column. Counts are exact, and nulls and empty strings are counted separately.
    """
    return quality.profile_columns(*read_sources(spark, data_dir))


COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT 'feed' AS side, * FROM feed_people UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'roster', * FROM (SELECT emd5, name, job, company FROM roster)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
wanted AS (
    SELECT 'feed' AS side,
           unnest(['address', 'birthdate', 'company', 'emd5', 'id', 'job', 'name', 'sex']) AS column_name
    UNION ALL
    SELECT 'roster', unnest(['emd5', 'name', 'job', 'company'])
)
SELECT side, column_name, count(n) AS n_rows, count(n) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n), 0) AS top_rows
FROM wanted LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY side, column_name, value) AS n FROM cells)
     USING (side, column_name)
GROUP BY side, column_name
"""


def key_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's keys by format, along with how many of them match the other source.

    Returns one row per source and format: missing, blank, valid, repairable (by trimming and lowercasing), too_long
    (for the profile table) or otherwise malformed.
    """
    return quality.audit_key_formats(*read_sources(spark, data_dir))


KEY_FORMATS_SQL = rf"""
WITH {BOTH_SOURCES_CTE}
SELECT side,
       CASE WHEN emd5 IS NULL THEN 'missing' WHEN regexp_full_match(emd5, '[ \t\r\n]*') THEN 'blank'
            WHEN regexp_full_match(emd5, '[0-9a-f]{{32}}') THEN 'valid'
            WHEN regexp_full_match(emd5, '[ \t\r\n]*[0-9a-fA-F]{{32}}[ \t\r\n]*') THEN 'repairable'
            WHEN length(emd5) > 50 THEN 'too_long' ELSE 'malformed' END AS key_format,
       count(*) AS n_rows, count(DISTINCT emd5) AS n_keys, count(DISTINCT emd5) FILTER (n_sides = 2) AS matched_keys
FROM (SELECT *, count(DISTINCT side) OVER (PARTITION BY emd5) AS n_sides FROM both_sources)
GROUP BY ALL
"""


def feed_row_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantine tables, and return the quarantined rows with their validation errors.

    ``problems`` lists every failed check: bad_key, bad_id, reused_id, bad_birthdate, no_job or no_company. Rows are
    not repaired, and each feed row is written to exactly one of the two tables.
    """
    store = Store(spark, folder)
    quarantine = store.table("quarantined_rows")
    quality.split_by_validity(
        read_table(spark, data_dir, "feed_people"),
        store.table("usable_rows"),
        quarantine,
    )
    return quarantine.read().select(
        "id", KEY, "birthdate", "job", "company", "problems"
    )


FEED_VALIDATION_ERRORS_SQL = """
WITH reused AS (SELECT id FROM (SELECT DISTINCT * FROM feed_people) GROUP BY id HAVING count(*) > 1)
SELECT id, emd5, birthdate, job, company, concat_ws(',',
    CASE WHEN regexp_full_match(emd5, '[0-9a-f]{32}') IS NOT TRUE THEN 'bad_key' END,
    CASE WHEN regexp_full_match(id, '[0-9]+') IS NOT TRUE THEN 'bad_id' END,
    CASE WHEN reused.id IS NOT NULL THEN 'reused_id' END,
    CASE WHEN birthdate IS NOT NULL
          AND (length(birthdate) = 10 AND try_cast(birthdate AS DATE)::VARCHAR = birthdate) IS NOT TRUE
         THEN 'bad_birthdate' END,
    CASE WHEN coalesce(job, '') = '' THEN 'no_job' END,
    CASE WHEN coalesce(company, '') = '' THEN 'no_company' END) AS problems
FROM feed_people LEFT JOIN reused USING (id) WHERE problems <> ''
"""


def feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed records on key, name, job and company to reduce join fan-out.

    Keeps the record with the lexicographically smallest id in each group and adds the group size as ``n_copies``.
    Records with a null key are never deduplicated.
    """
    return quality.deduplicate_feed(read_table(spark, data_dir, "feed_people"))


DEDUPLICATED_FEED_SQL = """
SELECT *, CASE WHEN emd5 IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY emd5, name, job, company) END AS n_copies
FROM feed_people
QUALIFY emd5 IS NULL
     OR row_number() OVER (PARTITION BY emd5, name, job, company ORDER BY id, birthdate, address, sex) = 1
"""


def shared_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys associated with more than one name, whose matches are therefore unreliable.

    Returns one row per conflicting key across both sources. Names are normalized for case and whitespace.
    """
    return quality.find_keys_with_multiple_names(*read_sources(spark, data_dir))


SHARED_KEYS_SQL = rf"""
WITH {BOTH_SOURCES_CTE},
named AS (
    SELECT emd5, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS cleaned, count(*) AS n
    FROM both_sources WHERE emd5 IS NOT NULL AND cleaned <> '' GROUP BY ALL
)
SELECT emd5, sum(n)::BIGINT AS n_rows, count(*) AS n_names, first(cleaned ORDER BY n DESC, cleaned) AS top_name,
       max(n) AS top_name_rows
FROM named GROUP BY emd5 HAVING n_names > 1
"""


def normalized_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches that an exact join misses because of uppercase or whitespace-padded keys.

    Returns one row per normalized key that gains matched rows. ``matched_before`` indicates whether any of its raw
    variants already matched.
    """
    return quality.count_matches_gained_by_cleaning(*read_sources(spark, data_dir))


GAINED_MATCHES_SQL = f"""
WITH {BOTH_SOURCES_CTE},
cleaned AS (SELECT side, emd5, {CLEAN_KEY_EXPR} AS clean_key FROM both_sources WHERE clean_key <> ''),
marked AS (
    SELECT *, count(DISTINCT side) OVER (PARTITION BY emd5) = 2 AS matched,
              count(DISTINCT side) OVER (PARTITION BY clean_key) = 2 AND NOT matched AS gained
    FROM cleaned
)
SELECT clean_key, count(*) FILTER (gained AND side = 'feed') AS feed_rows_gained,
       count(*) FILTER (gained AND side = 'roster') AS roster_rows_gained, bool_or(matched) AS matched_before
FROM marked GROUP BY clean_key HAVING bool_or(gained)
"""


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer's spelling variants across both sources to a canonical spelling.

    Returns one row per spelling. Spellings are grouped by their tokens, ignoring case and a trailing legal suffix, and
    the most frequent one is canonical. For typos, see ``learned_company_aliases``.
    """
    return quality.map_canonical_spellings(*read_sources(spark, data_dir))


CANONICAL_SPELLINGS_SQL = rf"""
WITH {BOTH_SOURCES_CTE},
spellings AS (
    SELECT company, count(*) AS n_rows,
           [lower(word) FOR word IN regexp_extract_all(company, '[\pL\p{{Nd}}]+')] AS words,
           len(words) > 1 AND words[-1] IN ('ltd', 'inc', 'llc', 'plc', 'co') AS has_legal_form,
           array_to_string(CASE WHEN has_legal_form THEN words[:-2] ELSE words END, ' ') AS base_name
    FROM both_sources GROUP BY company
)
SELECT company, base_name, first(company) OVER (PARTITION BY base_name ORDER BY n_rows DESC, company) AS preferred,
       n_rows, count(*) OVER (PARTITION BY base_name) AS n_spellings
FROM spellings WHERE len(words) > 0
"""
