"""Record linkage by name and birthdate for records that do not match on the join key."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import linking
from rollmatch.plans.shared_sql import BOTH_SOURCES_CTE, CLEAN_KEY_EXPR
from rollmatch.sources.dataset import read_sources

_CLEANED_NAMES_CTE = r"""
f AS (SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS cleaned FROM feed_people),
r AS (SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS cleaned FROM roster)"""


def name_birthdate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link roster rows with a missing or different key to the unique feed key with the same name and birthdate.

    Returns one row per linked roster row. Names are normalized for case and whitespace. Placeholder names and dates
    are excluded, as are ambiguous identities shared by multiple feed keys.
    """
    return linking.find_exact_identity_links(*read_sources(spark, data_dir))


IDENTITY_LINKS_SQL = f"""
WITH {_CLEANED_NAMES_CTE}
SELECT row_id, r.emd5, min(f.emd5) AS feed_emd5
FROM r JOIN f ON f.cleaned = r.cleaned AND f.birthdate = r.birthdate::VARCHAR
WHERE r.cleaned NOT IN ('', 'unknown') AND f.birthdate <> '1900-01-01'
GROUP BY row_id, r.emd5 HAVING count(DISTINCT f.emd5) = 1 AND r.emd5 IS DISTINCT FROM feed_emd5
"""


def match_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional roster rows matched by each looser rule: exact key, normalized key, name and birthdate.

    Returns one row per rule, in that order, to show which fallback pass is worth running.
    """
    return linking.compute_match_rule_yields(*read_sources(spark, data_dir))


RULE_YIELDS_SQL = f"""
WITH {_CLEANED_NAMES_CTE},
found AS (
    SELECT CASE WHEN emd5 IN (SELECT emd5 FROM f) THEN 1
                WHEN nullif({CLEAN_KEY_EXPR}, '') IN (SELECT {CLEAN_KEY_EXPR} FROM f) THEN 2
                WHEN cleaned NOT IN ('', 'unknown') AND birthdate <> DATE '1900-01-01'
                 AND EXISTS (FROM f WHERE f.cleaned = r.cleaned AND f.birthdate = r.birthdate::VARCHAR) THEN 3
           END AS first_step
    FROM r
)
SELECT step, rule, count(first_step) AS rows_found,
       sum(rows_found) OVER (ORDER BY step) / nullif((SELECT count(*) FROM roster), 0) * 100 AS found_so_far_percent
FROM (VALUES (1, 'key'), (2, 'cleaned_key'), (3, 'name_and_birthdate')) rules(step, rule)
LEFT JOIN found ON first_step = step
GROUP BY step, rule
"""


def similar_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match people across the sources on equal birthdates and a name edit distance of 1 or 2.

    Returns one row per birthdate and pair of normalized names; every qualifying pair is found. ``shares_key``
    indicates whether the pair already matches on the join key.
    """
    return linking.find_fuzzy_identity_links(*read_sources(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys into connected components to identify people who changed their email address or name.

    Returns one row per key, with its cluster's minimum key and size. Two keys are linked if they share a name and
    birthdate. A key with more than five such identities is treated as a shared mailbox and remains a singleton.
    """
    return linking.cluster_keys(*read_sources(spark, data_dir))


KEY_CLUSTERS_SQL = f"""
WITH RECURSIVE {BOTH_SOURCES_CTE},
claims AS (
    FROM (SELECT DISTINCT emd5, name, birthdate FROM both_sources
          WHERE emd5 IS NOT NULL AND name NOT IN ('', 'Unknown') AND birthdate NOT IN ('', '1900-01-01'))
    QUALIFY count(*) OVER (PARTITION BY emd5) <= 5
),
links AS (SELECT DISTINCT a.emd5 AS src, b.emd5 AS dst FROM claims a JOIN claims b USING (name, birthdate)),
reach(emd5, reached) AS (
    SELECT emd5, emd5 FROM both_sources WHERE emd5 IS NOT NULL
    UNION
    SELECT emd5, dst FROM reach JOIN links ON src = reached
)
SELECT emd5, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY emd5
"""
