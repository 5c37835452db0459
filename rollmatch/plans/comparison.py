"""Attribute-level comparison of matched records across the two sources."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import comparison
from rollmatch.plans.shared_sql import BOTH_SOURCES_CTE
from rollmatch.sources.dataset import read_sources
from rollmatch.sources.tables import Store


def attribute_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched record pairs with equal, different or missing values for each shared attribute.

    Returns one row each for name, job, company and birthdate. ``agreeing_percent`` is the percentage of matched keys
    with at least one agreeing pair.
    """
    return comparison.compute_attribute_agreement(*read_sources(spark, data_dir))


ATTRIBUTE_AGREEMENT_SQL = """
WITH compared AS (
    SELECT emd5, unnest(['name', 'job', 'company', 'birthdate']) AS attribute,
           unnest([f.name = r.name, f.job = r.job, f.company = r.company, f.birthdate = r.birthdate::VARCHAR]) AS agrees
    FROM feed_people f JOIN roster r USING (emd5)
)
SELECT attribute, count(*) FILTER (agrees) AS equal_pairs, count(*) FILTER (NOT agrees) AS different_pairs,
       count(emd5) FILTER (agrees IS NULL) AS missing_pairs, count(DISTINCT emd5) FILTER (agrees) AS agreeing_keys,
       agreeing_keys / nullif(count(DISTINCT emd5), 0) * 100 AS agreeing_percent
FROM (VALUES ('name'), ('job'), ('company'), ('birthdate')) wanted(attribute) LEFT JOIN compared USING (attribute)
GROUP BY attribute
"""


def cosmetic_job_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real job changes from case or whitespace differences and typos for each matched person.

    ``verdict`` classifies the person's closest pair of titles as identical, cosmetic, typo (edit distance up to 2) or
    different. It is unknown if either source has no title.
    """
    return comparison.classify_job_differences(*read_sources(spark, data_dir))


def employment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reconciliation breaks: positions of matched people whose row counts differ between the sources.

    Returns one row per key, job and company, using null-safe comparison. ``kind`` is missing_in_feed,
    missing_in_roster or count_differs.
    """
    return comparison.find_position_mismatches(*read_sources(spark, data_dir))


POSITION_MISMATCHES_SQL = f"""
WITH {BOTH_SOURCES_CTE}
SELECT emd5, job, company,
       count(*) FILTER (side = 'feed') AS feed_rows, count(*) FILTER (side = 'roster') AS roster_rows,
       CASE WHEN roster_rows = 0 THEN 'missing_in_roster' WHEN feed_rows = 0 THEN 'missing_in_feed'
            ELSE 'count_differs' END AS kind
FROM both_sources SEMI JOIN feed_people USING (emd5) SEMI JOIN roster USING (emd5)
GROUP BY emd5, job, company HAVING feed_rows <> roster_rows
"""


def master_people(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge both sources into one golden record per key and save the result.

    The most recently updated roster row takes precedence. The feed supplies the address and is the fallback for a
    missing name or position. Job and company always come from the same row, whose source is given in ``post_source``.
    """
    return Store(spark, folder).save(
        "people", comparison.build_golden_records(*read_sources(spark, data_dir))
    )


GOLDEN_RECORDS_SQL = """
WITH r AS (FROM roster QUALIFY row_number() OVER (PARTITION BY emd5 ORDER BY updated_at DESC, row_id DESC) = 1),
f AS (FROM feed_people QUALIFY row_number() OVER (PARTITION BY emd5 ORDER BY id, name, job, company, address) = 1)
SELECT emd5, presence, name, if(from_feed, feed_job, job) AS job, if(from_feed, feed_company, company) AS company,
       if(from_feed, 'feed', 'roster') AS post_source, address
FROM (
    SELECT emd5, coalesce(r.name, f.name) AS name, r.job, r.company, f.job AS feed_job, f.company AS feed_company,
           CASE WHEN r.emd5 IS NULL THEN 'feed_only' WHEN f.emd5 IS NULL THEN 'roster_only' ELSE 'both' END AS presence,
           r.emd5 IS NULL OR (r.job IS NULL AND f.job IS NOT NULL) AS from_feed, address
    FROM r FULL JOIN f USING (emd5)
)
WHERE emd5 IS NOT NULL
"""
