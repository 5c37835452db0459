"""Reconciliation breakdowns by job title, employer and cohort."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import breakdowns
from rollmatch.plans.shared_sql import BOTH_SOURCES_CTE
from rollmatch.sources.dataset import read_sources


def job_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched people by feed job title and roster job title to show which job changes are common.

    Returns one row per title pair, including identical titles. A person with multiple titles is counted in every
    combination, and the shares for each feed title sum to 1.
    """
    return breakdowns.job_transition_shares(*read_sources(spark, data_dir))


JOB_TRANSITIONS_SQL = """
SELECT *, n_keys / sum(n_keys) OVER (PARTITION BY feed_job) AS share
FROM (SELECT f.job AS feed_job, r.job AS roster_job, count(DISTINCT emd5) AS n_keys
      FROM feed_people f JOIN roster r USING (emd5) WHERE f.job IS NOT NULL AND r.job IS NOT NULL GROUP BY ALL)
"""


def company_net_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched people each employer retained, lost and gained between the feed and the roster.

    Returns one row per employer. The feed is treated as the earlier state and the roster as the later one. Only
    people with an employer in both sources are counted.
    """
    return breakdowns.net_moves(*read_sources(spark, data_dir))


NET_MOVES_SQL = f"""
WITH {BOTH_SOURCES_CTE},
employed AS (
    SELECT * FROM both_sources WHERE emd5 IS NOT NULL AND company IS NOT NULL
    QUALIFY count(DISTINCT side) OVER (PARTITION BY emd5) = 2
)
SELECT company, count(*) FILTER (len(sides) = 2) AS n_stayed, count(*) FILTER (sides = ['feed']) AS n_left,
       count(*) FILTER (sides = ['roster']) AS n_joined, n_joined - n_left AS net
FROM (SELECT emd5, company, list(DISTINCT side) AS sides FROM employed GROUP BY ALL) GROUP BY company
"""


def company_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employers by PageRank over the graph of matched people's moves between them.

    Returns one row per employer with at least one inbound or outbound move. ``score`` is the PageRank after 20
    iterations with a damping factor of 0.85, and sums to 1.
    """
    return breakdowns.rank_employers(*read_sources(spark, data_dir))


def reconcile_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed coverage and the job title mismatch rate for each roster employer.

    Rows with a null company form their own group. A person with multiple employers is counted under each.
    """
    return breakdowns.by_company(*read_sources(spark, data_dir))


BY_COMPANY_SQL = """
SELECT r.company, count(DISTINCT r.emd5) AS n_keys, count(DISTINCT f.emd5) AS matched_keys,
       count(DISTINCT r.emd5) FILTER (f.job = r.job) AS same_job_keys,
       (matched_keys - same_job_keys) / nullif(matched_keys, 0) * 100 AS different_job_percent
FROM roster r LEFT JOIN feed_people f ON f.emd5 = r.emd5 WHERE r.emd5 IS NOT NULL GROUP BY r.company
"""


def reconcile_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap and job agreement by the feed's sex and birth decade to show gaps in roster coverage.

    Subtotal rows are labeled ``all``. A person with conflicting records falls into multiple cohorts, but is counted
    at most once per row. Birthdates that are not valid ISO dates after 1900-01-01 are grouped as unknown.
    """
    return breakdowns.by_cohort(*read_sources(spark, data_dir))


BY_COHORT_SQL = """
WITH f AS (
    SELECT emd5, job, CASE WHEN upper(sex) IN ('F', 'M') THEN upper(sex) ELSE 'other' END AS sex,
           CASE WHEN length(birthdate) = 10 AND try_cast(birthdate AS DATE)::VARCHAR = birthdate
                 AND birthdate > '1900-01-01' THEN birthdate[:3] || '0' ELSE 'unknown' END AS born
    FROM feed_people WHERE emd5 IS NOT NULL
)
SELECT coalesce(sex, 'all') AS sex_group, coalesce(born, 'all') AS decade, count(DISTINCT f.emd5) AS n_keys,
       count(DISTINCT r.emd5) AS matched_keys, count(DISTINCT f.emd5) FILTER (f.job = r.job) AS same_job_keys
FROM f LEFT JOIN roster r ON f.emd5 = r.emd5 GROUP BY CUBE (sex, born) HAVING n_keys > 0
"""


def job_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the job title distributions of the two sources to find over-represented titles.

    Returns one row per title, counting both matched and unmatched people. A ``share_ratio`` above 1 means the title
    has a larger share in the roster.
    """
    return breakdowns.job_mix(*read_sources(spark, data_dir))


JOB_MIX_SQL = f"""
WITH {BOTH_SOURCES_CTE}
SELECT *, feed_keys / nullif(sum(feed_keys) OVER (), 0) AS feed_share,
       roster_keys / nullif(sum(roster_keys) OVER (), 0) AS roster_share,
       roster_share / nullif(feed_share, 0) AS share_ratio
FROM (SELECT job, count(DISTINCT emd5) FILTER (side = 'feed') AS feed_keys,
             count(DISTINCT emd5) FILTER (side = 'roster') AS roster_keys
      FROM both_sources WHERE emd5 IS NOT NULL AND job IS NOT NULL GROUP BY job)
"""
