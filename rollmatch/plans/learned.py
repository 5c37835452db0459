"""Jobs that train models on the source data or on clerical review labels."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.learning import matcher, occupations
from rollmatch.learning.agreement import estimate_agreement_weights
from rollmatch.learning.aliases import resolve_companies
from rollmatch.learning.change_risk import score_change_risk
from rollmatch.skew.joins import lookup_join
from rollmatch.sources.dataset import read_sources, read_table
from rollmatch.sources.tables import Store
from rollmatch.workspace import run_concurrently


def agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, without labels, the true match rate among key matches and each field's agreement probabilities.

    Returns one row per shared field. The more ``agree_if_same`` exceeds ``agree_if_other``, the stronger the evidence
    that agreement on that field provides.
    """
    return estimate_agreement_weights(*read_sources(spark, data_dir))


def learned_pair_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a record-pair match classifier on clerical review labels and score every reviewed pair.

    Returns one row per review for which both records exist. ``score`` uses only name, birthdate, job and company.
    20% of the reviews are ``held_out``; the model and its holdout metrics are saved.
    """
    reviews = read_table(spark, data_dir, "link_reviews")
    return matcher.score_reviews(
        reviews, *read_sources(spark, data_dir), Store(spark, folder)
    )


def learned_link_unmatched(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the trained matcher to the full sources to link roster rows to feed records that the join key misses.

    Returns at most one row per roster row: the highest-scoring feed record with a different or missing key, provided
    its ``score`` is at least 0.5. The model and the links are saved.
    """
    reviews = read_table(spark, data_dir, "link_reviews")
    return matcher.propose_links(
        reviews, *read_sources(spark, data_dir), Store(spark, folder)
    )


def learned_job_change_risk(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model to predict job title mismatches with the roster, and score every feed key, matched or not.

    Returns one row per feed key. ``risk`` uses only features from the feed, and ``job_differs`` is the label where
    known. The model and its metrics on the ``held_out`` keys are saved.
    """
    return score_change_risk(*read_sources(spark, data_dir), Store(spark, folder))


def learned_job_title_groups(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group job titles into occupations and return one row per title with its occupation's change rates.

    ``different_job_percent`` compares raw titles, and ``different_occupation_percent`` compares their occupations.
    """
    feed, roster = read_sources(spark, data_dir)
    titles, job_counts = run_concurrently(
        spark,
        lambda: Store(spark, folder).save(
            "occupations", occupations.learn_occupations(feed, roster)
        ),
        lambda: occupations.count_matched_jobs(feed, roster),
    )
    title_rates = lookup_join(
        titles,
        occupations.change_rate_by_occupation(job_counts, titles),
        ["occupation"],
        "left",
    )
    return title_rates.fillna(
        0, ["matched_keys", "same_job_keys", "same_occupation_keys"]
    )


def learned_company_aliases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a mapping from each misspelled, abbreviated or renamed employer to its canonical company.

    Returns one row per spelling with at least one token, with its ``reason`` and ``confidence``. Candidate aliases
    come from name similarity and are confirmed by the people the two names share across the sources.
    """
    return Store(spark, folder).save(
        "aliases", resolve_companies(*read_sources(spark, data_dir))
    )
