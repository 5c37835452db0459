"""Predict the probability that a person's job title differs between feed and roster, training on matched people."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lower,
    split,
    substr,
    trim,
    when,
    year,
)

from rollmatch.frames import filter_not_null
from rollmatch.functions.dates import lenient_birthdate
from rollmatch.functions.text import plain_words
from rollmatch.learning.classifier import Classifier, report_holdout_metrics
from rollmatch.operators.overlap import compute_job_outcomes
from rollmatch.operators.tallies import is_in_source
from rollmatch.schema import FEED, KEY
from rollmatch.skew.joins import lookup_join
from rollmatch.sources.tables import Store
from rollmatch.workspace import materialize

NUM_HASHED_FEATURES = 1 << 12
REGULARIZATION = 0.05

AGE_BANDS = (5, 20)
"""Bucket widths in years. The wide buckets let the model generalize across neighboring narrow ones."""


def is_held_out() -> Column:
    """Return whether a key is in the holdout set: those ending in 0, 1 or 2, about a fifth of all hashes."""
    return col(KEY).substr(-1, 1).isin("0", "1", "2")


def score_change_risk(feed: DataFrame, roster: DataFrame, store: Store) -> DataFrame:
    """Return the observed ``job_differs`` outcome, ``held_out`` flag and predicted ``risk`` for each feed key.

    The model is trained on individual feed rows, weighted so that each key counts once. A key's risk is the mean over
    its rows, so they never need to be collected together. The model and its holdout metrics are saved in ``store``.
    """
    outcomes = (
        compute_job_outcomes(feed, roster)
        .where(is_in_source(FEED))
        .select(
            KEY, when(col("jobs_known"), ~col("same_job")).alias("label"), "feed_rows"
        )
    )
    feed_with_labels = lookup_join(
        filter_not_null(feed, KEY).select(KEY, "job", "birthdate", "sex"),
        outcomes,
        [KEY],
    )
    weight = (1 / col("feed_rows")).alias("weight")
    examples = materialize(
        _with_features(feed_with_labels).select(KEY, "label", "features", weight)
    )
    model = Classifier.train(examples.where(~is_held_out()), store, REGULARIZATION)
    risk_scores = materialize(
        model.score(examples, "risk")
        .groupBy(KEY, "label")
        .agg(avg("risk").alias("risk"))
    )
    report_holdout_metrics(risk_scores.where(is_held_out()), "risk", store)
    return risk_scores.select(
        KEY, col("label").alias("job_differs"), is_held_out().alias("held_out"), "risk"
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed ``features`` from title words, data quality flags, age buckets, sex and a duplicate-key flag."""
    job = col("job")
    birth_year = col("birth_year")
    flags = {
        "#no birthdate": birth_year.isNull(),
        "#several rows": col("feed_rows") > 1,
        "#odd case": substr(job, lit(2)) != lower(substr(job, lit(2))),
        "#odd marks": (job != trim(job))
        | job.contains("  ")
        | job.rlike(r'[\t\r\n"\\]'),
    }
    categorical_terms = array(
        concat(lit("#sex "), "sex"),
        *(
            concat(lit(f"#born {years} "), floor(birth_year / years))
            for years in AGE_BANDS
        ),
        *(when(flag, name) for name, flag in flags.items()),
    )
    terms = array_union(
        split(coalesce(plain_words(job), lit("")), " "),
        array_compact(categorical_terms),
    )
    terms_df = df.withColumn(
        "birth_year", year(lenient_birthdate(col("birthdate")))
    ).withColumn("terms", terms)
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(terms_df)
