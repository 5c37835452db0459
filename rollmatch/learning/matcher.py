"""Record linkage model trained on clerical reviews of whether a feed record and a roster row are the same person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from rollmatch.frames import filter_not_null, keep_latest_per_key
from rollmatch.learning.blocking import generate_candidate_pairs, attributes_hash
from rollmatch.learning.classifier import Classifier, report_holdout_metrics
from rollmatch.learning.person_features import (
    with_pair_features,
    with_person_attributes,
)
from rollmatch.schema import FEED, KEY, ROSTER, SHARED_ATTRIBUTES
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources.tables import Store
from rollmatch.workspace import materialize, run_concurrently, short_lived_steps

REGULARIZATION = 0.002
LINK_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Hold out a fifth of the roster rows with all their reviews, so no pair leaks between training and holdout."""
    return col("row_id") % 5 == 0


def score_reviews(
    reviews: DataFrame, feed: DataFrame, roster: DataFrame, store: Store
) -> DataFrame:
    """Train a matcher and score every reviewed pair. The model and its holdout metrics are saved in ``store``."""
    examples = _build_training_examples(reviews, feed, roster)
    scored = _train_matcher(examples, store).score(examples, "score")
    report_holdout_metrics(scored.where("held_out"), "score", store)
    return scored.select("review_id", "held_out", "score")


def propose_links(
    reviews: DataFrame, feed: DataFrame, roster: DataFrame, store: Store
) -> DataFrame:
    """Train a matcher and find links across the full feed and roster. The model and links are saved in ``store``."""
    with short_lived_steps(store.spark):
        roster_rows = materialize(with_person_attributes(roster, ROSTER, "row_id", KEY))
        matcher, pairs = run_concurrently(
            store.spark,
            lambda: _train_matcher(
                _build_training_examples(reviews.where(~is_held_out()), feed, roster),
                store,
            ),
            lambda: build_candidate_features(feed, roster_rows),
        )
        return store.save(
            "links",
            select_best_links(
                matcher, pairs if matcher.model else pairs.limit(0), roster_rows
            ),
        )


def build_candidate_features(feed: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Compute ``features`` for each distinct ``roster`` attribute struct and its candidate feed ``records``.

    Feed records with identical attributes are represented by the two with the lowest and highest key. If any record
    in the group has a different key from a given roster row, then so does one of these two.
    """
    feed_record = struct(col(KEY).alias("feed_key"), "feed_id")
    feed_groups = with_person_attributes(
        filter_not_null(feed, "id"), FEED, col("id").alias("feed_id"), KEY
    ).groupBy(FEED)
    distinct_feed = feed_groups.agg(
        array_distinct(array(F.min(feed_record), F.max(feed_record))).alias("records")
    )
    distinct_feed = materialize(distinct_feed.select("*", attributes_hash(FEED)))
    distinct_roster = materialize(
        roster_rows.select(ROSTER).distinct().select("*", attributes_hash(ROSTER))
    )
    candidates = materialize(generate_candidate_pairs(distinct_feed, distinct_roster))
    pairs = lookup_join(candidates, distinct_feed, ["feed_hash"])
    pairs = lookup_join(
        pairs,
        distinct_roster,
        ["roster_hash"],
        hot=find_hot_keys(candidates, ["roster_hash"]),
    )
    return with_pair_features(pairs).select(ROSTER, "records", "features")


def select_best_links(
    matcher: Classifier, pairs: DataFrame, roster_rows: DataFrame
) -> DataFrame:
    """Link each roster row to its top-scoring candidate with a different key, if the score meets the threshold.

    ``pairs`` is the output of :func:`build_candidate_features`.
    """
    matches = matcher.score(pairs, "score").where(col("score") >= LINK_THRESHOLD)
    matches = matches.select(ROSTER, "score", inline("records"))
    # A row's own key excludes at most one of the top two keys, so two are enough for all rows with these attributes.
    rank = row_number().over(
        Window.partitionBy(ROSTER).orderBy(desc("score"), desc("feed_id"), "feed_key")
    )
    best_per_key = keep_latest_per_key(
        matches, [ROSTER, "feed_key"], ["score", "feed_id"]
    )
    top_matches = lookup_join(
        roster_rows,
        best_per_key.withColumn("place", rank).where("place <= 2"),
        [ROSTER],
    )
    links = top_matches.where(coalesce(col("feed_key") != col(KEY), lit(True))).select(
        "row_id", "feed_id", "score"
    )
    return keep_latest_per_key(links, ["row_id"], ["score", "feed_id"])


def _build_training_examples(
    reviews: DataFrame, feed: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute ``features`` for reviews where both records exist, deduplicating feed rows by id deterministically."""
    feed_records = feed.select(col("id").alias("feed_id"), *SHARED_ATTRIBUTES)
    feed_records = keep_latest_per_key(
        Prefilter.of(reviews, "feed_id").near(feed_records),
        ["feed_id"],
        SHARED_ATTRIBUTES,
    )
    roster_rows = Prefilter.of(reviews, "row_id").near(
        roster.select("row_id", *SHARED_ATTRIBUTES)
    )
    pairs = lookup_join(
        reviews, with_person_attributes(feed_records, FEED, "feed_id"), ["feed_id"]
    )
    pairs = lookup_join(
        pairs,
        with_person_attributes(roster_rows, ROSTER, "row_id"),
        ["row_id"],
        hot=find_hot_keys(reviews, ["row_id"]),
    )
    examples = with_pair_features(pairs).withColumns(
        {"held_out": is_held_out(), "label": col("same_person")}
    )
    return materialize(examples.select("review_id", "held_out", "label", "features"))


def _train_matcher(examples: DataFrame, store: Store) -> Classifier:
    return Classifier.train(examples.where(~col("held_out")), store, REGULARIZATION)
