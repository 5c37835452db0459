"""Similarity features for a feed record and a roster row, based only on name, birthdate, job and company."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    datediff,
    levenshtein,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
)

from rollmatch.functions.dates import lenient_birthdate
from rollmatch.functions.text import null_if_empty, plain_words, strip_legal_suffix
from rollmatch.schema import FEED, ROSTER, PLACEHOLDER_NAME

PERSON_ATTRIBUTES = ("given", "family", "birthdate", "job", "company")
MAX_TYPO_EDITS = 2

_TEXT_COLUMNS = ("name", "job", "company")


def with_person_attributes(
    df: DataFrame, side: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols`` and a struct of the normalized :data:`PERSON_ATTRIBUTES`, named after ``side``.

    Unknown attributes are null.
    """
    name = col("name")
    reordered_name = when(
        name.contains(","), regexp_replace(name, r"(?s)\A([^,]*),(.*)\z", "$2 $1")
    ).otherwise(name)
    # Normalize text in a separate projection, so expressions that reference a column twice do not recompute it.
    normalized = df.withColumn("name", reordered_name).withColumns(
        {column: plain_words(column) for column in _TEXT_COLUMNS}
    )
    valid_name = when(~name.isin("", PLACEHOLDER_NAME.lower()), name)
    attributes = struct(
        substring_index(valid_name, " ", 1).alias("given"),
        substring_index(valid_name, " ", -1).alias("family"),
        lenient_birthdate(col("birthdate")).alias("birthdate"),
        null_if_empty("job").alias("job"),
        null_if_empty(strip_legal_suffix(col("company"))).alias("company"),
    )
    return normalized.select(*passthrough_cols, attributes.alias(side))


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` vector comparing the feed and roster structs from :func:`with_person_attributes`."""
    feed, roster = col(FEED), col(ROSTER)
    exact_matches = [feed[attr] == roster[attr] for attr in PERSON_ATTRIBUTES]
    missing_flags = [is_equal.isNull() for is_equal in exact_matches]
    fuzzy_matches = [
        levenshtein(feed[attr], roster[attr], MAX_TYPO_EDITS) >= 0
        for attr in ("given", "family", "job", "company")
    ]
    initial_matches = (feed.given == roster.given.substr(1, 1)) | (
        roster.given == feed.given.substr(1, 1)
    )
    birthdate_off_by_one = F.abs(datediff(feed.birthdate, roster.birthdate)).isin(
        1, 365, 366
    )
    job_words = split(feed.job, " "), split(roster.job, " ")
    job_jaccard = array_size(array_intersect(*job_words)) / array_size(
        array_union(*job_words)
    )
    feature_cols = (
        *exact_matches,
        *missing_flags,
        *fuzzy_matches,
        initial_matches,
        birthdate_off_by_one,
        job_jaccard,
    )
    features = array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in feature_cols))
    )
    return pairs.withColumn("features", features)
