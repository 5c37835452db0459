"""Cluster job titles into occupations using only the titles themselves, without a dictionary.

Each title is normalized to a set of words, ignoring case, punctuation and word order. Title frequencies are then used
to detect misspellings, abbreviations, and qualifiers (words added to a title that also occurs without them). Titles
that normalize to the same words form one occupation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from rollmatch.frames import filter_not_null
from rollmatch.functions.aggregates import most_frequent, percent
from rollmatch.functions.text import null_if_empty, plain_words
from rollmatch.operators.near_text import find_similar_pairs
from rollmatch.operators.overlap import different_job_percent
from rollmatch.operators.tallies import (
    is_in_source,
    is_in_both_sources,
    count_matched_by_key,
    pool,
    side_count_aggregates,
)
from rollmatch.schema import FEED, KEY
from rollmatch.skew.groups import with_group_totals
from rollmatch.skew.joins import lookup_join
from rollmatch.workspace import materialize

MISSPELLING_RATIO = 10
"""A word is treated as a misspelling of a similar word that is at least this many times as frequent."""

QUALIFIER_RATIO = 3
QUALIFIER_MIN_TITLES = 3
"""A word is a qualifier if at least this many of its titles, and a majority, are ``QUALIFIER_RATIO`` times as
frequent without it."""

# Text in brackets or double quotes, such as (nights) or "acting".
_ANNOTATION_PATTERN = r'\([^()]*\)|\[[^\[\]]*\]|"[^"]*"'


def learn_occupations(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Map each ``job`` title with at least one word to an ``occupation``, with its row count across both sources.

    Each occupation is named after its most frequent title.
    """
    words = coalesce(
        null_if_empty(plain_words(regexp_replace("job", _ANNOTATION_PATTERN, " "))),
        plain_words("job"),
    )
    titles = materialize(
        filter_not_null(pool(feed, roster, "job"), "job")
        .groupBy("job")
        .agg(count("*").alias("n_rows"))
        .withColumns({"title_id": xxhash64("job"), "words": words})
    ).where(col("words") != "")
    title_words = titles.select(
        "title_id", "n_rows", explode(array_distinct(split("words", " "))).alias("word")
    )

    title_words = _apply_replacements(title_words, _find_misspellings(title_words))
    title_words = _apply_replacements(title_words, _find_abbreviations(title_words))
    flagged_words = lookup_join(
        title_words, _find_qualifiers(title_words), ["word"], "left"
    )
    core_words_hash, all_words_hash = (
        bit_xor(when(condition, xxhash64("word")))
        for condition in (isnull("qualifier"), lit(True))
    )
    group_ids = flagged_words.groupBy("title_id").agg(
        coalesce(core_words_hash, all_words_hash).alias("group_id")
    )

    grouped_titles = materialize(
        titles.join(group_ids, "title_id").select("job", "n_rows", "group_id")
    )
    occupations = with_group_totals(
        grouped_titles, ["group_id"], occupation=most_frequent("job", "n_rows")
    )
    return occupations.select("job", "occupation", "n_rows")


def count_matched_jobs(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Materialize row counts per matched key and job, as input to :func:`change_rate_by_occupation`."""
    return materialize(
        count_matched_by_key(pool(feed, roster, KEY, "job"), "job").rows()
    )


def change_rate_by_occupation(
    job_counts: DataFrame, occupations: DataFrame
) -> DataFrame:
    """For each feed occupation, count the matched people and how many have the same title or the same occupation."""
    person_occupations = (
        lookup_join(filter_not_null(job_counts, "job"), occupations, ["job"])
        .groupBy(KEY, "occupation")
        .agg(*side_count_aggregates(), bool_or(is_in_both_sources()).alias("same_job"))
    )
    counts = (
        person_occupations.where(is_in_source(FEED))
        .groupBy("occupation")
        .agg(
            count("*").alias("matched_keys"),
            count_if("same_job").alias("same_job_keys"),
            count_if(is_in_both_sources()).alias("same_occupation_keys"),
        )
    )
    n_matched = col("matched_keys")
    changed_percent = percent(n_matched - col("same_occupation_keys"), n_matched).alias(
        "different_occupation_percent"
    )
    return counts.select("*", different_job_percent(), changed_percent)


def _find_misspellings(title_words: DataFrame) -> DataFrame:
    """Map rare words to a ``replacement`` spelling: within one edit if it has 4 letters, or two if it has more."""
    vocabulary = materialize(
        title_words.groupBy("word").agg(F.sum("n_rows").alias("n_rows"))
    )
    similar_pairs = find_similar_pairs(
        vocabulary, "word", lit(True), col("n_rows") >= MISSPELLING_RATIO
    )
    candidates = similar_pairs.toDF("word", "replacement", "distance").where(
        F.length("replacement") >= col("distance") + 3
    )
    return (
        candidates.join(vocabulary, "word")
        .join(vocabulary.toDF("replacement", "support"), "replacement")
        .where(col("support") >= MISSPELLING_RATIO * col("n_rows"))
        .groupBy("word")
        .agg(
            min_by(
                "replacement", struct("distance", -col("support"), "replacement")
            ).alias("replacement")
        )
    )


def _find_abbreviations(title_words: DataFrame) -> DataFrame:
    """Map each word to a longer word it could abbreviate, if that word also occurs in most of its contexts."""
    contexts = _build_word_contexts(title_words).where(col("context") != 0)
    expansions = contexts.select(
        "context",
        col("word").alias("replacement"),
        explode(_generate_short_forms(col("word"))).alias("word"),
    )
    candidates = (
        contexts.join(expansions, ["context", "word"])
        .groupBy("word", "replacement")
        .agg(count("*").alias("n"))
    )
    best = candidates.groupBy("word").agg(
        most_frequent("replacement", "n").alias("replacement"), F.max("n").alias("n")
    )
    accepted = best.join(contexts.groupBy("word").count(), "word").where(
        2 * col("n") > col("count")
    )
    return accepted.select("word", "replacement")


def _generate_short_forms(word: Column) -> Column:
    """Generate abbreviations: a prefix (tech), prefix and last letter (sr, asst), or first, inner and last (mgr)."""
    first = word.substr(1, 1)
    last = word.substr(-1, 1)
    short_forms = array(
        *(word.substr(1, length) for length in range(2, 7)),
        *(concat(word.substr(1, length), last) for length in range(1, 5)),
        *(concat(first, word.substr(pos, 1), last) for pos in range(3, 8)),
    )
    return F.filter(
        array_distinct(short_forms), lambda form: F.length(form) <= F.length(word) - 3
    )


def _find_qualifiers(title_words: DataFrame) -> DataFrame:
    """Find words such as "senior" or "temp" that are added to otherwise common titles."""
    contexts = _build_word_contexts(title_words)
    wording_counts = contexts.select(
        col("wording").alias("context"), col("n_rows").alias("rows_without")
    ).distinct()
    n_optional = count_if(col("rows_without") >= QUALIFIER_RATIO * col("n_rows"))
    return (
        lookup_join(contexts, wording_counts, ["context"], "left")
        .groupBy("word")
        .agg(
            (
                (n_optional >= QUALIFIER_MIN_TITLES) & (2 * n_optional > count("*"))
            ).alias("qualifier")
        )
        .where("qualifier")
    )


def _apply_replacements(title_words: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply word replacements and add each title's ``wording``, the XOR of its word hashes."""
    replaced = lookup_join(title_words, replacements, ["word"], "left").select(
        "title_id", "n_rows", coalesce("replacement", "word").alias("word")
    )
    wording_hash = bit_xor(xxhash64("word")).over(Window.partitionBy("title_id"))
    return materialize(
        replaced.repartition("title_id").distinct().withColumn("wording", wording_hash)
    )


def _build_word_contexts(title_words: DataFrame) -> DataFrame:
    """Sum row counts per wording and word, and add ``context``, the hash of the wording without that word."""
    word_counts = title_words.groupBy("wording", "word").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return word_counts.withColumn(
        "context", col("wording").bitwiseXOR(xxhash64("word"))
    )
