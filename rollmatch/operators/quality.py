"""Data quality checks and cleaning steps to run on the sources before relying on their reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
)

from rollmatch.frames import filter_not_null, create_literal_df, union_all
from rollmatch.functions.aggregates import most_frequent, nulls_last_ordering, total
from rollmatch.functions.dates import calendar_date
from rollmatch.functions.keys import clean_key, is_valid_key, key_format
from rollmatch.functions.strict_json import is_valid_json
from rollmatch.functions.text import (
    clean_text,
    null_if_empty,
    strip_legal_suffix,
    normalize_words,
)
from rollmatch.functions.tokens import needs_escaping, raw_token
from rollmatch.operators.tallies import is_in_both_sources, pool, count_by_key
from rollmatch.schema import FEED, FEED_FIELDS, KEY, PERSON_FIELDS, ROSTER, SIDES
from rollmatch.skew.groups import with_group_totals
from rollmatch.sources.tables import Table
from rollmatch.workspace import materialize, short_lived_steps


def profile_columns(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each text column's null, empty and exact distinct counts, max length and mode in one scan per source."""
    sources = {FEED: (feed, FEED_FIELDS), ROSTER: (roster, PERSON_FIELDS)}
    unpivoted = union_all(
        df.withColumn("side", lit(side)).unpivot(
            "side", list(columns), "column_name", "value"
        )
        for side, (df, columns) in sources.items()
    )
    value_counts = unpivoted.groupBy("side", "column_name", "value").agg(
        count("*").alias("n")
    )
    all_columns = create_literal_df(
        feed.sparkSession,
        (
            {"side": side, "column_name": name}
            for side, (_, columns) in sources.items()
            for name in columns
        ),
    )
    value, n = col("value"), col("n")
    return (
        union_all([value_counts, all_columns])
        .groupBy("side", "column_name")
        .agg(
            total(n).alias("n_rows"),
            total(when(value.isNull(), n)).alias("n_null"),
            total(when(value == "", n)).alias("n_empty"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent("value", "n").alias("top_value"),
            F.max(when(value.isNotNull(), n).otherwise(0)).alias("top_rows"),
        )
    )


def audit_key_formats(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count rows, keys and matched keys per source and key format, from ``valid`` to ``malformed``."""
    key_counts = (
        pool(feed, roster, KEY)
        .groupBy(KEY)
        .agg(*(count_if(col("side") == side).alias(side) for side in SIDES))
    )
    classified = key_counts.withColumns(
        {"key_format": key_format(col(KEY)), "matched": least(*SIDES) > 0}
    )
    return (
        classified.unpivot([KEY, "key_format", "matched"], list(SIDES), "side", "n")
        .where(col("n") > 0)
        .groupBy("side", "key_format")
        .agg(
            F.sum("n").alias("n_rows"),
            count(KEY).alias("n_keys"),
            count_if(col("matched") & isnotnull(KEY)).alias("matched_keys"),
        )
    )


def find_unsafe_tokens(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the job-company pairs that need escaping, with their unescaped ``token`` and whether it is valid JSON."""
    unsafe_rows = pool(feed, roster, "job", "company").where(
        needs_escaping(concat("job", "company"))
    )
    token = raw_token("job", "company")
    return (
        unsafe_rows.groupBy("side", "job", "company")
        .agg(count("*").alias("n_rows"))
        .select(
            "side",
            "job",
            "company",
            token.alias("token"),
            is_valid_json(token).alias("valid_json"),
            "n_rows",
        )
    )


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``problems``, a comma-separated list of the checks each feed row fails. It is empty for a valid row."""
    row_struct = struct(*FEED_FIELDS)
    with_bounds = with_group_totals(
        feed, ["id"], lowest=F.min(row_struct), highest=F.max(row_struct)
    )
    checks = {
        "bad_key": ~is_valid_key(col(KEY)),
        "bad_id": isnull("id") | ~col("id").rlike(r"\A[0-9]+\z"),
        "reused_id": isnotnull("id") & (col("lowest") != col("highest")),
        "bad_birthdate": isnotnull("birthdate")
        & calendar_date(col("birthdate")).isNull(),
        "no_job": null_if_empty("job").isNull(),
        "no_company": null_if_empty("company").isNull(),
    }
    errors = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    return with_bounds.select(*feed.columns, errors.alias("problems"))


def split_by_validity(
    feed: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite the two tables with the valid and invalid feed rows. Quarantined rows keep their ``problems``."""
    is_valid = col("problems") == ""
    with short_lived_steps(feed.sparkSession):
        validated = materialize(with_validation_errors(feed))
        valid_table.replace(validated.where(is_valid).drop("problems"))
        quarantine_table.replace(validated.where(~is_valid))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep one row per key, name, job and company, adding ``n_copies``. Rows with a null key are not deduplicated."""
    tie_breakers = ("id", "birthdate", "address", "sex")
    deduplicated = (
        filter_not_null(feed, KEY)
        .groupBy(*PERSON_FIELDS)
        .agg(
            min_by(struct(*tie_breakers), nulls_last_ordering(*tie_breakers)).alias(
                "kept"
            ),
            count("*").alias("n_copies"),
        )
        .select(*PERSON_FIELDS, "kept.*", "n_copies")
    )
    null_key_rows = feed.where(isnull(KEY)).withColumn("n_copies", lit(1))
    return union_all([deduplicated, null_key_rows]).select(*FEED_FIELDS, "n_copies")


def find_keys_with_multiple_names(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return keys with two or more distinct cleaned names, such as shared mailboxes, and their most frequent name."""
    key_names = pool(feed, roster, KEY, clean_text("name").alias("name")).where(
        isnotnull(KEY) & (col("name") != "")
    )
    return (
        key_names.groupBy(KEY, "name")
        .agg(count("*").alias("n"))
        .groupBy(KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_names"),
            most_frequent("name", "n").alias("top_name"),
            F.max("n").alias("top_name_rows"),
        )
        .where(col("n_names") > 1)
    )


def count_matches_gained_by_cleaning(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count, per cleaned key, the rows that match only after their key is trimmed and lowercased."""
    raw_key_counts = count_by_key(feed, roster).withColumn("clean_key", clean_key(KEY))
    rows_gained = [
        total(when(~is_in_both_sources(), col(f"{side}_rows"))).alias(
            f"{side}_rows_gained"
        )
        for side in SIDES
    ]
    in_both = least(F.max("feed_rows"), F.max("roster_rows")) > 0
    return (
        raw_key_counts.where(col("clean_key") != "")
        .groupBy("clean_key")
        .agg(
            *rows_gained,
            bool_or(is_in_both_sources()).alias("matched_before"),
            in_both.alias("in_both"),
        )
        .where(
            col("in_both") & (col("feed_rows_gained") + col("roster_rows_gained") > 0)
        )
        .drop("in_both")
    )


def map_canonical_spellings(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Map each company spelling to the most frequent one with the same normalized name, ignoring legal suffixes."""
    spellings = materialize(
        filter_not_null(pool(feed, roster, "company"), "company")
        .groupBy("company")
        .agg(count("*").alias("n_rows"))
        .withColumn("base_name", strip_legal_suffix(normalize_words("company")))
    ).where(col("base_name") != "")
    mapped = with_group_totals(
        spellings,
        ["base_name"],
        preferred=most_frequent("company", "n_rows"),
        n_spellings=count("*"),
    )
    return mapped.select("company", "base_name", "preferred", "n_rows", "n_spellings")
