"""Record linkage by name and birthdate, for people whose key is missing or differs between the sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    lit,
    struct,
    when,
)

from rollmatch.frames import filter_not_null, union_all
from rollmatch.functions.aggregates import percent
from rollmatch.functions.keys import clean_key
from rollmatch.functions.text import clean_text, null_if_empty
from rollmatch.operators.graph import connected_components
from rollmatch.operators.near_text import find_similar_pairs
from rollmatch.operators.tallies import count_rows_per_side, is_in_source, pool
from rollmatch.schema import FEED, KEY, ROSTER, PLACEHOLDER_BIRTHDATE, PLACEHOLDER_NAME
from rollmatch.skew.groups import SkewAwareGroups, with_group_totals
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.workspace import materialize

IDENTITY_COLUMNS = ("name", "birthdate")


def find_exact_identity_links(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return roster rows whose cleaned name and birthdate match exactly one feed key, if it differs from their own."""
    unambiguous_keys = (
        _filter_valid_identities(filter_not_null(feed, KEY))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min(KEY).alias("feed_emd5"), F.max(KEY).alias("last_key"))
        .where(col("feed_emd5") == col("last_key"))
        .drop("last_key")
    )
    linked = lookup_join(
        _filter_valid_identities(roster).select("row_id", KEY, *IDENTITY_COLUMNS),
        unambiguous_keys,
        IDENTITY_COLUMNS,
    )
    return linked.where(~col(KEY).eqNullSafe(col("feed_emd5"))).select(
        "row_id", KEY, "feed_emd5"
    )


def compute_match_rule_yields(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the roster rows first matched by each rule, from strictest to loosest, with the cumulative match rate."""
    rules = {
        "key": col(KEY),
        "cleaned_key": null_if_empty(clean_key(KEY)),
        "name_and_birthdate": _identity(),
    }
    feed_keys, roster_keys = (
        source.select(*(value.alias(rule) for rule, value in rules.items()))
        for source in (feed, roster)
    )
    flagged = roster_keys.withColumn("first_step", lit(None).cast("int"))
    for step, rule in enumerate(rules, 1):
        lookup = (
            filter_not_null(feed_keys, rule)
            .select(rule)
            .distinct()
            .withColumn("step", lit(step))
        )
        joined = lookup_join(
            flagged, lookup, [rule], "left", hot=find_hot_keys(roster_keys, [rule])
        )
        flagged = joined.withColumn("first_step", coalesce("first_step", "step")).drop(
            rule, "step"
        )

    def build_rule_metrics(step: int, rule: str) -> Column:
        return struct(
            lit(step).alias("step"),
            lit(rule).alias("rule"),
            count_if(col("first_step") == step).alias("rows_found"),
            percent(count_if(col("first_step") <= step), count("*")).alias(
                "found_so_far_percent"
            ),
        )

    return flagged.select(
        inline(
            array(
                *(build_rule_metrics(step, rule) for step, rule in enumerate(rules, 1))
            )
        )
    )


def find_fuzzy_identity_links(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return pairs of cleaned feed and roster names with the same birthdate and an edit distance of 1 or 2.

    ``shares_key`` flags the pairs that have a key in common. It is computed by matching the names again, blocked by
    key, which avoids a cross product of a common name's keys and its similar names.
    """
    people = pool(
        _filter_valid_identities(feed),
        _filter_valid_identities(roster),
        KEY,
        *IDENTITY_COLUMNS
    )
    similar_pairs = materialize(_find_similar_names(people, "birthdate"))
    matched_names = similar_pairs.select(
        "birthdate", explode(array("feed_name", "roster_name")).alias("name")
    )
    same_key_pairs = _find_similar_names(
        Prefilter.of(matched_names, *IDENTITY_COLUMNS).near(
            filter_not_null(people, KEY)
        ),
        "birthdate",
        KEY,
    )
    return (
        union_all([similar_pairs, same_key_pairs])
        .groupBy(
            col("birthdate").cast("date").alias("birthdate"),
            "feed_name",
            "roster_name",
            "distance",
        )
        .agg((count(KEY) > 0).alias("shares_key"))
    )


def cluster_keys(
    feed: DataFrame, roster: DataFrame, max_identities: int = 5
) -> DataFrame:
    """Cluster the keys that are linked, directly or transitively, by a shared name and birthdate.

    A key with more than ``max_identities`` identities is treated as a shared mailbox and creates no links.
    """
    has_identity = ~col("name").isin("", PLACEHOLDER_NAME) & ~col("birthdate").isin(
        "", PLACEHOLDER_BIRTHDATE
    )
    keyed_rows = filter_not_null(
        pool(feed, roster, KEY, "name", col("birthdate").cast("string")), KEY
    )
    is_personal = col("n_identities") <= max_identities
    key_identities = materialize(
        SkewAwareGroups.of(
            keyed_rows.select(
                KEY, when(has_identity, struct(*IDENTITY_COLUMNS)).alias("identity")
            ),
            [KEY],
        )
        .map_ordinary(lambda df: df.repartition(KEY))
        .map(lambda df: df.distinct())
        .with_totals(n_identities=count("identity"), first_identity=F.min("identity"))
        .rows()
        .select(
            KEY,
            "identity.*",
            "n_identities",
            equal_null("identity", "first_identity").alias("stands_for_key"),
        )
        .where(is_personal | col("stands_for_key"))
    )
    personal_identities = (
        filter_not_null(key_identities, "name")
        .where(is_personal)
        .select(KEY, *IDENTITY_COLUMNS)
    )

    # Linking each key to the minimum key of its identity gives the same components as linking all pairs.
    edges = with_group_totals(
        personal_identities, IDENTITY_COLUMNS, dst=F.min(KEY)
    ).select(col(KEY).alias("src"), "dst")
    components = materialize(connected_components(edges).toDF(KEY, "component"))
    clusters = with_group_totals(
        components, ["component"], cluster_key=F.min(KEY), cluster_size=count("*")
    )
    keys = key_identities.where("stands_for_key").join(clusters, KEY, "left")
    return keys.select(
        KEY,
        coalesce("cluster_key", KEY).alias("cluster_key"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _find_similar_names(people: DataFrame, *blocking_columns: str) -> DataFrame:
    name_counts = materialize(count_rows_per_side(people, *blocking_columns, "name"))
    similar_pairs = find_similar_pairs(
        name_counts, "name", is_in_source(FEED), is_in_source(ROSTER), blocking_columns
    )
    return similar_pairs.withColumnsRenamed(
        {"left_text": "feed_name", "right_text": "roster_name"}
    )


def _filter_valid_identities(df: DataFrame) -> DataFrame:
    """Keep rows with a valid name and birthdate, cleaning the name and casting the birthdate to a string."""
    return df.where(_has_identity()).withColumns(_identity_columns())


def _identity() -> Column:
    """Concatenate the cleaned name and the birthdate; null if either is missing or a placeholder."""
    return when(_has_identity(), concat_ws("\n", *_identity_columns().values()))


def _has_identity() -> Column:
    name, birthdate = _identity_columns().values()
    return ~name.isin("", PLACEHOLDER_NAME.lower()) & (
        birthdate != PLACEHOLDER_BIRTHDATE
    )


def _identity_columns() -> dict[str, Column]:
    return {"name": clean_text("name"), "birthdate": col("birthdate").cast("string")}
