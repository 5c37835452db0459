"""Entity resolution for employers: map misspelled, abbreviated and renamed companies to a canonical name.

Name similarity generates candidate pairs of a rare name and a more frequent one, and matched people provide the
evidence. If both names refer to one company, people listed under the alias appear under the other name in the other
source at roughly the overall employer retention rate; otherwise, only at the rate expected from that name's size.
Comparing these rates across all candidates in a category estimates the category's prior without labels. Each
candidate's own people then update that prior to a posterior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    regexp_replace,
    replace,
    stack,
    struct,
    substring_index,
    transform,
    when,
)

from rollmatch.frames import (
    filter_not_null,
    keep_latest_per_key,
    union_all,
    prefix_columns,
)
from rollmatch.functions.aggregates import most_frequent, total
from rollmatch.functions.text import plain_words, strip_legal_suffix
from rollmatch.operators.graph import find_roots
from rollmatch.operators.near_text import find_similar_pairs
from rollmatch.operators.tallies import count_rows_per_side, pool, side_count_aggregates
from rollmatch.schema import KEY, SIDES
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.workspace import materialize, run_concurrently

MIN_CONFIDENCE = 0.5

RENAME_MIN_PEOPLE = 3
RENAME_MAX_REMAINING_SHARE = 0.1
"""For a rename, the maximum share of the old name's rows in the roster and of the new name's rows in the feed."""

_NAME_STATS_COLUMNS = ("name", "n_rows", "feed_rows", "n_people")


def resolve_companies(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Map each ``company`` with at least one word to its ``canonical_company``, with a ``reason`` and ``confidence``.

    The reason is one of canonical, spelling (only case, accents, whitespace or punctuation differ), misspelled,
    shortened or renamed.
    """
    company_rows = filter_not_null(pool(feed, roster, KEY, "company"), "company")
    spellings, flows = run_concurrently(
        feed.sparkSession,
        lambda: _spellings(company_rows),
        lambda: materialize(_count_company_flows(company_rows)),
    )
    name_stats = spellings.groupBy("name").agg(
        *side_count_aggregates(),
        F.sum("n_rows").alias("n_rows"),
        plain_words(most_frequent("company", "n_rows")).alias("words"),
    )
    people_counts = flows.groupBy("name").agg(F.sum("shared_people").alias("n_people"))
    name_stats = materialize(
        name_stats.join(people_counts, "name", "left").fillna({"n_people": 0})
    )

    accepted = _with_confidence(_find_alias_candidates(name_stats, flows), flows).where(
        col("confidence") >= MIN_CONFIDENCE
    )
    aliases = materialize(
        keep_latest_per_key(accepted, ["name"], ["confidence", "other_name", "reason"])
    )
    # Every alias points to a more frequent name, so the graph is acyclic and each path ends at a non-alias root.
    components = find_roots(
        aliases.select("name", "other_name").toDF("src", "dst")
    ).toDF("name", "component")
    members = lookup_join(
        spellings, components.join(aliases, "name", "left"), ["name"], "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "name"))
    )

    root_spellings = members.where(isnull("reason")).groupBy("component")
    resolved = lookup_join(
        members,
        root_spellings.agg(
            most_frequent("company", "n_rows").alias("canonical_company")
        ),
        ["component"],
    )
    default_reason = when(
        col("company") == col("canonical_company"), "canonical"
    ).otherwise("spelling")
    return resolved.select(
        "company",
        "canonical_company",
        coalesce("reason", default_reason).alias("reason"),
        coalesce("confidence", lit(1.0)).alias("confidence"),
        "n_rows",
    )


def _squeezed(words: Column) -> Column:
    return replace(words, lit(" "))


def _spellings(df: DataFrame) -> DataFrame:
    """Count rows per ``company`` and add its normalized alphanumeric ``name``, dropping empty names."""
    derived_cols = {
        "name": _squeezed(plain_words("company")),
        "n_rows": col("feed_rows") + col("roster_rows"),
    }
    return materialize(
        count_rows_per_side(df, "company").withColumns(derived_cols)
    ).where(col("name") != "")


def _count_company_flows(df: DataFrame) -> DataFrame:
    """Count ``shared_people`` between a ``name`` in one source and an ``other_name`` in the other, in both directions.

    Only keys with exactly one employer in each source are counted; with more, the mapping is ambiguous.
    """
    min_max_aggs = [
        agg_fn(when(col("side") == side, col("company"))).alias(
            f"{side}_{agg_fn.__name__}"
        )
        for side in SIDES
        for agg_fn in (F.min, F.max)
    ]
    people = filter_not_null(df, KEY).groupBy(KEY).agg(*min_max_aggs)
    unambiguous = people.where(
        (col("feed_min") == col("feed_max")) & (col("roster_min") == col("roster_max"))
    )
    transitions = unambiguous.select(
        *(_squeezed(plain_words(f"{side}_min")).alias(side) for side in SIDES)
    )
    bidirectional = transitions.select(
        stack(lit(2), *SIDES, *reversed(SIDES)).alias("name", "other_name")
    )
    return bidirectional.groupBy("name", "other_name").agg(
        count("*").alias("shared_people")
    )


def _find_alias_candidates(name_stats: DataFrame, flows: DataFrame) -> DataFrame:
    """Pair each ``name`` with each more frequent ``other_name`` it may be an alias of, adding ``reason`` and stats."""
    similar_pairs = find_similar_pairs(
        name_stats, "name", lit(True), col("n_rows") > 1
    ).toDF("name", "other_name", "distance")
    rename_pairs = flows.where(col("shared_people") >= RENAME_MIN_PEOPLE).select(
        "name", "other_name"
    )
    pairs_by_reason = {
        "misspelled": similar_pairs,
        "shortened": _find_abbreviated_names(name_stats),
        "renamed": rename_pairs,
    }
    pairs = materialize(
        union_all(
            df.withColumn("reason", lit(reason))
            for reason, df in pairs_by_reason.items()
        )
    )

    stats = name_stats.select(*_NAME_STATS_COLUMNS)
    enriched = pairs.join(flows, ["name", "other_name"], "left").fillna(
        0, ["shared_people", "distance"]
    )
    for join_key, lookup_df in (
        ("name", stats),
        ("other_name", prefix_columns(stats, "other_")),
    ):
        enriched = lookup_join(
            enriched, lookup_df, [join_key], hot=find_hot_keys(pairs, [join_key])
        )

    feed_shares = [
        col(f"{prefix}feed_rows") / col(f"{prefix}n_rows") for prefix in ("", "other_")
    ]
    is_rename = (least(*feed_shares) <= RENAME_MAX_REMAINING_SHARE) & (
        greatest(*feed_shares) >= 1 - RENAME_MAX_REMAINING_SHARE
    )
    rank, other_rank = (
        struct(f"{prefix}n_rows", f"{prefix}name") for prefix in ("", "other_")
    )
    return materialize(
        enriched.where((rank < other_rank) & ((col("reason") != "renamed") | is_rename))
    )


def _find_abbreviated_names(name_stats: DataFrame) -> DataFrame:
    """Find names that match another name's leading words, initials, or form without the legal suffix.

    If several full names match, the most frequent one is used.
    """
    base_name = strip_legal_suffix(col("words"))
    initials = regexp_replace(base_name, r"(\S)\S*", "$1")
    short_forms = array(
        base_name,
        initials,
        *(substring_index("words", " ", n_words) for n_words in (1, 2, 3)),
    )
    abbreviations = name_stats.select(
        "name", "n_rows", explode(transform(short_forms, _squeezed)).alias("short")
    )
    expansions = (
        abbreviations.where((length("short") >= 3) & (col("short") != col("name")))
        .groupBy("short")
        .agg(most_frequent("name", "n_rows"))
    )
    return expansions.toDF("name", "other_name").join(name_stats, "name", "left_semi")


def _with_confidence(candidates: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute each candidate's posterior probability of being an alias from its category's prior and shared people."""
    n_shared = col("shared_people")
    n_people = col("n_people")
    n_retained, n_total = flows.select(
        total(when(col("name") == col("other_name"), n_shared)), total(n_shared)
    ).first()
    alias_rate = (n_retained + 1) / (n_total + 2)
    chance_rate = least(
        (col("other_n_people") + 1) / (n_total + 2), lit(alias_rate / 2)
    )

    # Typos are rare, occur in long names, and are far less frequent than the correct spelling, so categorize on that.
    category = struct(
        "reason",
        "distance",
        (col("n_rows") == 1).alias("is_one_off"),
        (length("name") >= 16).alias("is_long"),
        (col("other_n_rows") >= 10 * col("n_rows")).alias("is_dwarfed"),
    )
    categorized = candidates.withColumn("kind", category)
    # Smooth with one pseudo-observation at a prior of 0.25, so categories without evidence are not accepted.
    true_alias_share = (F.sum(n_shared - n_people * chance_rate) + alias_rate / 4) / (
        F.sum(n_people * (alias_rate - chance_rate)) + alias_rate
    )
    priors = categorized.groupBy("kind").agg(
        greatest(lit(0.01), least(true_alias_share, lit(0.95))).alias("prior")
    )

    log_odds = (
        log(col("prior") / (1 - col("prior")))
        + n_shared * log(alias_rate / chance_rate)
        + (n_people - n_shared) * log((1 - alias_rate) / (1 - chance_rate))
    )
    confidence = (1 / (1 + exp(-log_odds))).alias("confidence")
    # Safe to broadcast: there are at most 32 categories.
    return categorized.join(broadcast(priors), "kind").select(
        "name", "other_name", "reason", confidence
    )
