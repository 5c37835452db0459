"""Unsupervised estimation of how strongly agreement on each field indicates that two records are the same person.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969), fitted by expectation-maximisation (EM).
The model depends only on each pair's agreement pattern, so Spark counts the pairs for each of the sixteen patterns
and the fit runs on the driver using those counts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from rollmatch.frames import create_literal_df, prefix_columns
from rollmatch.operators.comparison import matched_attributes
from rollmatch.operators.tallies import (
    KEY_TOTAL_COLUMNS,
    ROW_COUNT_COLUMNS,
    is_in_source,
    pair_count,
    roll_up_counts,
)
from rollmatch.schema import FEED, KEY, ROSTER, SHARED_ATTRIBUTES
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.skew.joins import skewed_inner_join
from rollmatch.workspace import run_concurrently

MAX_ROWS_FOR_JOIN = 16
"""Keys with at most this many rows on one side are joined, which costs no more than aggregating sixteen subsets."""

PROBABILITY_RANGE = (0.0001, 0.9999)

# Each pattern is a bitmask in which bit i is set if attribute i agrees.
_PATTERNS = range(2 ** len(SHARED_ATTRIBUTES))
_ATTRIBUTE_BITS = {name: 1 << index for index, name in enumerate(SHARED_ATTRIBUTES)}


def estimate_agreement_weights(
    feed: DataFrame, roster: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each attribute's m- and u-probabilities and the proportion of key matches that are true matches.

    The m-probability is the probability of agreement if a pair is the same person; the u-probability, if it is not.
    """
    pattern_counts = np.array(count_patterns(feed, roster), dtype=float)
    if not pattern_counts.any():
        return feed.sparkSession.createDataFrame(
            [],
            "attribute string, agree_if_same double, agree_if_other double, same_share double",
        )
    match_prior, m_probs, u_probs = _fit_two_class_mixture(pattern_counts, iterations)
    return create_literal_df(
        feed.sparkSession,
        (
            {
                "attribute": name,
                "agree_if_same": m_prob,
                "agree_if_other": u_prob,
                "same_share": match_prior,
            }
            for name, m_prob, u_prob in zip(
                SHARED_ATTRIBUTES, m_probs, u_probs, strict=True
            )
        ),
    )


def count_patterns(feed: DataFrame, roster: DataFrame) -> list[int]:
    """Return the exact number of matched pairs per agreement pattern, in time linear in the number of rows."""
    exceeds_join_limit = least(*KEY_TOTAL_COLUMNS) > MAX_ROWS_FOR_JOIN
    with matched_attributes(feed, roster).computed() as matched_groups:
        join_counts, aggregation_counts = run_concurrently(
            feed.sparkSession,
            lambda: _count_patterns_by_join(matched_groups.where(~exceeds_join_limit)),
            lambda: _count_patterns_by_aggregation(
                matched_groups.where(exceeds_join_limit).rows()
            ),
        )
    return [join_counts[pattern] + aggregation_counts[pattern] for pattern in _PATTERNS]


def _count_patterns_by_join(groups: SkewAwareGroups) -> list[int]:
    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_df = df.where(is_in_source(side)).select(
            KEY, f"{side}_rows", *SHARED_ATTRIBUTES
        )
        return prefix_columns(side_df, f"{side}_", SHARED_ATTRIBUTES)

    # For non-hot keys, both sides are already co-partitioned.
    pairs_df = (
        groups.map_ordinary(
            lambda df: select_side(df, FEED).join(
                select_side(df, ROSTER).hint("merge"), KEY
            )
        )
        .map_hot(
            lambda df: skewed_inner_join(
                select_side(df, FEED), select_side(df, ROSTER), [KEY]
            )
        )
        .rows()
    )
    bits = (
        when(col(f"feed_{name}") == col(f"roster_{name}"), bit).otherwise(0)
        for name, bit in _ATTRIBUTE_BITS.items()
    )
    return _collect_pattern_counts(pairs_df.groupBy(sum(bits)).agg(F.sum(pair_count())))


def _count_patterns_by_aggregation(df: DataFrame) -> list[int]:
    """Count patterns without a join: grouping by an attribute subset counts the pairs agreeing on at least that subset."""

    def select_subset_values(subset: int) -> Column:
        return array(
            lit(""), *(name for name, bit in _ATTRIBUTE_BITS.items() if subset & bit)
        )

    exploded_subsets = posexplode(array(*map(select_subset_values, _PATTERNS))).alias(
        "subset", "values"
    )
    subsets_df = df.select(KEY, *ROW_COUNT_COLUMNS, exploded_subsets).where(
        ~exists("values", isnull)
    )
    n_pairs = F.sum(col("feed_rows").cast("decimal(19)") * col("roster_rows"))
    pattern_counts = _collect_pattern_counts(
        roll_up_counts(subsets_df, KEY, "subset", "values")
        .groupBy("subset")
        .agg(n_pairs)
    )
    # Apply inclusion-exclusion to convert "agrees on at least" counts into "agrees on exactly" counts.
    for bit in _ATTRIBUTE_BITS.values():
        for pattern in _PATTERNS:
            if not pattern & bit:
                pattern_counts[pattern] -= pattern_counts[pattern | bit]
    return pattern_counts


def _collect_pattern_counts(counts_df: DataFrame) -> list[int]:
    counts_by_pattern = dict(counts_df.collect())
    return [int(counts_by_pattern.get(pattern, 0)) for pattern in _PATTERNS]


def _fit_two_class_mixture(
    pattern_counts: np.ndarray, iterations: int
) -> tuple[float, list[float], list[float]]:
    agreement_matrix = np.array(
        [
            [bool(pattern & bit) for bit in _ATTRIBUTE_BITS.values()]
            for pattern in _PATTERNS
        ]
    )
    match_prior = 0.5
    m_probs = np.full(len(_ATTRIBUTE_BITS), 0.9)
    u_probs = np.full(len(_ATTRIBUTE_BITS), 0.1)
    for _ in range(iterations):
        p_match = match_prior * np.where(agreement_matrix, m_probs, 1 - m_probs).prod(
            axis=1
        )
        p_nonmatch = (1 - match_prior) * np.where(
            agreement_matrix, u_probs, 1 - u_probs
        ).prod(axis=1)
        match_weights, nonmatch_weights = (
            pattern_counts * p_joint / (p_match + p_nonmatch)
            for p_joint in (p_match, p_nonmatch)
        )
        match_prior = np.clip(
            match_weights.sum() / pattern_counts.sum(), *PROBABILITY_RANGE
        )
        m_probs, u_probs = (
            np.clip(weights @ agreement_matrix / weights.sum(), *PROBABILITY_RANGE)
            for weights in (match_weights, nonmatch_weights)
        )
    return float(match_prior), m_probs.tolist(), u_probs.tolist()
