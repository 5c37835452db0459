"""Blocking for record linkage: select the feed records to score against each roster row.

Records that agree on every attribute of a blocking rule form a *block*. A roster row is paired with every feed record
in its blocks, with no cap on block size. Scores depend only on the attributes, so records with identical attributes
are deduplicated, then paired and scored once. Blocks that are still large are spread across many tasks.

Only hashes are shuffled here: those of the block keys and of the full attribute structs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, least, lit, when, xxhash64

from rollmatch.frames import filter_not_null
from rollmatch.schema import FEED, ROSTER
from rollmatch.skew.joins import skewed_inner_join

BLOCKING_RULES = (
    ("birthdate", "family"),
    ("birthdate", "given"),
    ("birthdate", "job", "company"),
    ("given", "family", "company"),
    ("given", "family", "job"),
)
"""A name or birthdate alone is not selective enough to be a blocking key."""


def generate_candidate_pairs(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the distinct ``feed_hash`` and ``roster_hash`` pairs that share a block.

    Both inputs must contain the struct from :func:`rollmatch.learning.person_features.with_person_attributes` and be
    deduplicated on it.
    """
    # Force a sort-merge join: Spark does not account for the rows added by exploding blocks and might broadcast them.
    pairs = skewed_inner_join(
        _assign_blocks(feed, FEED).hint("merge"),
        _assign_blocks(roster, ROSTER),
        ["block"],
    )
    return pairs.drop("block").distinct()


def attributes_hash(side: str) -> Column:
    """Hash a side's attribute struct. A collision is harmless, since it only adds extra candidate pairs."""
    return xxhash64(side).alias(f"{side}_hash")


def _assign_blocks(df: DataFrame, side: str) -> DataFrame:
    """Return one row with a ``block`` key per record and rule, skipping rules for which an attribute is null."""

    def block_key(rule_index: int, rule: Sequence[str]) -> Column:
        attribute_cols = [f"{side}.{name}" for name in rule]
        return when(
            least(*map(isnotnull, attribute_cols)),
            xxhash64(lit(rule_index), *attribute_cols),
        )

    block_keys = array(
        *(block_key(rule_index, rule) for rule_index, rule in enumerate(BLOCKING_RULES))
    )
    return filter_not_null(
        df.select(attributes_hash(side), explode(block_keys).alias("block")), "block"
    )
