"""Mergeable sketches and Bloom filters of a source's keys, and the estimates derived from them."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from rollmatch.frames import filter_not_null
from rollmatch.operators.tallies import pool
from rollmatch.schema import FEED, KEY, ROSTER, SIDES

MERGE_GROUPS = 512
"""Per-task sketches are first merged in this many groups, so that no single task has to merge them all."""

THETA_LG_ENTRIES = 15
"""At most 512 KB per sketch, with a standard error of 0.55%."""

HLL_LG_REGISTERS = 14
"""At most 16 KB per sketch and far less for small sets, with a standard error of 0.8%."""

BLOOM_WORDS_PER_BLOCK = 8
BLOOM_KEYS_PER_BLOCK = 32
"""Sixteen bits per key, for a false positive rate of about 0.1%."""


def key_sketch(rows: DataFrame) -> DataFrame:
    """Return one row with a theta ``sketch`` of the source's distinct keys."""
    sketch = theta_sketch_agg(_key_hash(), THETA_LG_ENTRIES).alias("sketch")
    partial_sketches = _with_merge_group(rows).groupBy("merge_group").agg(sketch)
    return partial_sketches.agg(
        theta_union_agg("sketch", THETA_LG_ENTRIES).alias("sketch")
    )


def estimate_overlap(feed_sketch: DataFrame, roster_sketch: DataFrame) -> DataFrame:
    """Estimate six key overlap cardinalities, one row per ``measure``, from two results of :func:`key_sketch`."""
    sketches = _pivot_sketches(pool(feed_sketch, roster_sketch, "sketch"))
    measures = {
        FEED: col(FEED),
        ROSTER: col(ROSTER),
        "either": theta_union(FEED, ROSTER, THETA_LG_ENTRIES),
        "both": theta_intersection(FEED, ROSTER),
        "feed_only": theta_difference(FEED, ROSTER),
        "roster_only": theta_difference(ROSTER, FEED),
    }
    estimates = sketches.select(
        *(
            theta_sketch_estimate(sketch).alias(name)
            for name, sketch in measures.items()
        )
    )
    return estimates.unpivot([], list(measures), "measure", "estimate")


def company_sketches(rows: DataFrame) -> DataFrame:
    """Return a HyperLogLog ``sketch`` of the source's distinct keys for each company."""
    sketch = hll_sketch_agg(_key_hash(), HLL_LG_REGISTERS).alias("sketch")
    partial_sketches = (
        _with_merge_group(filter_not_null(rows, "company"))
        .groupBy("company", "merge_group")
        .agg(sketch)
    )
    return partial_sketches.groupBy("company").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_people(feed_sketches: DataFrame, roster_sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per company in each source and their union, from :func:`company_sketches` results."""
    sketches = _pivot_sketches(
        pool(feed_sketches, roster_sketches, "company", "sketch"), "company"
    )
    merged = sketches.withColumn(
        "either", coalesce(hll_union(FEED, ROSTER), FEED, ROSTER)
    )
    estimates = (
        coalesce(hll_sketch_estimate(name), lit(0)).alias(f"{name}_keys")
        for name in (*SIDES, "either")
    )
    return merged.select("company", *estimates)


def build_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the source's keys, as a table with one row per block.

    The filter grows with the source, so it is built, stored and probed as a distributed table and never collected.
    """
    keyed = filter_not_null(rows, KEY)
    n_keys = keyed.select(approx_count_distinct(KEY)).first()[0]
    n_blocks = max(1, math.ceil(n_keys / BLOOM_KEYS_PER_BLOCK))
    words = (bit_or(bit).alias(word) for word, bit in _bloom_bits().items())
    return (
        keyed.groupBy(_bloom_block(n_blocks))
        .agg(*words)
        .withColumn("n_blocks", lit(n_blocks))
    )


def probe_bloom_filter(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each feed key's row count and ``maybe_in_roster``, which is false only if the key is definitely absent."""
    first_block = bloom_filter.select("n_blocks").first()
    key_counts = (
        filter_not_null(feed, KEY).groupBy(KEY).agg(count("*").alias("feed_rows"))
    )
    probed = key_counts.select(
        "*", _bloom_block(first_block.n_blocks if first_block else 1)
    ).join(bloom_filter, "block", "left")
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(bit) != 0 for word, bit in _bloom_bits().items())
    )
    return probed.select(
        KEY, "feed_rows", coalesce(all_bits_set, lit(False)).alias("maybe_in_roster")
    )


def find_heavy_hitters(
    feed: DataFrame,
    roster: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find the keys in at least ``min_share`` of a source's keyed rows, using a frequent-items sketch and one scan.

    Counts are off by at most ``max_error`` of those rows, so no key below ``min_share - 2 * max_error`` is reported.
    """
    # The sketch's error, as a fraction of the rows, is at most 3.5 / (sketch size).
    max_items_tracked = lit(math.ceil(4 / max_error))
    partial_sketches = (
        _with_merge_group(pool(feed, roster, KEY))
        .groupBy("side", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", KEY, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    merged = partial_sketches.groupBy("side").agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("n_rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate",
        "sketch",
        lit(math.ceil(1 / (min_share - 2 * max_error))),
    )
    return (
        merged.select("side", "n_rows", inline(top_k).alias(KEY, "estimated_rows"))
        .where(col("estimated_rows") >= (min_share - max_error) * col("n_rows"))
        .drop("n_rows")
    )


def _key_hash() -> Column:
    """Hash the key before sketching, because sketches skip empty strings, which count as keys here."""
    return xxhash64(KEY)


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return filter_not_null(rows, KEY).withColumn(
        "merge_group", spark_partition_id() % MERGE_GROUPS
    )


def _pivot_sketches(combined: DataFrame, *group_columns: str) -> DataFrame:
    """Pivot one sketch row per side into one sketch column per side."""
    sketches = (
        F.max(when(col("side") == side, col("sketch"))).alias(side) for side in SIDES
    )
    return combined.groupBy(*group_columns).agg(*sketches)


def _bloom_block(n_blocks: int) -> Column:
    return pmod(_key_hash(), lit(n_blocks)).alias("block")


def _bloom_bits() -> dict[str, Column]:
    """Return a key's single-bit mask for each 64-bit word of a block, each selected by six bits of a second hash."""
    second_hash = xxhash64(lit("bits"), KEY)
    one = lit(1).cast("bigint")
    return {
        f"word_{i}": call_function(
            "shiftleft", one, shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(BLOOM_WORDS_PER_BLOCK)
    }
