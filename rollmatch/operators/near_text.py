"""An exact edit-distance similarity join that avoids comparing all pairs of strings in a group.

Each string is split into three segments. Two edits leave at least one segment unchanged, so a similar string contains
it at about the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings that share a segment, and
therefore a *bucket*, need to be compared. A bucket can still be large, for example when thousands of names share a
prefix. Two similar strings remain similar once their shared segment is removed, so a large bucket is split
recursively by the segments of those remainders until every bucket is small on one side. No step drops a matching pair.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    right,
    substr,
    xxhash64,
)

from rollmatch.frames import union_all
from rollmatch.skew.groups import with_group_totals
from rollmatch.skew.hot_keys import repartition_for_fanout
from rollmatch.skew.joins import skewed_inner_join
from rollmatch.workspace import materialize

MAX_EDITS = 2

FEW_TEXTS = 256
"""With at most this many strings on one side of a bucket, comparing all pairs is cheaper than splitting it."""

_HEAD, _MIDDLE, _TAIL = _PIECES = range(MAX_EDITS + 1)

# Possible alignments of a right string's unchanged segment in a left string: (segment, length difference, offset).
_SEGMENT_ALIGNMENTS = [
    *((_HEAD, length_diff, 0) for length_diff in range(-2, 3)),
    *(
        (_MIDDLE, before + after, before)
        for before in (-1, 0, 1)
        for after in (-1, 0, 1)
    ),
    *((_TAIL, length_diff, length_diff) for length_diff in range(-2, 3)),
]


def find_similar_pairs(
    rows: DataFrame,
    text: str,
    is_left: Column,
    is_right: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return all left-right pairs of ``text`` values in a group with an edit distance of 1 or 2 code points.

    ``text`` must be non-null and unique per group. The predicates ``is_left`` and ``is_right`` assign each row to the
    sides of the join. The result has the ``within`` columns, ``left_text``, ``right_text`` and ``distance``.
    """
    entries = rows.select(
        *within,
        col(text).alias("text"),
        is_left.alias("in_left"),
        is_right.alias("in_right"),
        xxhash64(lit(0), *within).alias("bucket"),
    )
    # A remainder too short for three segments cannot be split, but then few right strings can share its bucket.
    needs_split = (least("n_left", "n_right") > FEW_TEXTS) & coalesce(
        col("length") >= len(_PIECES), lit(True)
    )
    initial_columns = {"remainder": col("text"), "length": lit(None).cast("int")}
    levels = [
        materialize(_filter_candidate_buckets(entries)).withColumns(initial_columns)
    ]
    while not levels[-1].where(needs_split).isEmpty():
        levels.append(
            materialize(_split_large_buckets(levels[-1].where(needs_split), within))
        )

    return _compare_within_buckets(union_all(levels).where(~needs_split), within)


def _compare_within_buckets(settled: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return the similar pairs within buckets that are small on one side.

    An edit removes at most one character from a string's character set and adds at most one. Comparing those sets as
    bitmasks prunes nearly all pairs before their Levenshtein distance is computed.
    """
    alphabet = enumerate(string.ascii_lowercase + string.digits)
    char_mask = expr(
        " | ".join(
            f"IF(contains(text, '{char}'), {1 << bit_index}L, 0L)"
            for bit_index, char in alphabet
        )
    )
    left_df, right_df = (
        settled.where(f"in_{side}").select(
            "bucket", *within, col("text").alias(f"{side}_text"), char_mask.alias(side)
        )
        for side in ("left", "right")
    )
    n_shared_chars = bit_count(col("left").bitwiseAND(col("right")))
    return (
        skewed_inner_join(left_df, right_df, ["bucket", *within])
        .where(
            greatest(bit_count("left"), bit_count("right")) - n_shared_chars
            <= MAX_EDITS
        )
        .withColumn("distance", levenshtein("left_text", "right_text", MAX_EDITS))
        .where(col("distance") > 0)
        .select(*within, "left_text", "right_text", "distance")
        .distinct()
    )


def _filter_candidate_buckets(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep buckets with a left string and a different right string, adding per-bucket counts and ``aggregates``."""
    counts = {
        "n_left": count_if("in_left"),
        "n_right": count_if("in_right"),
        "n_texts": count("*"),
    }
    with_counts = with_group_totals(entries, ["bucket"], **counts, **aggregates)
    return with_counts.where(
        (least("n_left", "n_right") > 0) & (col("n_texts") > 1)
    ).drop("n_texts")


def _split_large_buckets(large_buckets: DataFrame, within: Sequence[str]) -> DataFrame:
    """Assign each entry to one sub-bucket per segment that its ``remainder`` may share with a similar remainder.

    ``length`` is the length of the bucket's right remainders. It is null before the first split, when lengths vary.
    """
    alignments = expr(
        f"array({', '.join(f'struct{alignment}' for alignment in _SEGMENT_ALIGNMENTS)})"
    )
    segment = col("piece")
    length_diff = col("growth")
    offset = col("shift")
    length = F.length("remainder") - length_diff
    is_exact_alignment = (length_diff == 0) & (offset == 0)
    aligned = (
        repartition_for_fanout(large_buckets, "text")
        .select("*", inline(alignments).alias("piece", "growth", "shift"))
        .where(
            (col("in_left") | is_exact_alignment)
            & (length >= 0)
            & (coalesce("length", length) == length)
        )
    )

    def segment_start(index: Column | int) -> Column:
        return floor(length * index / len(_PIECES)).cast("int")

    start = segment_start(segment) + offset
    end = segment_start(segment + 1) + offset
    entries = aligned.where((start >= 0) & (end <= F.length("remainder"))).select(
        *within,
        "text",
        "in_left",
        (col("in_right") & is_exact_alignment).alias("in_right"),
        xxhash64(
            "bucket", length, segment, substr("remainder", start + 1, end - start)
        ).alias("bucket"),
        concat(left("remainder", start), substr("remainder", end + 1)).alias(
            "remainder"
        ),
        (length - (end - start)).alias("length"),
        segment,
        xxhash64(left("remainder", segment_start(_MIDDLE))).alias("head"),
        xxhash64(right("remainder", length - segment_start(_TAIL))).alias("tail"),
    )

    # Drop redundant buckets: strings with the same head already share that segment's bucket, and likewise for the tail.
    # Otherwise, a long common substring would double the entries at every split.
    hash_bounds = dict(
        min_head=F.min("head"),
        max_head=F.max("head"),
        min_tail=F.min("tail"),
        max_tail=F.max("tail"),
    )
    heads_differ = col("min_head") != col("max_head")
    tails_differ = col("min_tail") != col("max_tail")
    is_needed = (segment == _HEAD) | (
        heads_differ & ((segment == _TAIL) | tails_differ)
    )
    return (
        _filter_candidate_buckets(entries, **hash_bounds)
        .where(is_needed)
        .drop("piece", "head", "tail", *hash_bounds)
    )
