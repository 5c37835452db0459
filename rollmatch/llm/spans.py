"""Column expressions that locate regex matches and replace text spans using only built-in Spark functions.

Spans are zero-based, end-exclusive code point offsets. No expression rescans the text for each span.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


def split_at_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Split text into structs of an unmatched ``gap``, the following ``match`` and its capture ``group``.

    Return null if nothing matches. Matches are leftmost and non-overlapping. The pattern must not match the empty
    string.
    """
    matches, groups = (
        regexp_extract_all(text, lit(pattern), idx) for idx in (0, group)
    )
    parts = arrays_zip(
        split(text, pattern).alias("gap"), matches.alias("match"), groups.alias("group")
    )
    return when(text.rlike(pattern), parts)


def match_spans(parts: Column) -> Column:
    """Compute each match's ``start``, ``end`` and ``group_length`` from the output of :func:`split_at_matches`."""

    def to_span(end: Column, part: Column) -> Column:
        start = end - length(part["match"])
        return struct(
            start.alias("start"),
            end.alias("end"),
            length(part["group"]).alias("group_length"),
        )

    ends = cumulative_sums(
        transform(parts, lambda part: length(part["gap"]) + length(part["match"]))
    )
    # Drop the last element, since no match follows the trailing gap.
    return F.slice(zip_with(ends, parts, to_span), 1, size(parts) - 1)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text with ``replacement``, merging overlapping or adjacent spans."""
    # With starts and ends sorted independently, no span covers the range between the n-th end and the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), -1)
    gap_ends = array_append(sort_array(spans["start"]), length(text) + 1)
    gaps = F.filter(
        arrays_zip(gap_starts.alias("from"), gap_ends.alias("to")),
        lambda gap: gap["from"] < gap["to"],
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        start = greatest(gap["from"], lit(0))
        gap_bytes = substring(utf32, 4 * start + 1, 4 * (gap["to"] - start))
        return decode(concat(lit(_UTF32_BOM), gap_bytes), "UTF-32")

    # UTF-32 is fixed-width, so an offset can be located without scanning the preceding text.
    gap_texts = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(gap_texts, replacement)


def cumulative_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty int array.

    Each append copies the array, so sums are computed within blocks of sqrt(n) values and then across blocks.
    """

    def prefix_sums(initial: Column, array: Column) -> Column:
        initial_acc = F.array(initial).cast("array<int>")
        return aggregate(
            array,
            initial_acc,
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = ceil(sqrt(size(array))).cast("int")
        return transform(
            sequence(lit(1), size(array), block_size),
            lambda start: F.slice(array, start, block_size),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(lit(0), totals), 1, size(blocks))
        sums = zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(prefix_sums(offset, block), 2, size(block)),
        )
        return flatten(sums)

    return let(let(values, split_into_blocks), accumulate_blocks)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), body)[0]
