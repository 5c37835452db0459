"""One huge response, ``{"rows":[...],"num_rows":N}`` on a single line, read by many tasks at once.

Spark's JSON reader gives a document to one task, but its text reader splits a file at any separator. The text
between two rows, such as ``},{"id"``, is a safe one: a bare quote that follows a brace and precedes a letter opens
a string, so this text cannot lie inside one. Each piece is then completed to a small response of its own and parsed
strictly. If the separator also occurs in a nested array of objects, some pieces do not parse. The file is then read
again, and pieces are rejoined wherever the brackets before them show that they begin inside a row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
)

from rollmatch.frames import prefix_columns
from rollmatch.functions.aggregates import total
from rollmatch.functions.payloads import parse_response
from rollmatch.schema import FEED_PREFIX
from rollmatch.skew.timeline import with_exclusive_prefix_sum
from rollmatch.sources.tables import Table
from rollmatch.workspace import persisted

_ROW_END = "},"
_ROW_DEPTH = 3


class MalformedResponseError(ValueError):
    """The response is truncated, is not valid JSON of the expected schema, or has a row count mismatch."""


def ingest_response(
    spark: SparkSession, path: str, target: Table, prefix: str = FEED_PREFIX
) -> DataFrame:
    """Overwrite ``target`` with the response's rows, prefixing column names. A malformed response writes nothing."""
    row_prefix = _detect_row_prefix(spark, path)
    raw_fragments = spark.read.text(path, lineSep=_ROW_END + row_prefix)

    def parse_and_save(fragments: DataFrame) -> DataFrame:
        with persisted(_parse_fragments(fragments, row_prefix)) as parsed:
            _validate_response(parsed, path)
            return target.replace(
                prefix_columns(parsed.select(inline("rows")), prefix)
            ).read()

    try:
        return parse_and_save(raw_fragments)
    except MalformedResponseError:
        return parse_and_save(
            _merge_nested_fragments(raw_fragments, _ROW_END + row_prefix)
        )


def _detect_row_prefix(spark: SparkSession, path: str) -> str:
    """Detect the text that starts a row, such as ``{"id"``, including any whitespace between rows."""
    prefixes = spark.read.text(path, lineSep=_ROW_END).select(
        regexp_extract("value", r'\A\s*\{\s*"(?!rows"|num_rows")\w+"', 0).alias(
            "opening"
        )
    )
    # Only the head of the file is sampled. A row with a different prefix stays in the previous row's fragment.
    candidates = [row.opening for row in prefixes.take(16) if row.opening]
    return max(candidates, key=candidates.count, default='{"id"')


def _merge_nested_fragments(raw_fragments: DataFrame, separator: str) -> DataFrame:
    """Merge each fragment into the previous one unless it starts at row depth (response > array > row)."""
    brackets = regexp_replace("value", r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', "")
    depth_delta = 2 * length(translate(brackets, "]}", "")) - length(brackets)
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    fragments = raw_fragments.select(
        "value", position.alias("place"), depth_delta.alias("deepens_by")
    )
    fragments = with_exclusive_prefix_sum(
        fragments, "depth", col("deepens_by"), ["place"]
    )
    ends_row = (col("depth") + col("deepens_by") == _ROW_DEPTH).cast("int")
    # Skip merging if brackets are unbalanced: an unclosed one would merge the rest of the file into one fragment.
    if fragments.select(F.sum("deepens_by")).first()[0]:
        return raw_fragments
    ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
    grouped = with_exclusive_prefix_sum(fragments, "run", ends_row, ["place"]).groupBy(
        "run"
    )
    return grouped.agg(array_join(ordered_values, separator).alias("value"))


def _parse_fragments(fragments: DataFrame, row_prefix: str) -> DataFrame:
    """Parse each fragment into ``rows`` (null if malformed), ``num_rows`` and start-of-file and end-of-file flags."""
    fragment = col("value")
    is_first = fragment.rlike(r"\A\s*\{")
    with_header = when(is_first, fragment).otherwise(
        concat(lit('{"rows":[' + row_prefix), fragment)
    )

    def parse(text: Column) -> Column:
        return parse_response(text, "num_rows: bigint")

    return (
        fragments.withColumn("inner", parse(concat(with_header, lit("}]}"))))
        .withColumn("response", coalesce("inner", parse(with_header)))
        .select("response.*", is_first.alias("opens"), isnull("inner").alias("closes"))
    )


def _validate_response(parsed_fragments: DataFrame, path: str) -> None:
    stats = parsed_fragments.select(
        count_if(isnull("rows") | exists("rows", isnull)).alias("unreadable"),
        count_if("opens").alias("openings"),
        count_if("closes").alias("closings"),
        total(array_size("rows")).alias("n_rows"),
        F.min("num_rows").alias("lowest_declared"),
        F.max("num_rows").alias("declared"),
    ).first()
    if stats.unreadable or (stats.openings, stats.closings) != (1, 1):
        raise MalformedResponseError(f"{path} is cut off or is not one JSON response")
    if not stats.n_rows == stats.declared == stats.lowest_declared:
        raise MalformedResponseError(
            f"{path} holds {stats.n_rows} rows, but declares {stats.declared}"
        )
