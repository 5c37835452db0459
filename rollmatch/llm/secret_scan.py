"""Detect and redact credentials using a trigram inverted index. No Python runs on the executors.

Each rule's regex is compiled to a Boolean trigram query, which is evaluated against the posting lists. The regex then
runs only on the documents that satisfy its query. A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollmatch.llm.corpus import whole_text
from rollmatch.llm.spans import match_spans, replace_spans, split_at_matches
from rollmatch.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    required_trigrams,
    trigrams_in,
)
from rollmatch.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags a match of ``pattern`` if its capture ``group`` has at least ``min_length`` characters.

    The pattern uses Java regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/=-]{20,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per lowercase ``trigram`` and ``doc_key`` of a document containing it.

    A full index, stored sorted by trigram, can be reused with any rules. For a one-off scan, pass ``only`` to index
    just the trigrams that its rules require.
    """
    lowercased = docs.select(_doc_key(), lower(whole_text()).alias("text"))
    if only is None:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))"), 1))
    else:
        trigrams = F.filter(
            lit(sorted(only)), lambda trigram: col("text").contains(trigram)
        )
    # With a plain explode, Spark would infer a filter on the array and scan each text twice.
    return lowercased.select(explode_outer(trigrams).alias("trigram"), "doc_key").where(
        isnotnull("trigram")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's secret ``spans``: structs of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans cover each rule's full, leftmost, non-overlapping matches, sorted by start and then by rule order. Null and
    empty texts have no spans, long texts are scanned in full, and duplicate rows are preserved. If provided, ``index``
    must be the result of :func:`build_trigram_index` for the same documents.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    replacement: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`find_secrets` with ``replacement``, and update ``length_column`` if given.

    Overlapping or adjacent spans are merged and replaced once. Rows without secrets, including those with null text,
    are returned unchanged.
    """
    scanned = _with_spans(docs, rules, index)
    has_secrets = size("spans") > 0
    redacted = when(
        has_secrets, replace_spans(whole_text("row.text"), col("spans"), replacement)
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(length("redacted"), col("row")[length_column])
        )
    return (
        scanned.withColumn("redacted", redacted)
        .select(row.alias("row"))
        .select("row.*")
    )


def find_candidate_docs(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``doc_key`` that satisfies at least one query, with the ids of those queries in ``rules``."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    # Aggregate each document's postings into a bitmask so that posting lists are combined before the shuffle.
    bit = array_position(lit(trigrams), col("trigram")).cast("int") - 1
    postings = index.where(col("trigram").isin(trigrams)).select(
        "doc_key", bit.alias("bit")
    )
    mask_sql = "bit_or(if(bit div 64 = {0}, shiftleft(1L, bit % 64), 0)) AS held{0}"
    bitmasks = postings.groupBy("doc_key").agg(
        *(expr(mask_sql.format(i)) for i in range(len(trigrams) // 64 + 1))
    )

    def to_sql(query: Query) -> str:
        if isinstance(query, str):
            return "getbit(held{}, {}) = 1".format(*divmod(trigrams.index(query), 64))
        return f"({(' AND ' if isinstance(query, AllOf) else ' OR ').join(sorted(map(to_sql, query.parts)))})"

    rule_ids = array_compact(
        array(
            *(when(expr(to_sql(query)), rule_id) for rule_id, query in queries.items())
        )
    )
    return bitmasks.select("doc_key", rule_ids.alias("rules")).where(size("rules") > 0)


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its secret ``spans``."""
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := required_trigrams(rule.pattern)) != MATCH_ALL
    }
    rows = docs.select(_doc_key(), struct("*").alias("row"))
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, only=set().union(*map(trigrams_in, queries.values()))
            )
        # Materialize the candidates so Spark knows their size and, if small, broadcasts them instead of shuffling text.
        rows = rows.join(
            materialize(find_candidate_docs(index, queries)), "doc_key", "left"
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        parts = split_at_matches(whole_text("row.text"), rule.pattern, rule.group)
        return (
            when(array_contains("rules", rule_id), parts)
            if rule_id in queries
            else parts
        )

    def to_sortable_spans(parts: Column, rule_id: Column) -> Column:
        secrets = F.filter(
            match_spans(parts),
            lambda span: span["group_length"] >= min_lengths[rule_id],
        )
        sortable = transform(
            secrets, lambda span: array(span["start"], rule_id, span["end"])
        )
        return when(parts.isNotNull(), sortable).otherwise(array())

    kinds = lit([rule.kind for rule in rules])
    min_lengths = lit([rule.min_length for rule in rules])
    matches = sort_array(
        flatten(
            transform(array(*starmap(apply_rule, enumerate(rules))), to_sortable_spans)
        )
    )
    spans = transform(
        matches, lambda match: struct(kinds[match[1]], match[0], match[2])
    )
    return rows.select(
        "row",
        spans.cast("array<struct<kind string, start int, end int>>").alias("spans"),
    )


def _doc_key() -> Column:
    """Hash a document into a join key. Collisions merge postings, which can only add false-positive candidates."""
    return xxhash64("doc_id", "text").alias("doc_key")
