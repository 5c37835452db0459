"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

Each document's expected number of copies is ``target / source size``, which is rarely an integer. Independent rounding
would give an error that grows with the square root of the document count. Instead, pairs of fractional counts randomly
exchange mass, measured in words, until one is an integer. This preserves each document's expected copies and the pair's
total word count. Leaf nodes of a few hundred documents are rounded in parallel, and each passes its one remaining
fractional document up a tree, so a source misses its target by at most half a document.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from rollmatch.frames import union_all
from rollmatch.llm.corpus import to_keyed_rows, deduplicate_keyed_rows, whole_text
from rollmatch.llm.repeats import repeat_rows
from rollmatch.llm.tasks import Columns, map_groups
from rollmatch.skew.joins import lookup_join
from rollmatch.skew.timeline import with_exclusive_prefix_sum
from rollmatch.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_repeats`` copies per document.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get zero weight, or a tuple
    of weights assigned round-robin to the sources in code point order, nulls last.
    """

    weights: DataFrame | tuple[float, ...] = (1.0,)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 512

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1 or self.fan_in < 2:
            raise ValueError(
                "A mix needs a share of at least 0, at least one repeat and a fan-in of at least 2"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``source``, ``size`` in words, ``source_size``, ``target`` and number of ``copies``.

    Null is treated as a regular source. A text with no words adds nothing to a target and gets zero copies. Duplicate
    rows are rounded as one document and split its copies evenly. The result is deterministic for a given input and
    seed, regardless of row order or partitioning.
    """
    expanded = repeat_rows(_compute_copy_counts(docs, config), "n_rows")
    copies = expr("(copies + nth) div n_rows").alias("copies")
    return expanded.select(
        "key.doc_id", "key.source", "size", "source_size", "target", copies
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents, each repeated the number of times given by :func:`plan_mix`.

    Rows with the same source, id and text count as one document. If their other columns differ, a hash of those
    columns selects the representative row.
    """
    copy_counts = materialize(
        _compute_copy_counts(docs, config).where("copies > 0").select("key", "copies")
    )
    rows = deduplicate_keyed_rows(to_keyed_rows(docs, *_identity_columns())).join(
        copy_counts, "key"
    )
    return repeat_rows(rows, "copies", counted_in=copy_counts).select("row.*")


def word_count() -> Column:
    return regexp_count(whole_text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _identity_columns() -> list[Column | str]:
    return ["source", "doc_id", xxhash64("text").alias("text_hash")]


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct document's ``key``, ``n_rows`` and total ``copies`` across those rows."""
    doc_sizes = docs.select(
        struct(*_identity_columns()).alias("key"), word_count().alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows"))
    )
    distinct_docs = distinct_docs.withColumn("origin", struct("key.source"))
    totals = [
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        F.count("*").alias("n_units"),
    ]
    sources = _with_targets(
        materialize(
            _with_weights(distinct_docs.groupBy("origin").agg(*totals), config)
        ),
        config,
    )

    rate = when(
        col("size") > 0,
        least(col("target") / col("source_size"), lit(config.max_repeats)),
    )
    nodes = lookup_join(distinct_docs, sources.drop("weight"), ["origin"]).withColumns(
        {
            "copies": col("n_rows") * coalesce(rate, lit(0.0)),
            "node": pmod(xxhash64(lit(config.seed), "key"), "n_units"),
            "last_node": col("n_units") - 1,
        }
    )
    results = []
    is_integer = col("copies") == floor("copies")
    for level in count():
        parents = {
            name: expr(f"{name} div {config.fan_in}") for name in ("node", "last_node")
        }
        nodes = nodes.withColumns(
            parents | {"draw": xxhash64(lit(config.seed), lit(level), "key")}
        )
        rounded = materialize(
            map_groups(
                nodes, ["origin", "node"], _round_node_copies, nodes.schema
            ).drop("draw")
        )
        results.append(rounded.where(is_integer))
        nodes = rounded.where(~is_integer)
        if nodes.isEmpty():
            return union_all(results).withColumn("copies", col("copies").cast("bigint"))


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, DataFrame):
        weights = config.weights.groupBy(struct("source").alias("origin")).agg(
            F.sum("weight").alias("weight")
        )
        return sources.join(weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    ranked = with_exclusive_prefix_sum(
        sources, "rank", lit(1), [col("origin.source").asc_nulls_last()]
    )
    round_robin_weight = lit(list(map(float, config.weights)))[
        col("rank") % len(config.weights)
    ]
    return ranked.withColumn("weight", round_robin_weight).drop("rank")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its repeat cap."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * config.max_repeats
        total, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        updated = (
            (total * config.share - capped_size * config.max_repeats) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if updated <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, size * config.max_repeats)
            )
        words_per_weight = updated


def _round_node_copies(node: pa.Table) -> Columns:
    # Process large documents first, so that the one left fractional tends to be small.
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    draws = node["draw"].to_numpy() % 2**32 / 2**32
    integer_parts, fractions = np.divmod(node["copies"].to_numpy(), 1)
    copies = integer_parts + pivotal_round(
        fractions.tolist(), node["size"].to_pylist(), draws.tolist()
    )
    if node["last_node"][0].as_py() == 0:
        copies = np.floor(copies + 0.5)
    return node.set_column(
        node.column_names.index("copies"), "copies", [copies]
    ).columns


def pivotal_round(
    fractions: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the size-weighted sum.

    ``draws`` are independent uniform random numbers between 0 and 1.
    """
    rounded, pivot = list(fractions), None
    for i, draw in enumerate(draws):
        if not 0 < rounded[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pivot_mass = rounded[pivot] * sizes[pivot]
        total_mass = pivot_mass + rounded[i] * sizes[i]
        min_mass = max(total_mass - sizes[i], 0)
        max_mass = min(total_mass, sizes[pivot])
        winner, loser = (
            (pivot, i)
            if draw * (max_mass - min_mass) < pivot_mass - min_mass
            else (i, pivot)
        )
        rounded[winner] = min(total_mass / sizes[winner], 1.0)
        rounded[loser] = min(max(total_mass - sizes[winner], 0) / sizes[loser], 1.0)
        pivot = next((j for j in (winner, loser) if 0 < rounded[j] < 1), None)
    return rounded
