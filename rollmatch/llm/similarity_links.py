"""Cluster vectors into connected components, linking those whose exact weighted Jaccard similarity meets a threshold.

No similar pair within an LSH bucket is missed and bucket sizes are not capped, yet all-pairs enumeration is avoided:

1. Each member is compared with its bucket's *pivot*, the most typical text. This links most duplicates in linear time.
2. Members of buckets that still span multiple groups are *unresolved*. An unresolved text *probes* another group only
   if they share one of their rarest shingles, as similar texts must (prefix filtering). Common boilerplate alone
   therefore does not trigger a comparison.
3. A group is compared with its probes in tiles of bounded size, and each tile emits at most one link per probe.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollmatch.frames import prefix_columns
from rollmatch.llm.arrays import row_sums, to_flat_bytes
from rollmatch.llm.tasks import Columns, map_groups, map_rows
from rollmatch.llm.weighted_minhash import elementwise_min_weights
from rollmatch.operators.graph import connected_components
from rollmatch.skew.groups import SkewAwareGroups, with_group_totals
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import skewed_inner_join, lookup_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.workspace import materialize

TILE_WEIGHT = 200_000
"""Target total weight for each side of a tile, equivalent to about 1 MB of vectors."""

_WEIGHTED_VECTOR_COLUMNS = ("total", "features", "weights")


def find_linked_groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ``group`` of each linked ``digest``, given the output of :func:`tf_idf.build_shingle_vectors`."""
    members = vectors.select("digest", "rarity", explode("buckets").alias("bucket"))
    hot_keys = find_hot_keys(members, ["bucket"])
    buckets = (
        SkewAwareGroups.of(members, ["bucket"], hot_keys)
        .with_totals(pivot=F.min(struct("rarity", "digest")))
        .rows()
    )
    pivot_pairs = buckets.select("bucket", "digest", col("pivot.digest").alias("other"))
    pivot_pairs = materialize(pivot_pairs.where("digest != other"))
    weighted = vectors.select("digest", *_WEIGHTED_VECTOR_COLUMNS)
    groups = materialize(
        _groups(
            _verified(
                materialize(pivot_pairs.drop("bucket").distinct()), weighted, threshold
            )
        )
    )

    grouped = pivot_pairs.join(groups, "digest", "left").withColumn(
        "group", coalesce("group", "digest")
    )
    group_ranges = (
        SkewAwareGroups.of(grouped, ["bucket"], hot_keys)
        .with_totals(first=F.min("group"), last=F.max("group"))
        .rows()
    )
    unresolved = materialize(
        group_ranges.where("first != last").select("group", "digest").distinct()
    )
    if unresolved.isEmpty():
        return groups
    probes = materialize(_build_probes(unresolved.join(vectors, "digest")))
    new_links = materialize(_links_in_tiles(probes, unresolved, weighted, threshold))
    return groups if new_links.isEmpty() else _groups(new_links.union(groups))


def _verified(pairs: DataFrame, weighted: DataFrame, threshold: float) -> DataFrame:
    """Return the (``digest``, ``other``) pairs that meet the similarity threshold. Only ``other`` may be skewed."""

    def compute_similarity(batch: pa.RecordBatch) -> Columns:
        columns = (
            batch.select(["features", "weights", "other_features", "other_weights"])
            .to_pydict()
            .values()
        )
        arrays = (
            map(np.frombuffer, pair, [np.uint64, np.float32] * 2)
            for pair in zip(*columns, strict=True)
        )
        shared = np.array(
            [elementwise_min_weights(*pair).sum(dtype=np.float64) for pair in arrays]
        )
        return [
            _jaccard(shared, batch["total"].to_numpy(), batch["other_total"].to_numpy())
        ]

    others = prefix_columns(
        weighted, "other_", _WEIGHTED_VECTOR_COLUMNS
    ).withColumnRenamed("digest", "other")
    joined = lookup_join(
        pairs, _prefilter_vectors(others, pairs, "other"), ["other"]
    ).join(_prefilter_vectors(weighted, pairs, "digest"), "digest")
    scored = map_rows(
        joined, compute_similarity, "similarity double", keep=["digest", "other"]
    )
    return scored.where(col("similarity") >= threshold).drop("similarity")


def _build_probes(members: DataFrame) -> DataFrame:
    """Pair each ``digest`` with every other ``group`` that may contain a similar text.

    For each shared shingle, the group with fewer texts containing it is the probe side.
    """
    entries = members.select(
        "group", "digest", "total", inline(arrays_zip("rarest", "heaviest_partner"))
    )
    postings = (
        SkewAwareGroups.of(materialize(entries), ["rarest"])
        .with_totals(lightest=F.min("total"), first=F.min("group"), last=F.max("group"))
        .where(
            (col("first") != col("last")) & (col("lightest") <= col("heaviest_partner"))
        )
        .with_totals(within=["group"], size=count("*"))
        .rows()
    )
    rank = struct("size", "group").alias("rank")
    postings = materialize(
        postings.select("rarest", rank, "digest", "total", "heaviest_partner")
    )
    target_groups = postings.groupBy("rarest", col("rank").alias("rival")).agg(
        F.min("total").alias("lightest"), F.max("heaviest_partner").alias("heaviest")
    )
    may_match = (col("lightest") <= col("heaviest_partner")) & (
        col("total") <= col("heaviest")
    )
    candidates = skewed_inner_join(postings, target_groups, ["rarest"]).where(
        (col("rank") < col("rival")) & may_match
    )
    return candidates.select("rival.group", "digest").distinct()


def _links_in_tiles(
    probes: DataFrame, members: DataFrame, weighted: DataFrame, threshold: float
) -> DataFrame:
    is_probe = col("is_probe")
    targets = members.join(probes.select("group").distinct(), "group", "left_semi")
    combined = probes.withColumn("is_probe", lit(True)).union(
        targets.withColumn("is_probe", lit(False))
    )
    combined = materialize(combined.join(weighted.select("digest", "total"), "digest"))
    with_weights = with_group_totals(
        combined,
        ["group"],
        probe_weight=F.sum(when(is_probe, col("total"))),
        target_weight=F.sum(when(~is_probe, col("total"))),
    )

    def assign_blocks(weight_col: str, is_own_side: Column) -> Column:
        """Hash a vector to one block on its own side, and replicate it to every block on the other side."""
        n_blocks = ceil(F.round(weight_col) / TILE_WEIGHT)
        own_block = array(pmod(xxhash64("digest"), n_blocks))
        return explode(
            when(is_own_side, own_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    tiles = with_weights.drop("total").join(
        _prefilter_vectors(weighted, combined, "digest"), "digest"
    )
    tiles = tiles.withColumn("row", assign_blocks("probe_weight", is_probe))
    tiles = tiles.withColumn("column", assign_blocks("target_weight", ~is_probe))
    link_fn = partial(_link_tile, threshold=threshold)
    return map_groups(
        tiles, ["group", "row", "column"], link_fn, "digest binary, other binary"
    )


def _link_tile(tile: pa.Table, threshold: float) -> Columns:
    targets = tile.filter(pc.invert(tile["is_probe"]))
    links = {}
    features, byte_offsets = to_flat_bytes(targets["features"].combine_chunks())
    features = features.view(np.uint64)
    weights = to_flat_bytes(targets["weights"].combine_chunks())[0].view(np.float32)
    for probe in tile.filter(tile["is_probe"]).to_pylist():
        probe_vector = np.frombuffer(probe["features"], np.uint64), np.frombuffer(
            probe["weights"], np.float32
        )
        shared = row_sums(
            elementwise_min_weights(features, weights, *probe_vector), byte_offsets // 8
        )
        match_idx = np.flatnonzero(
            _jaccard(shared, probe["total"], targets["total"].to_numpy()) >= threshold
        )
        if len(match_idx):
            links[probe["digest"]] = targets["digest"][match_idx[0]].as_py()
    return [list(links), list(links.values())]


def _prefilter_vectors(
    vectors: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Drop vectors with no match in the materialized ``keys_df`` before the shuffle, if ``keys_df`` is small enough."""
    return Prefilter.of(keys_df, join_key, for_wide_rows=True).near(vectors)


def _jaccard(
    shared: np.ndarray, total: np.ndarray | float, other_total: np.ndarray
) -> np.ndarray:
    return shared / (total + other_total - shared)


def _groups(links: DataFrame) -> DataFrame:
    return (
        connected_components(links.toDF("src", "dst"))
        .select("node", "component")
        .toDF("digest", "group")
    )
