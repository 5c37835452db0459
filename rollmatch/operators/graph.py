"""Graph connectivity algorithms over an edge table with the columns ``src`` and ``dst``.

Each iteration is materialized to shared storage to truncate lineage and keep recovery from executor loss cheap.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rollmatch.frames import filter_not_null
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.workspace import materialize

FEW_EDGES = 100_000
"""Edge count at or below which finishing in a single task is faster than starting another contraction iteration."""


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Every node merges into the node with the lowest hash in its neighbourhood, shrinking the graph by a constant
    factor. Even a single long chain takes a logarithmic number of iterations, each cheaper than the last.
    The graph is always contracted at least once; the remaining edges are counted before going to a single task.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not mappings or edges.count() > FEW_EDGES:
        endpoints = edges.withColumn("node", explode(array("src", "dst")))
        min_neighbour = F.min(
            least(
                _node_with_rank("src", seed=len(mappings)),
                _node_with_rank("dst", seed=len(mappings)),
            )
        )
        representatives = materialize(
            endpoints.groupBy("node").agg(min_neighbour["node"].alias("component"))
        )
        mappings.append(representatives)
        edges = materialize(_deduplicate_edges(_relabel_edges(edges, representatives)))

    components = materialize(_union_find_components(edges))
    for representatives in reversed(mappings):
        joined = lookup_join(
            representatives,
            components.toDF("component", "final"),
            ["component"],
            "left",
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task over at most :data:`FEW_EDGES` edges."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, schema = {}, None

        def find_root(node: object) -> object:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            schema = batch.schema
            for src, dst in zip(*batch.to_pydict().values(), strict=True):
                parent[find_root(src)] = find_root(dst)
        if parent:
            yield pa.record_batch(
                [list(parent), [find_root(node) for node in parent]], schema=schema
            )

    return (
        edges.coalesce(1)
        .mapInArrow(label_components, edges.schema)
        .toDF("node", "component")
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Point each ``src`` to its root by pointer jumping. Requires one ``dst`` per ``src`` and no cycles.

    Every iteration halves the path lengths, so a shallow forest converges in one or two.
    """
    while True:
        with_grandparent = materialize(
            lookup_join(forest, forest.toDF("dst", "further"), ["dst"], "left")
        )
        forest = with_grandparent.select("src", coalesce("further", "dst").alias("dst"))
        if filter_not_null(with_grandparent, "further").isEmpty():
            return forest


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of the materialized edges; ``mapping`` has one (old label, new label) row per node."""
    hot_keys = find_hot_keys(
        edges.select(explode(array("src", "dst")).alias("node")), ["node"]
    )
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            edges,
            mapping.toDF(endpoint, "new_name"),
            [endpoint],
            hot=hot_keys.found_in([endpoint]),
        )
        edges = joined.withColumn(endpoint, col("new_name")).drop("new_name")
    return edges


def _node_with_rank(endpoint: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return ordered.where(col("src") != col("dst")).distinct()
