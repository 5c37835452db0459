"""Weighted PageRank implemented with joins and aggregations.

Two kinds of auxiliary vertex keep every step linear in the input size:

* A node's score is the value received over its incoming edges plus a baseline that is equal for all nodes. A single
  *common* vertex stores the baseline and propagates it on behalf of every node, so an iteration never has to wait for
  a global aggregate.
* A *hub* represents an edge from each of its m senders to each of its n receivers. It sums the senders' contributions
  and forwards the sum to each receiver, which takes m + n links instead of m * n.
"""

from dataclasses import dataclass
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rollmatch.frames import create_literal_df, union_all
from rollmatch.functions.aggregates import total
from rollmatch.skew.hot_keys import HotKeys, find_hot_keys
from rollmatch.skew.joins import lookup_join
from rollmatch.workspace import materialize

CHECKPOINT_INTERVAL = 5
"""Number of steps between checkpoints. They run as one query, so they reuse a single shuffle of the links."""

_COMMON_VERTEX_ID = -1


def page_rank(
    edges: DataFrame, hubs: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return each ``node`` with its ``score``, ``weight_in`` and ``weight_out``, starting from uniform scores.

    A dangling node (one without outgoing edges) distributes its score evenly over all nodes, so the scores sum to 1.

    :param edges: ``src``, ``dst`` and ``weight``
    :param hubs: one row per ``hub`` and ``node``, with the flags ``sends`` and ``receives``, and the hub's
        ``n_senders`` and ``n_receivers``, both at least 2. Each sender has weight 1 to every receiver but itself.
    """
    edges = materialize(edges)
    vertices = materialize(_build_vertices(edges, hubs))
    nodes = vertices.where(~col("vertex.is_hub"))
    n_nodes = max(nodes.count(), 1)
    links = materialize(
        _build_transitions(_arcs(edges, hubs), vertices, n_nodes, damping)
    )

    iteration_steps = [
        _PropagationStep.over(
            links.where(~col("into_hub")), restart=(1 - damping) / n_nodes
        )
    ]
    initial_values = create_literal_df(
        edges.sparkSession,
        [{"id": lit(_COMMON_VERTEX_ID).cast("bigint"), "value": 1 / n_nodes}],
    )
    if not hubs.isEmpty():
        # Self-loops preserve the values of all other vertices while the hubs aggregate their inputs.
        self_loops = (
            union_all([nodes, initial_values])
            .select("id", "id", lit(1.0))
            .toDF("src", "dst", "share")
        )
        iteration_steps.insert(
            0, _PropagationStep.over(union_all([links.where("into_hub"), self_loops]))
        )

    values = initial_values
    for batch in batched(iteration_steps * iterations, CHECKPOINT_INTERVAL):
        for step in batch:
            values = step.apply(values)
        values = materialize(values)
    baseline = (
        values.where(col("id") == _COMMON_VERTEX_ID).select(total("value")).first()[0]
    )
    score = (coalesce("value", lit(0.0)) + baseline).alias("score")
    return nodes.join(values, "id", "left").select(
        col("vertex.name").alias("node"), score, "weight_in", "weight_out"
    )


@dataclass(frozen=True)
class _PropagationStep:
    """Propagates a ``share`` of each ``src``'s value to its ``dst`` and adds ``restart`` to the common vertex."""

    links: DataFrame
    hot: HotKeys
    restart: float

    @classmethod
    def over(cls, links: DataFrame, restart: float = 0.0) -> Self:
        return cls(
            links.select("src", "dst", "share"), find_hot_keys(links, ["src"]), restart
        )

    def apply(self, values: DataFrame) -> DataFrame:
        contributions = lookup_join(
            self.links, values.toDF("src", "value"), ["src"], hot=self.hot
        ).withColumnRenamed("dst", "id")
        restart = when(col("id") == _COMMON_VERTEX_ID, self.restart).otherwise(0.0)
        return contributions.groupBy("id").agg(
            (F.sum(col("share") * col("value")) + restart).alias("value")
        )


def _vertex(column_name: str, is_hub: bool = False) -> Column:
    return struct(col(column_name).alias("name"), lit(is_hub).alias("is_hub"))


def _build_vertices(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return each node and hub as a ``vertex`` with a numeric ``id`` and its weighted degrees, with hubs expanded."""
    sends = col("sends").cast("int")
    receives = col("receives").cast("int")
    zero = lit(0)
    hub_weight_in = receives * (col("n_senders") - sends)
    hub_weight_out = sends * (col("n_receivers") - receives)
    endpoints = (
        edges.select(_vertex("dst"), "weight", zero),
        edges.select(_vertex("src"), zero, "weight"),
        hubs.select(_vertex("node"), hub_weight_in, hub_weight_out),
        hubs.select(_vertex("hub", is_hub=True), zero, zero),
    )
    return (
        union_all(df.toDF("vertex", "weight_in", "weight_out") for df in endpoints)
        .groupBy("vertex")
        .agg(
            total("weight_in").alias("weight_in"),
            total("weight_out").alias("weight_out"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _arcs(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the directed edges between vertices. A negative self-loop cancels what a hub returns to its own sender."""
    node = _vertex("node")
    hub = _vertex("hub", is_hub=True)
    arcs = (
        edges.select(_vertex("src"), _vertex("dst"), "weight"),
        hubs.where("sends").select(node, hub, lit(1)),
        hubs.where("receives").select(hub, node, lit(1)),
        hubs.where("sends AND receives").select(node, node, lit(-1)),
    )
    return union_all(df.toDF("source", "target", "weight") for df in arcs)


def _build_transitions(
    arcs: DataFrame, vertices: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Return the transition weight (``share``) between vertex ids, with ``into_hub`` flagging hub destinations."""
    sources = vertices.select("vertex", "id", "weight_out").toDF(
        "source", "src", "weight_out"
    )
    targets = vertices.select("vertex", "id").toDF("target", "dst")
    from_hub = col("source.is_hub")
    into_hub = col("target.is_hub")
    share = when(from_hub, 1.0).otherwise(damping * col("weight") / col("weight_out"))
    arcs_with_ids = lookup_join(
        lookup_join(arcs, sources, ["source"]),
        targets,
        ["target"],
        hot=find_hot_keys(arcs, ["target"]),
    )
    dangling_nodes = sources.where(~from_hub & (col("weight_out") == 0))

    src_with_common = explode(
        when(from_hub, array("src")).otherwise(array("src", lit(_COMMON_VERTEX_ID)))
    )
    links = (
        arcs_with_ids.select(src_with_common, "dst", share, into_hub),
        dangling_nodes.select(
            src_with_common, lit(_COMMON_VERTEX_ID), lit(damping / n_nodes), lit(False)
        ),
        # This self-loop keeps the common vertex in each step's output when there are no dangling nodes.
        create_literal_df(
            arcs.sparkSession,
            [
                {
                    "src": _COMMON_VERTEX_ID,
                    "dst": _COMMON_VERTEX_ID,
                    "share": 0.0,
                    "into_hub": False,
                }
            ],
        ),
    )
    all_links = union_all(df.toDF("src", "dst", "share", "into_hub") for df in links)
    return all_links.groupBy("src", "dst", "into_hub").agg(
        F.sum("share").alias("share")
    )
