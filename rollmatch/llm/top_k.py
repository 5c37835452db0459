"""Exact top-k inner-product search using block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are split into *blocks* of consecutive ids. A block's per-dimension maxima and minima give an upper bound on
the score of every vector in it. Each query visits blocks in descending order of that bound, scores them using their
forward index, and stops at the first block whose bound is below its k-th best score. Pruning is more effective when
adjacent vectors are similar or sparse. With unordered dense vectors, nearly every block is scored.

Spark pairs each *segment* of blocks with each *batch* of queries to form a *cell*, so neither side is broadcast or
loaded into memory in full.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from rollmatch.frames import filter_not_null
from rollmatch.llm.arrays import lengths_to_offsets, row_indices, positions_in_row
from rollmatch.llm.tasks import Columns, map_cogroups
from rollmatch.skew.hot_keys import repartition_for_fanout
from rollmatch.skew.timeline import with_exclusive_prefix_sum


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = 32,
    segment_size: int = 16_384,
    batch_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. Candidates with the query's own id are excluded,
    and if fewer than ``k`` remain, all are returned. Ties are broken by the smaller id. Rows with a null id, vector
    or component are ignored, and shorter vectors are zero-padded. Queries are deduplicated, but a duplicate
    candidate can occupy several ranks. Raises an error if a returned score overflows 64 bits.
    """
    query_df = _assign_groups(_filter_valid_vectors(queries).distinct(), batch_size)
    candidate_df = _assign_groups(_filter_valid_vectors(vectors), segment_size)
    n_batches = math.ceil(query_df.count() / batch_size)
    n_segments = math.ceil(candidate_df.count() / segment_size)

    def replicate_to_cells(
        df: DataFrame, n_replicas: int, group_stride: int, replica_stride: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            "partner", explode(sequence(lit(0), lit(max(n_replicas - 1, 0))))
        )
        cell_id = (
            col("group") * group_stride + col("partner").cast("bigint") * replica_stride
        )
        return repartition_for_fanout(
            replicated_df.select(cell_id.alias("cell"), "number", "vec_id", "vector"),
            "cell",
        )

    local_top_k = map_cogroups(
        replicate_to_cells(
            query_df, n_segments, group_stride=1, replica_stride=n_batches
        ),
        replicate_to_cells(
            candidate_df, n_batches, group_stride=max(n_batches, 1), replica_stride=1
        ),
        "cell",
        partial(_search_cell, k=k, block_size=block_size),
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select("vec_id", col("vector").cast("array<bigint>"))
    return filter_not_null(df, "vec_id", "vector").where(
        forall("vector", lambda x: x.isNotNull())
    )


def _assign_groups(df: DataFrame, size: int) -> DataFrame:
    """Number the rows in ascending id order and assign every ``size`` consecutive rows to one ``group``."""
    numbered_df = with_exclusive_prefix_sum(
        df, "number", lit(1), ["vec_id", xxhash64("vector")]
    )
    return numbered_df.withColumn("group", expr(f"number div {size}"))


def _search_cell(
    queries: pa.Table, segment: pa.Table, k: int, block_size: int
) -> Columns:
    if not len(queries) or not len(segment):
        return [[], [], [], []]
    segment = segment.sort_by("number")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = segment["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_aligned_matrices(
        queries["vector"].combine_chunks(), segment["vector"].combine_chunks()
    )
    self_match_ranges = np.stack(
        [candidate_ids.searchsorted(query_ids, side) for side in ("left", "right")],
        axis=1,
    )
    query_idx, positions, scores = BlockIndex(candidate_matrix, block_size).search(
        query_matrix, k, self_match_ranges
    )
    return [
        queries["number"].to_numpy()[query_idx],
        query_ids[query_idx],
        candidate_ids[positions],
        scores,
    ]


def _to_aligned_matrices(
    query_vectors: pa.ListArray, candidate_vectors: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield both sides zero-padded to the same width, as float64 if all sums stay exact and Python ints otherwise."""
    sides = [
        (side.flatten().to_numpy(), lengths_to_offsets(side.value_lengths().to_numpy()))
        for side in (query_vectors, candidate_vectors)
    ]
    width = max(int(np.diff(offsets).max()) for _, offsets in sides)
    max_product = math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in sides
    )
    fits_float64 = (max_product * width + 1) * len(candidate_vectors) < 2**53
    for values, offsets in sides:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[row_indices(offsets), positions_in_row(offsets)] = values
        yield matrix.astype(np.float64 if fits_float64 else object)


class BlockIndex:
    """Block-max index over one segment. ``n_scored`` counts the (query, block) pairs scored so far.

    Vectors are compared by a sort *key*, ``score * n_vectors - position``. The key breaks ties by position, so a
    later block that could at best tie with the k-th best result is also pruned.
    """

    _WIDEST_WAVE = 1 << 21

    def __init__(self, vectors: np.ndarray, block_size: int):
        self._size = len(vectors)
        self._block_size = block_size
        self._starts = np.arange(0, len(vectors), block_size)
        self._forward = np.split(vectors, self._starts[1:])
        self._maxima = np.maximum.reduceat(vectors, self._starts)
        self._minima = np.minimum.reduceat(vectors, self._starts)
        self.n_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, positions and scores of each query's top ``k`` vectors outside its ``excluded`` range.

        All queries advance together in rounds, doubling the number of blocks per round, so that one matrix
        multiplication scores a block for all queries that visit it in that round.
        """
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        upper_bounds = upper_bounds * self._size - self._starts
        block_order = np.argsort(-upper_bounds, axis=1)
        top_keys = np.full((len(queries), k), -math.inf, queries.dtype)
        active = np.arange(len(queries))
        n_visited = 0
        blocks_per_round = 1
        while n_visited < len(self._starts):
            active = active[
                upper_bounds[active, block_order[active, n_visited]]
                > top_keys[active].min(axis=1)
            ]
            if not len(active):
                break
            keys = self._score(
                queries[active],
                block_order[active, n_visited : n_visited + blocks_per_round],
                excluded[active],
            )
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            n_visited += blocks_per_round
            blocks_per_round = min(
                2 * blocks_per_round,
                1 + self._WIDEST_WAVE // (len(active) * self._block_size),
            )
        query_idx, slots = np.nonzero(top_keys > -math.inf)
        keys = -top_keys[query_idx, slots]
        return (
            query_idx,
            (keys % self._size).astype(np.int64),
            (-(keys // self._size)).astype(np.int64),
        )

    def _score(
        self, queries: np.ndarray, blocks: np.ndarray, excluded: np.ndarray
    ) -> np.ndarray:
        """Return, per query, the sort keys of all vectors in its row of ``blocks``."""
        keys = np.full((blocks.size, self._block_size), -math.inf, queries.dtype)
        slots_by_block = np.argsort(blocks, axis=None)
        for block, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(blocks.ravel())))
        ):
            if start < end:
                slots = slots_by_block[start:end]
                vectors = self._forward[block]
                query_idx = slots // blocks.shape[1]
                positions = self._starts[block] + np.arange(len(vectors))
                block_keys = queries[query_idx] @ vectors.T * self._size - positions
                block_keys[
                    (excluded[query_idx, :1] <= positions)
                    & (positions < excluded[query_idx, 1:])
                ] = -math.inf
                keys[slots, : len(vectors)] = block_keys
        self.n_scored += blocks.size
        return keys.reshape(len(queries), -1)
