import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm import jobs
from rollmatch.llm.top_k import BlockIndex, quantize, search_top_k
from tests.helpers import to_multiset, frame

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def filter_valid(records: list[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in records
            if vec_id is not None and vector is not None and None not in vector
        ]

    results = []
    for query_id, query in set(filter_valid(queries)):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def search(spark, queries: list[tuple], rows: list[tuple], k: int, **size_options: int):
    extra_columns = dict.fromkeys(["group", "number", "cell", "score"], lit("extra"))
    return search_top_k(
        *(
            frame(spark, VECTOR_SCHEMA, side).withColumns(extra_columns)
            for side in (queries, rows)
        ),
        k,
        **size_options,
    )


@pytest.mark.parametrize("largest", [1, 200, 10**9])
def test_search_across_segments_and_batches_matches_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    rows = list(
        zip(
            rng.permutation(400).tolist(),
            rng.integers(-largest, largest + 1, (400, 6)).tolist(),
        )
    )
    result_df = search(
        spark, rows[:30], rows, 5, block_size=4, segment_size=90, batch_size=7
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[:30], rows, 5))


def test_edge_case_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (1, [-5, 0]), (4, []), (-5, [3, -1, 7])]
    rows += [(2, None), (3, [1, None]), (None, [9, 9])]
    assert to_multiset(
        search(spark, rows, rows, 4, block_size=2, segment_size=2)
    ) == to_multiset(brute_force_top_k(rows, rows, 4))


@pytest.mark.parametrize(
    ("queries", "rows"),
    [([], []), ([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_queries_or_neighbours(spark, queries, rows):
    assert search(spark, queries, rows, 5).collect() == []


@pytest.mark.parametrize("noise", [0, 3])
def test_prunes_blocks_when_vectors_are_clustered(noise):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (40, 16)), 160, axis=0) + rng.integers(
        -noise, noise + 1, (6400, 16)
    )
    queries = vectors[::200]
    index = BlockIndex(vectors.astype(float), block_size=32)
    query_indices, positions, scores = index.search(
        queries.astype(float), 5, excluded=np.zeros((32, 2), int)
    )
    exact_scores = queries @ vectors.T
    top_positions = np.argsort(-exact_scores, axis=1, kind="stable")[:, :5]
    assert set(zip(query_indices, positions, scores)) == {
        (q, pos, exact_scores[q, pos]) for q in range(32) for pos in top_positions[q]
    }
    assert index.n_scored < 0.05 * 32 * 200


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.999, -0.001],), ([math.nan],), ([-math.inf],), ([None, 1.0],), (None,)]
    quantized = (
        frame(spark, "x array<float>", rows).select(quantize(col("x"), 256)).collect()
    )
    assert [vector for (vector,) in quantized] == [[255, -1], None, None, None, None]


def test_job_matches_reference_sql(spark, large_sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(jobs.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert to_multiset(jobs.nearest_vectors(spark, large_sample_dir)) == to_multiset(
        expected
    )
