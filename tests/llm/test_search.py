import math
import random

import pyarrow.parquet as pq
import pytest

from tallylake.llm.queries import nearest_vectors
from tallylake.llm.search import quantize, top_inner_products
from tests.llm.corpora import sort_rows, collect_sorted_rows

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in vectors:
        if query_id % query_stride == 0:
            scores = [
                (-sum(map(int.__mul__, query, candidate)), vec_id)
                for vec_id, candidate in vectors
                if vec_id != query_id
            ]
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
                yield query_id, rank, vec_id, (
                    -neg_score if -(2**63) <= -neg_score < 2**63 else None
                )


def run_search(spark, rows, query_stride, k, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = quantize(df.selectExpr("*", "1 AS weights", "2 AS shard", "3 AS score"))
    return collect_sorted_rows(
        top_inner_products(
            vectors.filter(f"vec_id % {query_stride} = 0"), vectors, k, **options
        ),
        *COLUMNS,
    )


def test_nearest_vectors_match_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert collect_sorted_rows(
        nearest_vectors(spark, small_dir), *COLUMNS
    ) == sort_rows(brute_force_top_k(rows, 20, 20))


@pytest.mark.parametrize(
    "density, scale", [(0.02, 1), (0.5, 0.02), (1, 50), (1, 10**6)]
)
def test_sharded_search_matches_brute_force_for_sparse_tied_and_large_vectors(
    spark, density, scale
):
    rng = random.Random(2)
    rows = [
        (n, [rng.uniform(-scale, scale) * (rng.random() < density) for _ in range(40)])
        for n in range(-9, 200)
    ]
    rows += [(200 + n, rows[0][1]) for n in range(30)]
    assert run_search(spark, rows, 3, 7, shard_rows=80, block_rows=50) == sort_rows(
        brute_force_top_k(rows, 3, 7)
    )


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    valid_rows = [
        (0, [0.5, -0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-0.001, 0.3, 0.9]),
        (3, [-0.001, 0.3, 0.9]),
        (12, [1e30]),
    ]
    invalid_rows = [
        (4, None),
        (6, [0.1, None]),
        (8, [math.nan]),
        (10, [-math.inf]),
        (None, [0.5]),
    ]
    assert run_search(spark, valid_rows + invalid_rows, 2, 20) == sort_rows(
        brute_force_top_k(valid_rows, 2, 20)
    )


def test_large_norm_vector_works_as_candidate_and_query(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1e8, 0.0])]
    assert run_search(spark, rows, 2, 1) == [
        (0, 1, 2, 4096 * 10**8),
        (2, 1, 0, 4096 * 10**8),
    ]


@pytest.mark.parametrize("k", [3, 70])
def test_scores_overflowing_int64_are_null_and_ranked_correctly(spark, k):
    rng = random.Random(5)
    rows = [
        (n, [rng.uniform(-1, 1) * [1, 1e7, 1e8, 1e30, 1e300][n % 5] for _ in range(3)])
        for n in range(60)
    ]
    rows += [
        (60, [1e30, 1e30, 1.0]),
        (61, [1e30, -1e30, 1.0]),
        (62, [1 / 64]),
        (63, [2.0**57]),
        (65, [-(2.0**57)]),
    ]
    assert run_search(spark, rows, 2, k, shard_rows=25, block_rows=20) == sort_rows(
        brute_force_top_k(rows, 2, k)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_result_is_empty_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, 2, 5) == []
