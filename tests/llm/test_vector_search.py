"""Tests that ball-tree search matches brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import ball_tree, queries
from tillhouse.llm.vector_search import top_inner_products
from tillhouse.sources.lookups import create_lookup_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def find_top_k_brute_force(rows, k):
    quantized = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in {row for row in quantized if row[0] % 20 == 0}:
        scored = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in quantized
            if i != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(results)


def search(spark, rows, k, **options):
    vectors_df = create_lookup_table(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "score", F.lit("old")
    )
    query_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    return sorted(top_inner_products(query_df, vectors_df, k, **options).collect())


def test_ties_across_many_shards_and_blocks(spark_at_scale):
    vectors = np.random.default_rng(0).integers(-2, 3, (900, 4)) / 64
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -40))
    actual = search(spark_at_scale, rows, 7, shard_rows=40, block_queries=16)
    assert actual == find_top_k_brute_force(rows, 7)


def test_edge_case_vectors_and_fewer_rows_than_k(spark):
    valid_rows = [
        (0, [0.5, -0.51]),
        (0, [0.5, -0.51]),
        (1, [0.0, 0.0]),
        (2, [1.0]),
        (3, []),
    ]
    valid_rows += [
        (20, [2e7 + 1 / 64, 0.3]),
        (4, [2e7 + 1 / 64, 0.2]),
        (5, [-0.001, 0.001, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (40, None),
        (60, [1.0, None]),
        (6, [math.nan, 1.0]),
    ]
    invalid_rows += [(7, [1.0, -math.inf])]
    assert search(spark, valid_rows + invalid_rows, 20) == find_top_k_brute_force(
        valid_rows, 20
    )
    with pytest.raises(Exception, match="score of 8 for query .* does not fit a long"):
        search(spark, [*valid_rows, *invalid_rows, (8, [1e300, 0.0])], 20)


def test_large_norm_vectors_work_as_candidates_and_queries(spark):
    rows = [(0, [0.5, 0.5]), (1, [1e8, 0.1]), (2, [1e300, -1e300]), (3, [-1e300, 0.0])]
    rows += [(20, [0.0, 0.0, 1e8 + 1 / 64]), (4, [0.1, 0.2, 2e7 + 1 / 64])]
    rows += [(5, [0.3, 0.3, 0.3, 1.7e308])]
    actual = search(spark, rows, 5)
    assert actual == find_top_k_brute_force(
        [(vec_id, vector[:3]) for vec_id, vector in rows], 5
    )
    assert actual[0] == (0, 1, 1, 32 * (64 * 10**8 + 6))


@np.errstate(over="ignore", invalid="ignore")
def test_overflowing_bounds_do_not_prune_points():
    points = np.random.default_rng(3).integers(-99, 99, (500, 4)).astype(np.float64)
    points[::50, 3], query_vectors = 1e308, np.array([[3.0, -2.0, 5.0, 0.0]])
    min_scores = np.array([ball_tree.NO_SCORE])
    self_ranges = np.zeros((1, 2), int)
    indices, _ = ball_tree.search_tree(
        ball_tree.build_tree(points, 8),
        points,
        query_vectors,
        min_scores,
        self_ranges,
        60,
    )
    assert np.array_equal(
        indices[0], np.argsort(-points @ query_vectors[0], kind="stable")[:60]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_prunes_most_leaves_for_clustered_points(monkeypatch):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-900, 900, (64, 8)), 64, 0) + rng.integers(
        -9, 9, (4096, 8)
    )
    tree = ball_tree.build_tree(points, 16)
    admit_calls = []
    original_admit = ball_tree._admit
    monkeypatch.setattr(
        ball_tree, "_admit", lambda *args: admit_calls.append(original_admit(*args))
    )
    min_scores = np.array([ball_tree.NO_SCORE])
    self_ranges = np.zeros((1, 2), int)
    indices, _ = ball_tree.search_tree(
        tree, points, points[:1], min_scores, self_ranges, 5
    )
    assert np.array_equal(
        indices[0], np.argsort(-points @ points[0], kind="stable")[:5]
    )
    assert len(admit_calls) < 256 / 4


def test_job_searches_all_embeddings(spark, small_dir):
    embeddings_df = queries.read_corpus(spark, small_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    actual = sorted(queries.nearest_embeddings(spark, small_dir).collect())
    assert actual == find_top_k_brute_force(embeddings_df.collect(), 20)
