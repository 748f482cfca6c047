from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.frames import create_arrow_dataframe
from rollbook.llm.ball_tree import BallTree, TopKResults
from rollbook.llm.top_k_search import quantise, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, queries, k=5):
    top_k = Counter()
    for query_id, query in queries:
        candidates = [row for row in vectors if row[0] != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        top_k.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )
    return top_k


def test_many_shards_blocks_and_ties_match_brute_force(spark):
    points = np.random.default_rng(0).integers(-3, 4, (1500, 5))
    points[::3] = 3
    rows = list(enumerate(points.tolist()))
    df = create_arrow_dataframe(spark, rows, VECTORS_SCHEMA)
    result = top_inner_products(
        df, df.filter("vec_id % 20 = 0"), 5, 150, block_queries=30
    )
    assert Counter(map(tuple, result.collect())) == brute_force(rows, rows[::20])


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (-3, [0.0, 2.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [-float("inf")],
    ]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 10)]
    df = create_arrow_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    df = df.withColumn("vector", quantise("embedding"))
    df = df.withColumns({"shard": lit(7), "rank": lit(1)})
    quantised_rows = [
        (0, [128, -1]),
        (0, [128, -1]),
        (1, [256]),
        (2, []),
        (-3, [0, 512, 2304]),
    ]
    actual = top_inner_products(df, df).collect()
    assert Counter(map(tuple, actual)) == brute_force(quantised_rows, quantised_rows)


def test_scores_are_exact_for_large_norm_candidates_and_queries(spark):
    rows = [(n, [n % 7 - 3, n % 5, 0, 0]) for n in range(200)]
    rows += [
        (200, [2**40 + 1, 0, 0, 0]),
        (201, [0, 2**60 + 1, 0, 0]),
        (202, [-(2**40), 0, 0, 0]),
    ]
    rows += [(203, [0, 0, 2**40, 2**40]), (204, [0, 0, 2**40 + 1, -(2**40)])]
    df = create_arrow_dataframe(spark, rows, VECTORS_SCHEMA)
    actual = top_inner_products(df, df, shard_vectors=150).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, rows)


def make_quantised_df(spark, embeddings):
    df = create_arrow_dataframe(
        spark, list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    return df.withColumn("vector", quantise("embedding"))


def test_allows_components_outside_bigint_range_when_scores_fit(spark):
    df = make_quantised_df(spark, [[2.0**100, -(2.0**99), 1.0], [1.0, 2.0, 3.0]])
    quantised_rows = [(0, [2**108, -(2**107), 256]), (1, [256, 512, 768])]
    actual = top_inner_products(df, df).collect()
    assert Counter(map(tuple, actual)) == brute_force(quantised_rows, quantised_rows)


@pytest.mark.parametrize("component", [3e38, -3e38])
def test_raises_when_top_score_overflows_bigint(spark, component):
    df = make_quantised_df(spark, [[component], [1 / 256]])
    with pytest.raises(Exception, match="overflows a bigint"):
        top_inner_products(df, df).collect()


def test_handles_empty_candidates_or_queries(spark):
    non_empty_df = create_arrow_dataframe(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_arrow_dataframe(spark, [], VECTORS_SCHEMA)
    assert top_inner_products(empty_df, non_empty_df).collect() == []
    assert top_inner_products(non_empty_df, empty_df).collect() == []


def test_bounds_and_shared_score_thresholds_prune_clustered_vectors():
    rng = np.random.default_rng(1)
    points = rng.integers(-900, 900, (40, 8)).repeat(200, axis=0) + rng.integers(
        0, 9, (8000, 8)
    )
    tree = BallTree(points, np.arange(8000))
    queries = points[::400]
    query_ids = np.full(20, -1)
    baseline = TopKResults(np.full(20, np.iinfo(np.int64).min), query_ids, 5)
    tree.search(queries, query_ids, baseline)
    assert (baseline.scores == -np.sort(-queries @ points.T)[:, :5]).all()
    assert baseline.products < 0.3 * 20 * 8000
    with_threshold = TopKResults(10 * baseline.scores[:, 0], query_ids, 5)
    tree.search(queries, query_ids, with_threshold)
    assert with_threshold.products == 0
