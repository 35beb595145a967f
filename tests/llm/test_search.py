"""Tests for top-k search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meristem.llm import queries
from meristem.llm.kd_tree import KdTree, as_matrix
from meristem.llm.search import build_index, quantize, search_top_k
from tests.comparing import assert_matches_sql, sorted_rows
from tests.llm.building import with_clashing_columns

SCHEMA = "vec_id LONG, vector ARRAY<LONG>"


class ReadCountingPoints:
    """Wrapper around a k-d tree's points that counts how many are read."""

    def __init__(self, points: np.ndarray):
        self.points, self.reads = points, 0

    def __getitem__(self, leaf: slice) -> np.ndarray:
        self.reads += leaf.stop - leaf.start
        return self.points[leaf]


@pytest.mark.parametrize("spread", [1, 1_000])
def test_kd_tree_reads_few_points_even_with_ties(spread):
    points = np.random.default_rng(0).integers(-spread, spread, (20_000, 3))
    tree = KdTree.build(np.arange(20_000), points, leaf_size=16)
    query = np.array([3, -1, 2])
    points_spy = ReadCountingPoints(tree.points)
    hits = tree._replace(points=points_spy).search(query, 5, (-math.inf, 0), None)
    assert (
        hits
        == sorted(zip((points @ query).tolist(), range(0, -20_000, -1)), reverse=True)[
            :5
        ]
    )
    assert points_spy.reads < 500
    assert tree.search(query, 5, hits[2], None) == hits[:2]


def test_sharded_search_with_heavily_duplicated_vector_matches_brute_force(spark):
    points = np.random.default_rng(1).integers(-3, 4, (600, 6))
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = build_index(vectors_df, shard_size=50, leaf_size=4)
    expected = [
        (query_id, rank, match_id, -negated_score)
        for query_id in range(0, 600, 7)
        for rank, (negated_score, match_id) in enumerate(
            sorted(
                (-points[query_id] @ points[n], n) for n in range(600) if n != query_id
            )[:4],
            start=1,
        )
    ]
    assert (
        sorted_rows(search_top_k(index, vectors_df.where("vec_id % 7 = 0"), 4))
        == expected
    )


def test_handles_edge_case_vectors(spark):
    embeddings = [
        *[(0, [0.5, -0.001])] * 2,
        *[(1, [1.0, 1.0]), (1, [2.0, 0.0]), (2, [0.25]), (3, []), (4, [0.0, 1.0, 9.0])],
        *[
            (5, None),
            (6, [None, 1.0]),
            (7, [math.nan, 1.0]),
            (8, [-math.inf]),
            (None, [1.0]),
        ],
    ]
    embeddings_df = spark.createDataFrame(
        embeddings, "vec_id INT, embedding ARRAY<FLOAT>"
    )
    vectors_df = with_clashing_columns(
        embeddings_df.withColumn("vector", quantize(F.col("embedding")))
    )
    result_df = search_top_k(
        build_index(vectors_df, 2), vectors_df.where("vec_id IN (0, 7)"), 5
    )
    assert sorted_rows(result_df) == [
        (0, 1, 1, 32512),
        (0, 2, 2, 8192),
        (0, 3, 3, 0),
        (0, 4, 4, -256),
    ]


def test_rejects_vectors_whose_scores_could_overflow():
    with pytest.raises(OverflowError):
        as_matrix(pa.array([[2**31, 0]]))


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    assert search_top_k(build_index(empty_df), single_row_df, 5).isEmpty()
    assert search_top_k(build_index(single_row_df), empty_df, 5).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, "nearest_embeddings", sample_dir)
