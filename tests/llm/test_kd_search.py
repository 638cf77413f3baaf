import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwatch.llm.kd_search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    KdTree,
    Metric,
    quantize,
    top_k,
)
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
METRIC_TERMS = {
    INNER_PRODUCT: lambda x, y: x * y,
    EUCLIDEAN: lambda x, y: -((x - y) ** 2),
}


def brute_force_top_k(rows, queries, k, metric=INNER_PRODUCT) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = {
            vec_id: sum(
                METRIC_TERMS[metric](*pair)
                for pair in zip_longest(query, vector, fillvalue=0)
            )
            for vec_id, vector in rows
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(result)


def collect_top_k(spark, rows, queries, k, **options) -> list[tuple]:
    input_dfs = [
        with_conflicting_columns(spark.createDataFrame(data, VECTOR_SCHEMA))
        for data in (rows, queries)
    ]
    return sorted(map(tuple, top_k(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize("metric", METRIC_TERMS, ids=["inner_product", "euclidean"])
def test_sharded_search_is_exact_with_ties_and_skew(spark, metric):
    matrix = np.random.default_rng(1).integers(-4, 5, (900, 5))
    matrix[::3] = 4
    rows = list(enumerate(matrix.tolist(), -50))
    actual = collect_top_k(
        spark,
        rows,
        rows[::20],
        10,
        metric=metric,
        shard_rows=200,
        block_rows=20,
        leaf_rows=8,
    )
    assert actual == brute_force_top_k(rows, rows[::20], 10, metric)


def test_shards_with_fewer_than_k_rows(spark):
    rows = [(i, [i % 4, -i]) for i in range(9)]
    assert collect_top_k(spark, rows, rows[:2], 20, shard_rows=3) == brute_force_top_k(
        rows, rows[:2], 20
    )


def test_prunes_bounding_boxes_and_prunes_more_with_score_threshold():
    vectors = np.random.default_rng(2).integers(0, 1000, (20_000, 3)).astype(float)
    scanned_leaf_sizes = []

    def score_and_count(leaf, query):
        scanned_leaf_sizes.append(len(leaf))
        return EUCLIDEAN.scores(leaf, query)

    tree = KdTree.build(np.arange(len(vectors)), vectors, 32)
    metric = Metric(score_and_count, EUCLIDEAN.best_in_box)
    assert (
        len(tree.search(vectors[0], 10, metric)) == 10 and sum(scanned_leaf_sizes) < 400
    )
    scanned_leaf_sizes.clear()
    assert (
        tree.search(vectors[0] + 5000, 10, metric, to_beat={"score": -100, "id": 0})
        == []
        == scanned_leaf_sizes
    )


def test_handles_nulls_duplicate_ids_ragged_vectors_and_large_values(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [1, 1, 9]),
        (4, [2**53 + 1, 0]),
        (5, [2**53, 0]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [5, 5]), (1, [3]), (1, [4])]
    assert collect_top_k(
        spark, rows, [rows[0], rows[0], rows[2], rows[6]], 4
    ) == brute_force_top_k(valid_rows, [rows[0], rows[2]], 4)


def test_empty_tables(spark):
    assert (
        collect_top_k(spark, [], [(1, [1])], 3)
        == []
        == collect_top_k(spark, [(1, [1])], [], 3)
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    float_df = spark.createDataFrame(
        [(1, [0.5, -0.0001, math.nan, -math.inf, None])],
        "vec_id int, vector array<float>",
    )
    assert float_df.select(quantize(F.col("vector"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="quantize"):
        top_k(float_df, float_df, 1)
