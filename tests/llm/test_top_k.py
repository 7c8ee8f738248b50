from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.top_k import (
    quantize,
    rotate_vectors,
    find_candidate_pairs,
    top_inner_products,
)
from tests.builders import collect_row_counts
from tests.comparison import assert_same_table
from tests.llm.corpus import run_reference_sql


def run_top_k_search(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    with_name_collisions = vectors.withColumns(
        dict.fromkeys(["row", "score", "rank", "asks"], F.lit("extra"))
    )
    return collect_row_counts(
        top_inner_products(
            with_name_collisions, F.col("vec_id") % 10 == 0, 5, **options
        )
    )


def brute_force_top_k(rows):
    expected = set()
    for query_index, (query_id, query) in enumerate(rows):
        if query_id % 10 == 0:
            candidates = rows[:query_index] + rows[query_index + 1 :]
            ranked = sorted(
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            expected |= {
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
            }
    return Counter(expected)


@pytest.mark.parametrize("block_values", [200, 1 << 20])
def test_top_k_matches_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (400, 8)) * rng.choice([1, 1, 2, 9], (400, 1))
    rows = [*enumerate(matrix.tolist())] + [
        (500 + n, [9, 9, 9, 0, 0, 0, 0, 1]) for n in range(150)
    ]
    rows += [
        (700, [0] * 8),
        (710, []),
        (720, [50, -50]),
        (-10, [1] * 8),
        *[(730, [40] * 8)] * 2,
    ]
    rows += [
        (740, [0, 2**31 + 1, 1]),
        (741, [0, 2**31 + 1, 0]),
        (742, [0, 2**31 + 1, 1]),
    ]
    invalid_rows = [
        (None, [99] * 8),
        (800, None),
        (810, [99, None]),
        (820, [2**40] * 8),
    ]
    assert run_top_k_search(
        spark, rows + invalid_rows, block_values=block_values
    ) == brute_force_top_k(rows)


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    assert run_top_k_search(spark, [(0, [2]), (1, [-3])]) == Counter([(0, 1, 1, -6)])
    assert not run_top_k_search(spark, [])


def test_bounds_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(2_000, 32)) * np.geomspace(200, 5, 32)).astype(np.int64)
    vectors = rotate_vectors(matrix, np.linalg.svd(matrix, full_matrices=False).Vh.T)
    scores = matrix[:20] @ matrix.T
    thresholds = np.sort(scores)[:, -5] - 0.5
    candidate_pairs = {
        *zip(*find_candidate_pairs(vectors.rows(slice(20)), vectors, thresholds))
    }
    assert {*zip(*np.nonzero(scores > thresholds[:, None]))} <= candidate_pairs
    assert len(candidate_pairs) < 0.01 * scores.size


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = F.lit([0.5, -0.001, float("nan"), float("-inf"), 1e30]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(values, 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.nearest_vectors(spark, sample_dir).toArrow(),
        run_reference_sql(sample_dir, "embeddings", queries.NEAREST_VECTORS_SQL),
    )
