"""Tests for exact top-k search against a brute-force reference."""

from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from buyerscope.frames import create_local_df
from buyerscope.llm.top_k import SortedLists, quantize, search_top_k
from tests.llm.corpora import with_colliding_columns


def table(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [(-sum(map(mul, query, v)), i) for i, v in candidates if i != query_id]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None)
@given(
    arrays(int, st.tuples(st.integers(3, 40), st.just(4)), elements=st.integers(-3, 3))
)
def test_sorted_lists_return_top_k_and_break_ties_by_lowest_index(vectors):
    top_indices, _ = SortedLists(vectors.astype(float)).winners(
        vectors.astype(float), 3
    )
    expected = np.argsort(-vectors @ vectors.T, axis=1, kind="stable")[:, :3]
    assert np.array_equal(np.sort(top_indices), np.sort(expected))


def test_scan_stops_early_when_no_unseen_candidate_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-9, 10, (1000, 8)).astype(float)
    vectors[[5, 70]] = 100
    top_indices, depths = SortedLists(vectors).winners(np.ones((1, 8)), 2)
    assert sorted(top_indices[0]) == [5, 70] and depths[0] == 500


@pytest.mark.parametrize("largest", [2, 10**9])
def test_blockwise_search_matches_brute_force(spark, largest):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-largest, largest, (300, 4)).tolist()
        )
    )
    result_df = search_top_k(
        table(spark, rows[::3]), table(spark, rows), 5, block_rows=40
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_top_k(rows[::3], rows, 5)
    )


def test_handles_nulls_ragged_vectors_and_duplicate_rows(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [-1, 0, 7])]
    rows = [*valid_rows, *valid_rows, (2, [1]), (None, [9, 9]), (5, None)]
    result_df = search_top_k(
        table(spark, [rows[0], rows[0], *rows[-2:]]), table(spark, rows), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
        (1, 3, 4, -2),
    ]


def test_quantize_rounds_down_and_returns_null_on_potential_overflow(spark):
    df = create_local_df(
        spark, [([0.999, -0.001],), ([1e30],), ([],)], "v array<double>"
    )
    assert [row[0] for row in df.select(quantize("v", 256)).collect()] == [
        [255, -1],
        None,
        [],
    ]
