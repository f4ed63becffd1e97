"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.sources.literals import create_local_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("block_values", [1 << 19, 2500])
def test_exact_for_duplicates_and_vectors_within_rounding_error(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3300, 12)) * rng.uniform(0.01, 100, size=(3300, 1))
    vectors[::4] = vectors[0]
    vectors[1::20] = vectors[1] * rng.normal(1, 1e-3, size=(165, 12))
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 11 = 0"), vectors_df, block_values=block_values
    )
    assert_rows_equal(
        neighbours_df, brute_force_neighbours(vectors, range(0, 3300, 11), 5)
    )
    assert "Cartesian" not in get_physical_plan(
        neighbours_df
    ) and "NestedLoop" not in get_physical_plan(neighbours_df)


def test_edge_case_vectors(spark):
    rows = [
        *[(1, [1.0, 0.0])] * 2,
        *[(2, [1e300, 1e300])] * 9,
        (2, [-1.0, 0.0]),
        (3, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (4, [1.0] * 3000),
        (5, [2.0] * 3000),
        (6, [1.0]),
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]],
            start=10,
        ),
    ]
    vectors_df = add_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, -1.0),
        (4, 1, 5, 1.0),
        (5, 1, 4, 1.0),
    ]
    assert_rows_equal(
        find_nearest_neighbours(vectors_df.filter("vec_id <> 2"), vectors_df, k=2),
        expected,
    )


def test_queries_from_another_table_may_share_ids(spark):
    vectors_df = create_local_df(
        spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], VECTORS_SCHEMA
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df, k=1, skip_own_id=False),
        [(1, 1, 1, 1.0), (2, 1, 2, 1.0)],
    )


def test_empty_result_without_queries_or_candidates(spark):
    vectors_df = create_local_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for queries_df, candidates_df in (
        (vectors_df, vectors_df),
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
    ):
        assert_rows_equal(find_nearest_neighbours(queries_df, candidates_df), [])
