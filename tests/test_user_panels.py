"""Comparing two users costs one operation per rating of the sparser user, and narrow dtypes never overflow."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators.user_tiles import tile_matches
from tests.helpers import assert_same_rows, brute_force_top_k, cosine_similarities


def assert_halves_match_brute_force(matrix):
    num_users, half = len(matrix), len(matrix) // 2
    sparse_columns = {
        "features": [np.flatnonzero(row) for row in matrix],
        "weights": [row[row != 0] for row in matrix],
    }
    vectors = pa.table(
        {"id": np.arange(num_users), "reached": np.zeros(num_users)} | sparse_columns
    )
    scores = cosine_similarities(matrix, matrix)
    scores[:half, :half] = scores[half:, half:] = 0.0
    actual = tile_matches(vectors[:half], vectors[half:], 3, 16, both_ways=True)
    expected = brute_force_top_k(
        range(num_users), range(num_users), scores, 3, above=0.0
    )
    assert_same_rows(
        list(zip(*actual.to_pydict().values())),
        [(user_id, *match) for user_id, _, *match in expected],
    )


def test_pair_costs_one_operation_per_rating_of_sparser_user(monkeypatch):
    matrix = np.random.default_rng(0).integers(1, 11, (80, 500)) / 2
    op_counts = []
    original_einsum = np.einsum
    matrix[40:, 5:] = 0.0

    def einsum_spy(subscripts, weights, ratings, out):
        op_counts.append(ratings.size)
        return original_einsum(subscripts, weights, ratings, out=out)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    assert_halves_match_brute_force(matrix)
    assert sum(op_counts) == 40 * 40 * 5


@pytest.mark.parametrize("movies", [1, 4, 256, 700])
@pytest.mark.parametrize("highest", [4.0, 8.0, 127.5, 128.0, 3.3])
def test_dot_products_are_exact_at_dtype_limits(movies, highest):
    matrix = highest - np.random.default_rng(0).integers(0, 3, (60, movies)) / 2
    matrix[::9], matrix[5] = highest, 0.0
    assert_halves_match_brute_force(matrix)
