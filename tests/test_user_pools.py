"""Upper-bound pruning skips most exact dot products in the user search without dropping any match."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators import user_tiles
from tests.helpers import assert_same_rows, brute_force_top_k, cosine_similarities

USERS, HALF = 1203, 600


def make_synthetic_ratings(step=0.5):
    """Build a rating matrix with users ranging from inactive to very active, each with a similar user in the other half."""
    rng = np.random.default_rng(0)
    rated_mask = rng.random((HALF, 3000)) < np.geomspace(0.0005, 0.12, HALF)[:, None]
    matrix = (
        step * rng.integers(1, 11, (USERS, 3000)) * rated_mask[np.arange(USERS) % HALF]
    )
    matrix[::50] = matrix[300]
    return matrix


def assert_halves_match_brute_force(matrix, threshold_fn, both_ways=True):
    sparse_columns = {
        "features": [np.flatnonzero(row) for row in matrix],
        "weights": [row[row != 0] for row in matrix],
    }
    scores = cosine_similarities(matrix, matrix)
    scores[:HALF, :HALF] = scores[HALF:, HALF:] = 0.0
    thresholds = threshold_fn(scores)
    vectors = pa.table({"id": np.arange(USERS), "reached": thresholds} | sparse_columns)
    actual = user_tiles.tile_matches(vectors[:HALF], vectors[HALF:], 3, 75, both_ways)
    scores = np.where(scores > thresholds[:, None] - 1e-9, scores, 0.0)[
        : USERS if both_ways else HALF
    ]
    expected = brute_force_top_k(range(len(scores)), range(USERS), scores, 3, above=0.0)
    assert len(expected) > HALF // 2
    assert_same_rows(
        list(zip(*actual.to_pydict().values())),
        [(user_id, *match) for user_id, _, *match in expected],
    )


def test_high_thresholds_prune_most_dot_products(monkeypatch):
    pair_counts = []
    original_multiply = user_tiles._Panel.multiply

    def multiply_spy(panel, row_index, table, dot_products):
        pair_counts.append(dot_products.size)
        original_multiply(panel, row_index, table, dot_products)

    monkeypatch.setattr(user_tiles._Panel, "multiply", multiply_spy)
    assert_halves_match_brute_force(
        make_synthetic_ratings(), lambda scores: np.full(USERS, 0.4)
    )
    assert sum(pair_counts) < 0.05 * HALF * HALF


@pytest.mark.parametrize("both_ways", [True, False])
@pytest.mark.parametrize("step", [0.5, 0.37, 4097.5])
@pytest.mark.parametrize("place", [1, 3])
def test_keeps_matches_tied_with_threshold(step, place, both_ways):
    assert_halves_match_brute_force(
        make_synthetic_ratings(step),
        lambda scores: np.sort(scores, axis=1)[:, -place],
        both_ways,
    )


def test_equal_ratings_do_not_overflow_upper_bound():
    assert_halves_match_brute_force(
        5.0 * (make_synthetic_ratings() > 0), lambda scores: scores.max(axis=1)
    )


def test_negative_weights_do_not_drop_matches():
    matrix = make_synthetic_ratings()
    matrix[:, ::2] *= -1
    assert_halves_match_brute_force(matrix, lambda scores: scores.max(axis=1))
