"""Test the NumPy helpers against dense reference computations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tastegrid.operators.blocks import SparseBlock, top_k_entries, normalize_rows
from tests.helpers import brute_force_top_k

NEAR_TIES = st.sampled_from(
    [-np.inf, -1.0, 0.0, 0.3, 0.1 + 0.2, 0.3 + 4e-10, 0.3 - 4e-10, 0.3 + 2e-9, 1e12]
)


@settings(deadline=None, database=None)
@given(
    arrays(float, array_shapes(min_dims=2, max_dims=2, max_side=9), elements=NEAR_TIES),
    st.integers(1, 10),
)
def test_top_k_entries_breaks_near_ties_by_column(scores, k):
    rows, columns, ranks = top_k_entries(scores, k)
    expected = brute_force_top_k(range(len(scores)), range(scores.shape[1]), scores, k)
    assert list(zip(rows, ranks, columns)) == [entry[:3] for entry in expected]


def test_sparse_product_matches_dense_for_common_and_rare_features():
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 301)
    left, right = (
        rng.integers(1, 6, (size, 300)) * (rng.random((size, 300)) < frequency)
        for size in (150, 90)
    )

    def to_sparse_block(matrix):
        features = [np.flatnonzero(row) * 2**35 for row in matrix]
        weights = [row[row > 0].astype(float) for row in matrix]
        return SparseBlock.of(
            pa.table(
                {"id": np.arange(len(matrix)), "features": features, "weights": weights}
            )
        )

    assert np.array_equal(
        to_sparse_block(left).dot(to_sparse_block(right)), left @ right.T
    )


def test_normalize_rows_handles_extreme_and_zero_vectors():
    normalized = normalize_rows(
        np.array([[3e200, 4e200], [3e-200, -4e-200], [0.0, 0.0]])
    )
    assert np.allclose(normalized, [[0.6, 0.8], [0.6, -0.8], [0.0, 0.0]])
