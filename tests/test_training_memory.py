"""Tests that a training task's memory usage stays bounded regardless of how many ratings it reads."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastegrid.operators import factorization
from tastegrid.operators.blocks import from_matrix


def test_movie_moments_for_highly_active_users_use_bounded_memory_and_count_every_example():
    rng = np.random.default_rng(0)
    num_users = 1000
    num_movies = 600
    vectors = rng.random((num_movies, 32))
    rated_ids = np.tile(np.arange(num_movies), (num_users, 1))
    examples = {
        "features": from_matrix(rated_ids),
        "weights": from_matrix(rng.random(rated_ids.shape)),
    }
    batch = pa.record_batch({"id": np.arange(num_users)} | examples)
    objective = factorization.Objective(32, 0.03)
    fixed_factors = factorization._FixedMovieFactors(
        objective, np.arange(num_movies), vectors, vectors.T @ vectors
    )
    tracemalloc.start()
    try:
        moments = pa.concat_tables(
            factorization._movie_moments([batch], fixed_factors)
        ).drop_null()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 2**20
    example_counts = np.zeros(num_movies)
    for row in moments.to_pylist():
        example_counts[row["id"]] += (
            row["sums"][-1]
            if row["summed"]
            else len(row["sums"]) / (objective.size + 2)
        )
    assert example_counts.tolist() == [num_users] * num_movies
