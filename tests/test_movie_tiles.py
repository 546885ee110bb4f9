"""Tests that dot products over a tile of movie vectors avoid densifying the whole tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastegrid.operators import neighbors


def test_partial_dot_products_peak_memory_is_below_twice_input_size():
    rng = np.random.default_rng(0)
    num_movies = 200
    num_blocks = 8
    block_size = 12_000
    matrix = (
        rng.random((num_movies, num_blocks * block_size), np.float32) < 0.04
    ).astype(np.float32)
    movie_ids, block_ids = np.divmod(np.arange(num_movies * num_blocks), num_blocks)
    raters = [
        np.flatnonzero(row) + block_size * block
        for row, block in zip(matrix.reshape(-1, block_size), block_ids)
    ]
    vectors = {
        "id": movie_ids,
        "features": raters,
        "weights": [np.ones(len(row)) for row in raters],
    }
    tile = pa.table(
        vectors
        | {"slab": block_ids, "own": movie_ids % 2, "partner": 1 - movie_ids % 2}
    )
    tracemalloc.start()
    try:
        dot_products = neighbors._partial_dot_products(tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * tile.nbytes
    assert np.array_equal(dot_products["dot"], (matrix[::2] @ matrix[1::2].T).ravel())
