"""The user search stays exact while pruning candidates that cannot reach the top k."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators import neighbors
from tastegrid.operators.user_tiles import tile_matches
from tests.helpers import (
    assert_same_rows,
    brute_force_top_k,
    cosine_similarities,
    collect_rows,
)


def make_synthetic_users(num_users, step=0.5):
    """Return synthetic user vectors and their cosine similarities, with long-tailed movie popularity and duplicate vectors."""
    rng = np.random.default_rng(0)
    matrix = (
        step
        * rng.integers(1, 11, (num_users, 300))
        * (rng.random((num_users, 300)) < 2 / np.arange(3, 303))
    )
    matrix[::7] = matrix[0]
    features = [np.flatnonzero(row) * 2**35 for row in matrix]
    weights = [row[row > 0] for row in matrix]
    scores = cosine_similarities(matrix, matrix)
    np.fill_diagonal(scores, 0.0)
    return (
        pa.table(
            {"id": np.arange(num_users), "features": features, "weights": weights}
        ),
        scores,
    )


def make_profiles_df(spark, vectors):
    return spark.createDataFrame(vectors).toDF("user_id", "movie_ids", "cells")


@pytest.mark.parametrize("step", [0.5, 0.37, 4097.5])
@pytest.mark.parametrize("reached", [0.0, 0.71])
def test_tile_returns_only_top_k_matches_meeting_threshold(step, reached):
    vectors, scores = make_synthetic_users(700, step)
    vectors = vectors.append_column("reached", pa.array(np.full(700, reached)))
    scores[:400, :400] = scores[400:, 400:] = 0.0
    actual = tile_matches(vectors[:400], vectors[400:], 3, 150, both_ways=True)
    expected = brute_force_top_k(range(700), range(700), scores, 3, above=reached)
    assert_same_rows(
        list(zip(*actual.to_pydict().values())),
        [(user_id, *match) for user_id, _, *match in expected],
    )


def test_multi_pass_search_finds_all_neighbors(spark):
    vectors, scores = make_synthetic_users(60)
    neighbors_df = neighbors.nearest_users(
        make_profiles_df(spark, vectors), 3, block_size=1
    )
    assert_same_rows(
        collect_rows(neighbors_df),
        brute_force_top_k(range(60), range(60), scores, 3, above=0.0),
    )


def test_comparisons_are_reused_between_query_users(spark, monkeypatch):
    vectors, scores = make_synthetic_users(45)
    comparison_count = spark.sparkContext.accumulator(0)

    def tile_matches_spy(left, right, *args, both_ways):
        comparison_count.add(len(left) * len(right))
        return tile_matches(left, right, *args, both_ways)

    monkeypatch.setattr(neighbors, "tile_matches", tile_matches_spy)
    neighbors_df = neighbors.nearest_users_of(
        spark.range(40).toDF("user_id"),
        make_profiles_df(spark, vectors),
        3,
        block_size=1,
    )
    assert_same_rows(
        collect_rows(neighbors_df),
        brute_force_top_k(range(40), range(45), scores[:40], 3, above=0.0),
    )
    assert 0 < comparison_count.value < 0.75 * 40 * 45
