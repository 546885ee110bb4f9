"""Tests for the distributed truncated SVD against NumPy's exact SVD."""

import numpy as np
import pytest

from tastegrid.models.base import RatingHistory
from tastegrid.models.factors import SVD
from tastegrid.operators import svd
from tastegrid.operators.partitioning import BROADCAST_SETTING, sum_partition_matrices
from tastegrid.plans import learned
from tastegrid.plans.inputs import load_supported_ratings, load_supported_split
from tastegrid.sources.tables import read_ratings
from tests.helpers import assert_same_rows, build_dense_matrix, collect_rows, settings
from tests.tables import make_df


class ExactSVD:
    def __init__(self, ratings, components=100):
        self.users, self.movies, matrix = build_dense_matrix(ratings)
        self.rated = matrix > 0
        self.means = matrix.sum(axis=1) / self.rated.sum(axis=1)
        self.centered = np.where(self.rated, matrix - self.means[:, None], 0.0)
        k = min(components, min(matrix.shape) - 1)
        right, singular_values, left = np.linalg.svd(
            self.centered.T, full_matrices=False
        )
        self.values = singular_values[:k]
        self.best = (right[:, :k] * self.values @ left[:k]).T
        self.predicted = self.means[:, None] + self.best

    def places(self, user_ids, movie_ids):
        return np.searchsorted(self.users, user_ids), np.searchsorted(
            self.movies, movie_ids
        )

    def check(self, user_factors, movie_factors):
        left, right = (
            np.array([row[-1] for row in sorted(factors)])
            for factors in (user_factors, movie_factors)
        )
        singular_values = np.linalg.norm(right, axis=0)
        assert np.allclose(
            singular_values, self.values, rtol=0.01, atol=1e-6 * self.values[0]
        )
        assert np.allclose([row[1] for row in sorted(user_factors)], self.means)
        excess_error = ((self.centered - left @ right.T) ** 2).sum() - (
            (self.centered - self.best) ** 2
        ).sum()
        assert excess_error <= 0.005 * (self.centered**2).sum()
        nonzero_left = left[:, singular_values > 0]
        assert np.allclose(
            nonzero_left.T @ nonzero_left, np.eye(nonzero_left.shape[1]), atol=1e-3
        )


def rms(differences):
    return np.sqrt(np.mean(np.square(differences)))


def assert_matches_exact_svd(ratings, components):
    _, user_factors_df, movie_factors_df = svd.truncated_svd(
        RatingHistory.stored(ratings).profiles, components
    )
    ExactSVD(ratings, components).check(
        collect_rows(user_factors_df), collect_rows(movie_factors_df)
    )


@pytest.mark.parametrize("tables", ["larger", "sample", "awkward"])
def test_saved_factors_reconstruct_the_matrix(spark, data_dirs, tables):
    rows = collect_rows(learned.svd_factors(spark, data_dirs[tables]))
    user_factors, movie_factors = (
        [row[1:] for row in rows if row[0] == kind] for kind in ("user", "movie")
    )
    ExactSVD(load_supported_ratings(spark, data_dirs[tables])).check(
        user_factors, movie_factors
    )


@pytest.mark.parametrize("tables", ["larger", "awkward"])
def test_singular_values_are_descending_and_match_exact_svd(spark, data_dirs, tables):
    exact = ExactSVD(load_supported_ratings(spark, data_dirs[tables]))
    components, values = zip(
        *sorted(collect_rows(learned.svd_singular_values(spark, data_dirs[tables])))
    )
    assert list(components) == list(range(1, len(exact.values) + 1)) and list(
        values
    ) == sorted(values, reverse=True)
    assert np.allclose(values, exact.values, rtol=0.01, atol=1e-6 * exact.values[0])


def test_recommendations_contain_top_scoring_unseen_movies(spark, data_dirs):
    exact = ExactSVD(load_supported_ratings(spark, data_dirs["larger"]))
    recs = learned.svd_topn(spark, data_dirs["larger"]).toPandas()
    rows, columns = exact.places(recs.user_id, recs.movie_id)
    top_10_cutoffs = np.sort(np.where(exact.rated, -np.inf, exact.predicted), axis=1)[
        :, -10
    ]
    assert len(recs) == 10 * len(exact.users) and not exact.rated[rows, columns].any()
    assert (
        np.mean(exact.predicted[rows, columns] >= top_10_cutoffs[rows] - 0.02) >= 0.95
    )
    assert rms(recs.score - np.clip(exact.predicted[rows, columns], 0.5, 5)) <= 0.02


def test_predictions_match_exact_svd_and_fall_back_for_unknown_pairs(spark, data_dirs):
    train_df, test_df = load_supported_split(spark, data_dirs["larger"])
    exact = ExactSVD(train_df)
    predicted = learned.svd_predict(spark, data_dirs["larger"]).toPandas()
    assert len(predicted) == test_df.count() and set(
        predicted.prediction[~predicted.known]
    ) == {3.5}
    assert predicted.known.equals(
        predicted.user_id.isin(exact.users) & predicted.movie_id.isin(exact.movies)
    )
    known = predicted[predicted.known]
    assert (
        rms(
            known.prediction
            - np.clip(
                exact.predicted[exact.places(known.user_id, known.movie_id)], 0.5, 5
            )
        )
        <= 0.02
    )


@pytest.mark.parametrize("components", [3, 100])
def test_svd_falls_back_to_joins_above_broadcast_threshold(
    spark, data_dirs, components
):
    with settings(spark, {BROADCAST_SETTING: "0"}):
        assert_matches_exact_svd(read_ratings(spark, data_dirs["awkward"]), components)


def test_broadcast_and_join_strategies_produce_same_recommendations(spark, data_dirs):
    history = RatingHistory.stored(load_supported_ratings(spark, data_dirs["sample"]))
    broadcast_model = SVD.fit(history, components=10).stored()
    with settings(spark, {BROADCAST_SETTING: "0"}):
        join_model = SVD.fit(history, components=10).stored()
    assert_same_rows(
        collect_rows(join_model.rank()), collect_rows(broadcast_model.rank())
    )


def test_svd_raises_when_not_converged(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(svd, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        assert_matches_exact_svd(read_ratings(spark, data_dirs["sample"]), 4)


def test_solver_restart_preserves_progress(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(svd, "_BLOCKS_BEFORE_RESTART", 2)
    assert_matches_exact_svd(read_ratings(spark, data_dirs["sample"]), 4)


def test_constant_ratings_per_user_produce_zero_components(spark):
    ratings_df = make_df(
        spark,
        "ratings",
        [(user, movie, user / 2, 0) for user in range(1, 5) for movie in range(6)],
    )
    singular_values, *factor_dfs = svd.truncated_svd(
        RatingHistory.stored(ratings_df).profiles
    )
    assert singular_values == [0.0] * 3
    for df in factor_dfs:
        assert {tuple(row[-1]) for row in collect_rows(df)} == {(0.0,) * 3}


def test_smaller_components_stay_accurate_with_extreme_outlier(spark, data_dirs):
    ratings_df = read_ratings(spark, data_dirs["sample"])
    assert_matches_exact_svd(
        ratings_df.union(make_df(spark, "ratings", [(1, 1, 1e6, 0)])), 20
    )


@pytest.mark.usefixtures("scattered", "either_way")
def test_matrices_are_summed_across_partitions(spark):
    def count_ids(acc, batch):
        acc[batch["id"].to_numpy()] += [1.0, 2.0]

    total = sum_partition_matrices(
        spark.range(150).union(spark.range(100)), count_ids, (150, 2)
    )
    assert total.tolist() == [[2.0, 4.0]] * 100 + [[1.0, 2.0]] * 50
