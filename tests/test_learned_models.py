"""Tests for held-out accuracy of the learned models, and for non-SQL analyses on degenerate input."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tastegrid.operators import factorization
from tastegrid.operators.factorization import Objective, factorize
from tastegrid.plans import experiments, learned
from tastegrid.plans.inputs import load_supported_split
from tests.helpers import (
    assert_same_rows,
    run_checks_concurrently,
    cosine_similarities,
    collect_rows,
)
from tests.tables import make_df

PAIR_COLUMNS = ["user_id", "movie_id"]


@pytest.fixture(scope="module")
def split(spark, data_dirs):
    return [df.toPandas() for df in load_supported_split(spark, data_dirs["larger"])]


def assert_valid_recommendations(recs, train):
    assert (
        recs.merge(train, on=PAIR_COLUMNS).empty
        and not recs.duplicated(PAIR_COLUMNS).any()
    )
    unseen_counts = (
        train.movie_id.nunique() - train.groupby("user_id").movie_id.nunique()
    )
    assert (
        recs.groupby("user_id").size().to_dict()
        == unseen_counts[unseen_counts > 0].clip(upper=10).to_dict()
    )
    assert (
        recs.sort_values("rank").groupby("user_id").score.is_monotonic_decreasing.all()
    )


def test_rating_model_beats_global_mean_baseline(spark, data_dirs, split):
    train, test = split
    predicted = learned.ncf_predict(spark, data_dirs["larger"]).toPandas()
    assert len(predicted) == len(test) and predicted.prediction.between(0.5, 5).all()
    assert set(predicted.prediction[~predicted.known]) == {3.5}
    estimates = predicted.prediction, train.rating.mean()
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((predicted.rating - estimate) ** 2)) for estimate in estimates
    )
    assert model_rmse <= 0.9 * baseline_rmse


def test_rating_model_recommends_highly_rated_held_out_movies(spark, data_dirs, split):
    train, test = split
    recs = learned.ncf_topn(spark, data_dirs["larger"]).toPandas()
    assert_valid_recommendations(recs, train)
    assert test.merge(recs, on=PAIR_COLUMNS).rating.mean() >= test.rating.mean() + 0.3


def test_embeddings_rank_held_out_movies_above_random_movies(spark, data_dirs, split):
    train, test = split
    embeddings = (
        learned.two_tower_embeddings(spark, data_dirs["larger"])
        .toPandas()
        .sort_values("id")
    )
    users = embeddings[embeddings.kind == "user"]
    movies = embeddings[embeddings.kind == "movie"]
    assert set(users.id) == set(train.user_id) and set(movies.id) == set(train.movie_id)
    assert (
        np.isfinite(np.stack(embeddings.embedding)).all()
        and np.stack(embeddings.embedding).shape[1] == 32
    )
    scores = cosine_similarities(np.stack(users.embedding), np.stack(movies.embedding))
    known = test[test.user_id.isin(users.id) & test.movie_id.isin(movies.id)]
    rows = np.searchsorted(users.id, known.user_id)
    columns = np.searchsorted(movies.id, known.movie_id)
    random_columns = np.random.default_rng(0).integers(len(movies), size=len(known))
    assert np.mean(scores[rows, columns] > scores[rows, random_columns]) >= 0.7


def test_retrieval_recall_beats_random_baseline(spark, data_dirs, split):
    train, test = split
    recs = learned.two_tower_topn(spark, data_dirs["larger"]).toPandas()
    assert_valid_recommendations(recs, train)
    assert (
        len(test.merge(recs, on=PAIR_COLUMNS))
        >= 5 * len(test) * 10 / train.movie_id.nunique()
    )


@pytest.mark.parametrize(
    "analysis", [learned.ncf_topn, learned.two_tower_topn, learned.svd_topn]
)
def test_recommendations_are_valid_for_edge_case_ratings(spark, data_dirs, analysis):
    train_df, test_df = load_supported_split(spark, data_dirs["awkward"])
    model_input_df = (
        train_df.union(test_df) if analysis is learned.svd_topn else train_df
    )
    assert_valid_recommendations(
        analysis(spark, data_dirs["awkward"]).toPandas(), model_input_df.toPandas()
    )


@pytest.mark.usefixtures("scattered", "either_way")
def test_factorization_fits_movies_with_ratings_across_partitions(spark):
    rng = np.random.default_rng(1)
    targets = rng.normal(size=(120, 2)) @ rng.normal(size=(2, 12))
    rows = [(2**40 + user, range(12), row) for user, row in enumerate(targets)]
    examples_df = make_df(
        spark, "id bigint, features array<bigint>, weights array<double>", rows
    )
    factors = factorize(examples_df, Objective(size=2, regularization=1e-4), epochs=8)
    user_factors, movie_factors = (
        np.array([vector for _, vector in sorted(collect_rows(df))]) for df in factors
    )
    assert np.abs(user_factors @ movie_factors.T - targets).max() < 0.1


def test_training_stops_on_convergence_and_warns_otherwise(spark, caplog):
    examples_df = spark.range(1, 9).selectExpr(
        "id", "array(1L, 2L) AS features", "array(id * 1D, id * 2D) AS weights"
    )

    def fit_movie_factors(epochs, tolerance=None):
        return collect_rows(
            factorize(
                examples_df, Objective(size=1, regularization=1e-9), epochs, tolerance
            ).movies
        )

    # Rank-one targets are fitted in the first epoch; the second confirms convergence.
    assert_same_rows(fit_movie_factors(50, tolerance=1e-3), fit_movie_factors(2))
    assert "still move" not in caplog.text
    fit_movie_factors(1, tolerance=1e-3)
    assert "still move" in caplog.text


def test_sparse_factorization_across_partitions_matches_single_partition(
    spark, monkeypatch
):
    partition_counts = []
    solve_movies = factorization._solve_movies

    def record_partition_count(moments_df, *args):
        partition_counts.append(
            moments_df.select(spark_partition_id()).distinct().count()
        )
        return solve_movies(moments_df, *args)

    def fit_movie_factors(num_partitions):
        rating_exprs = (
            "array(-1L, id, id + 1) AS features",
            "array(1D, sin(id), cos(id)) AS weights",
        )
        examples_df = spark.range(60, numPartitions=num_partitions).selectExpr(
            "id", *rating_exprs
        )
        return collect_rows(
            factorize(
                examples_df, Objective(size=4, regularization=0.1), epochs=1
            ).movies
        )

    monkeypatch.setattr(factorization, "_solve_movies", record_partition_count)
    single_partition_factors = fit_movie_factors(1)
    for name in ("_USERS_AT_ONCE", "_EXAMPLES_AT_ONCE", "_EXAMPLES_PER_SUM"):
        monkeypatch.setattr(factorization, name, 2 if name == "_USERS_AT_ONCE" else 7)
    assert_same_rows(fit_movie_factors(6), single_partition_factors)
    assert partition_counts == [1, 6]


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    yield from run_checks_concurrently(
        request, lambda analysis: collect_rows(analysis(spark, data_dirs["empty"]))
    )


@pytest.mark.parametrize(
    "analysis",
    [
        learned.svd_singular_values,
        learned.svd_factors,
        learned.two_tower_embeddings,
        experiments.bandit_epsilon_greedy,
        experiments.shadow_latency_percentiles,
    ],
)
def test_empty_input_returns_no_rows(checks, analysis):
    assert checks(analysis=analysis) == []
