"""Tests for epsilon-greedy model assignment in batch serving."""

import math

import pytest
from pyspark.sql.functions import col, lit, when
from tastegrid.models.base import RatingHistory
from tastegrid.models.popularity import Popularity
from tastegrid.operators.bandit import Policy, assign_epsilon_greedy, replay_choices
from tastegrid.plans.inputs import load_deployed_svd
from tastegrid.sources.tables import read_ratings, read_table
from tests import simulation
from tests.helpers import collect_rows
from tests.tables import make_edge_case_tables

TABLES = make_edge_case_tables()
TWO_ARMS = [("popularity", 0, 1, 0.0), ("svd", 1, 1, 1.0)]


def two_models(spark, edge_case_dir):
    """Return the popularity and SVD models for the edge-case tables, and a pure-Python reference recommender."""
    ratings_df = read_ratings(spark, edge_case_dir)
    models = {
        "popularity": Popularity.fit(RatingHistory.stored(ratings_df)),
        "svd": load_deployed_svd(spark, edge_case_dir),
    }
    popular_ids = [
        row.movie_id
        for row in models["popularity"].ranking.orderBy("global_rank").collect()
    ]
    learner = simulation.ReferenceLearner(
        TABLES["user_factors"], TABLES["movie_factors"]
    )
    return models, simulation.ReferenceRecommender(
        learner,
        popular_ids,
        set(collect_rows(ratings_df.select("user_id", "movie_id"))),
    )


@pytest.fixture
def table(spark, data_dirs):
    return lambda name: read_table(spark, data_dirs["awkward"], name)


def test_epsilon_greedy_replay_matches_static_assignment_until_rewards_arrive(table):
    requests_df = table("rec_requests").select(
        "request_id", lit("popularity").alias("model")
    )
    arms_df = table("model_arms")
    events_df = requests_df.withColumn(
        "reward", when(col("request_id").between(600, 660), 1.0)
    )
    replayed_df = replay_choices(
        events_df,
        arms_df,
        ["request_id"],
        Policy("epsilon_greedy", epsilon=0.3, seed=5),
    )
    joined_df = replayed_df.select("request_id", "would_pick").join(
        assign_epsilon_greedy(requests_df, arms_df, 0.3, 5), "request_id"
    )
    for row in joined_df.where("request_id NOT BETWEEN 601 AND 660").collect():
        assert row.would_pick == (
            row.model if row.explored or row.request_id <= 600 else "popularity"
        )
