"""Tests for online learning and the bandit against sequential references, with one user spanning partitions."""

import math
import random
from collections import Counter

import pytest

from tastegrid.operators import bandit
from tastegrid.operators.bandit import Policy
from tastegrid.operators.online import apply_sgd_updates, stable_learning_rate
from tastegrid.operators.requests import assign_models
from tastegrid.plans.experiments import bandit_epsilon_greedy, bandit_stats
from tests import simulation
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.tables import (
    GUEST_USER_ID,
    MOVIE_IDS,
    USER_IDS,
    make_edge_case_tables,
    make_df,
)

pytestmark = pytest.mark.usefixtures("scattered")

TABLES = make_edge_case_tables()


@pytest.mark.parametrize("rows_per_batch", ["7", "1000"])
def test_sgd_updates_with_skewed_users_match_sequential_reference(
    spark, rows_per_batch
):
    rng = random.Random(1)
    users = [GUEST_USER_ID] * 40 + [100] * 15 + USER_IDS[:20]
    events = [
        (index - 50, rng.choice(users), rng.choice(MOVIE_IDS[:38]), rng.uniform(0.5, 5))
        for index in range(900)
    ]
    learner = simulation.ReferenceLearner(
        TABLES["user_factors"], TABLES["movie_factors"]
    )
    expected = []
    for event_id, user, movie, rating in events:
        error = learner.step(user, movie, rating)
        expected.append(
            (user, event_id, error, learner.bias[user], learner.users[user].tolist())
        )

    rng.shuffle(events)
    events_df = make_df(
        spark, "event_id bigint, user_id bigint, movie_id bigint, rating double", events
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        factor_dfs = (
            make_df(spark, name, TABLES[name])
            for name in ("user_factors", "movie_factors")
        )
        updates_df = apply_sgd_updates(events_df, *factor_dfs)
        # Recomputed tasks (e.g. after executor loss) must start from the same state.
        for _ in range(3):
            assert_same_rows(collect_rows(updates_df.drop("step")), expected)


def test_stable_learning_rate_converges_for_large_norm_movie_vectors(spark):
    users_df = make_df(spark, "user_factors", [(1, 3.0, [0.0])])
    movies_df = make_df(spark, "movie_factors", [(7, [50.0])])
    events_df = spark.range(3).selectExpr(
        "id AS event_id", "1L AS user_id", "7L AS movie_id", "5D AS rating"
    )
    updates_df = apply_sgd_updates(
        events_df, users_df, movies_df, stable_learning_rate(movies_df)
    )
    assert_same_rows(
        collect_rows(updates_df.select("event_id", "error")),
        [(0, 2.0), (1, 0.0), (2, 0.0)],
    )
    assert (
        stable_learning_rate(make_df(spark, "movie_factors", TABLES["movie_factors"]))
        == 0.01
    )


def test_bandit_choices_match_sequential_reference(spark):
    arms = [*TABLES["model_arms"], ("ncf", 5, 0, 0.0)]
    reference = simulation.ReferenceBandit(arms)
    expected = []
    for click_id, _, _, model, reward, _ in TABLES["click_log"]:
        expected.append((click_id, reference.choice()))
        reference.pull(model, reward)
    clicks_df = make_df(spark, "click_log", TABLES["click_log"][::-1])
    replayed_df = bandit.replay_choices(
        clicks_df, make_df(spark, "model_arms", arms), ["click_id"]
    )
    assert_same_rows(
        collect_rows(replayed_df.select("click_id", "would_pick")), expected
    )


def test_epsilon_greedy_explores_ten_percent_uniformly_and_deterministically(
    spark, data_dirs
):
    rows = collect_rows(bandit_epsilon_greedy(spark, data_dirs["larger"]))
    arms = bandit_stats(spark, data_dirs["larger"]).collect()
    (best,) = (arm.model for arm in arms if arm.is_best)
    assert all(
        reported_best == best and (explored or model == best)
        for _, reported_best, explored, model in rows
    )
    explorations = Counter(model for _, _, explored, model in rows if explored)
    for count, rate in [
        (explorations.total(), 0.1),
        *((explorations[arm.model], 0.1 / len(arms)) for arm in arms),
    ]:
        assert abs(count - rate * len(rows)) <= 4 * math.sqrt(rate * len(rows))
    assert_same_rows(
        collect_rows(bandit_epsilon_greedy(spark, data_dirs["larger"])), rows
    )


@pytest.mark.parametrize("strategy", ["ucb", "epsilon_greedy"])
def test_unassigned_requests_are_routed_to_first_unpulled_arm(spark, strategy):
    arms_df = make_df(
        spark, "model_arms", [("a", 0, 5, 5.0), ("c", 2, 0, 0.0), ("b", 1, 0, 0.0)]
    )
    requests_df = make_df(
        spark, "request_id bigint, model string", list(enumerate([None, "", " a"] * 30))
    )
    assigned_df = assign_models(requests_df, arms_df, Policy(strategy))
    assert Counter(row.model for row in assigned_df.collect()) == {"b": 60, " a": 30}
