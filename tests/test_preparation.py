"""Tests for the minimum-support filter, the exact-size train/test split and negative sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tastegrid.operators.negatives import sample_negatives
from tastegrid.operators.split import _count_duplicates, split_by_exact_count
from tastegrid.operators.support import materialize_supported_ratings
from tastegrid.plans.dataset import dataset_kpis_approx
from tastegrid.plans.preparation import (
    matrix_density,
    negative_samples,
    split_exact_size,
)
from tastegrid.sources.tables import read_ratings
from tests.helpers import assert_same_rows, collect_rows
from tests.tables import make_df


def compute_k_core(pairs, min_user, min_movie):
    while True:
        user_counts, movie_counts = Counter(user for user, _ in pairs), Counter(
            movie for _, movie in pairs
        )
        supported = [
            (user, movie)
            for user, movie in pairs
            if user_counts[user] >= min_user and movie_counts[movie] >= min_movie
        ]
        if supported == pairs:
            return supported
        pairs = supported


@pytest.mark.parametrize("limits", [(5, 2), (6, 4), (30, 30)])
@pytest.mark.parametrize(
    "fringe", [{}, {"margin": 0}, {"margin": 2, "fringe_rows": 50}], ids=str
)
def test_support_filter_matches_reference_k_core(spark, limits, fringe):
    rng = random.Random(3)
    pairs = [(rng.randrange(50), int(rng.expovariate(1 / 20))) for _ in range(420)]
    supported_df = materialize_supported_ratings(
        make_df(spark, "user_id bigint, movie_id bigint", pairs), *limits, **fringe
    )
    assert_same_rows(collect_rows(supported_df), compute_k_core(pairs, *limits))


def test_support_filter_converges_on_long_removal_cascade(spark):
    chain = [
        (user, movie) for user in range(500) for movie in (-1, -2, -3, user, user + 1)
    ]
    core = [(user, movie) for user in (-1, -2) for movie in range(-5, 0)]
    assert_same_rows(
        collect_rows(
            materialize_supported_ratings(
                make_df(spark, "user_id bigint, movie_id bigint", chain + core)
            )
        ),
        core,
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_exact_split_holds_out_twenty_percent_and_preserves_all_rows(
    spark, data_dirs, tables
):
    rows = collect_rows(split_exact_size(spark, data_dirs[tables]))
    assert_same_rows(
        [row[:4] for row in rows], collect_rows(read_ratings(spark, data_dirs[tables]))
    )
    assert sum(row[4] == "test" for row in rows) == math.ceil(len(rows) / 5)


def test_exact_split_distributes_duplicates_and_ignores_row_order(spark):
    rows = [(1, 1, 5.0, None)] * 1500 + [(user, 2, 3.0, 0) for user in range(2, 1502)]

    def get_test_rows(ratings, seed):
        return sorted(
            collect_rows(
                split_by_exact_count(make_df(spark, "ratings", ratings), 0.1, seed).test
            )
        )

    test_rows = get_test_rows(rows, seed=1)
    assert len(test_rows) == 300 and 110 < test_rows.count(rows[0]) < 190
    assert test_rows == get_test_rows(rows[::-1], seed=1) != get_test_rows(rows, seed=2)


def test_exact_split_bounds_rows_per_partition(spark):
    ratings_df = make_df(
        spark,
        "ratings",
        [(1, 1, 5.0, None)] * 500 + [(user, 2, 3.0, 0) for user in range(4000)],
    )
    partition_sizes_df = (
        _count_duplicates(ratings_df, 150).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 200
    assert_same_rows(
        collect_rows(split_by_exact_count(ratings_df, rows_per_task=150).test),
        collect_rows(split_by_exact_count(ratings_df).test),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_negatives_are_unseen_and_uniform(spark, data_dirs, tables):
    pairs = collect_rows(
        read_ratings(spark, data_dirs[tables]).select("user_id", "movie_id")
    )
    catalogue = {movie for _, movie in pairs}
    user_counts = Counter(user for user, _ in pairs)
    unseen = {user: set(catalogue) for user in user_counts}
    for user, movie in pairs:
        unseen[user].discard(movie)

    rows = collect_rows(negative_samples(spark, data_dirs[tables]))
    expected_slots = [
        (user, movie, slot)
        for user, movie in pairs
        for slot in range(5 if unseen[user] else 1)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_slots)
    for user, positive, slot, movie, label in rows:
        assert (
            (movie in unseen[user] and label == 0)
            if slot
            else (movie, label) == (positive, 1)
        )

    sample_counts = Counter(row[3] for row in rows if row[2])
    for movie in catalogue:
        expected = sum(
            4 * user_counts[user] / len(movies)
            for user, movies in unseen.items()
            if movie in movies
        )
        assert abs(sample_counts[movie] - expected) <= 6 * math.sqrt(expected) + 3


def test_negatives_are_independent_of_active_user_partitioning(spark, data_dirs):
    ratings_df = read_ratings(spark, data_dirs["awkward"])
    partitioned_samples_df = sample_negatives(
        ratings_df.repartition(5), positives_per_part=7
    )
    assert_same_rows(
        collect_rows(partitioned_samples_df), collect_rows(sample_negatives(ratings_df))
    )


@pytest.mark.parametrize("tables", ["larger", "awkward", "empty"])
def test_approximate_counts_are_close_to_exact_counts(spark, data_dirs, tables):
    estimate = dataset_kpis_approx(spark, data_dirs[tables]).first()
    exact = matrix_density(spark, data_dirs[tables]).first()
    assert estimate.ratings == read_ratings(spark, data_dirs[tables]).count()
    for name in ("users", "movies", "cells"):
        assert estimate[name] == pytest.approx(exact[name], rel=0.05)
