"""Minimum-support (k-core) filtering of ratings before training."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tastegrid.operators.describe import dataset_size
from tastegrid.operators.relational import global_top_k, union_all
from tastegrid.operators.skew import skew_aware_join
from tastegrid.session import map_concurrently, materialize

log = logging.getLogger(__name__)

# Minimum number of ratings for a user or movie to be included in training.
MIN_USER_RATINGS = 5
MIN_MOVIE_RATINGS = 2

LOW_SUPPORT_MARGIN = 32
LOW_SUPPORT_ROWS_PER_TASK = 2_000_000
_MAX_LOW_SUPPORT_MOVIES = 200_000


def materialize_supported_ratings(
    ratings: DataFrame, *thresholds: int, **options: int
) -> DataFrame:
    """Materialize the result of :func:`filter_by_min_support` so that later steps do not repeat the joins."""
    return materialize(filter_by_min_support(ratings, *thresholds, **options))


def filter_by_min_support(
    ratings: DataFrame,
    min_user: int = MIN_USER_RATINGS,
    min_movie: int = MIN_MOVIE_RATINGS,
    margin: int = LOW_SUPPORT_MARGIN,
    fringe_rows: int = LOW_SUPPORT_ROWS_PER_TASK,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum rating count.

    Dropping a movie can push a user below the threshold and vice versa, so both are recounted until
    every movie qualifies. Map-side aggregation keeps hot keys from skewing the counts. Only the
    retained ids are materialized between iterations, never the ratings.

    Cascading removals would cost one recount per step. However, they propagate through low-support movies
    (those within ``margin`` of the threshold), which have few ratings by definition. Each iteration therefore
    prunes those movies locally first, in batches of ``fringe_rows`` ratings, so one recount is usually enough.
    """
    filtered_df = ratings
    user_counts = _counts_with_min_support(ratings, "user_id", min_user)
    movie_counts = _counts_with_min_support(ratings, "movie_id")
    while True:
        low_support_movies = _find_low_support_movies(
            movie_counts, min_movie + margin, fringe_rows
        )
        pruned_movies = _find_prunable_movies(
            filtered_df, user_counts, low_support_movies, min_user, min_movie
        )
        retained_movies = materialize(
            movie_counts.where(col("count") >= min_movie).join(
                pruned_movies, "movie_id", "left_anti"
            )
        )
        retained_movie_ratings = skew_aware_join(
            ratings, retained_movies, ["movie_id"], ["user_id"], "left_semi"
        )
        user_counts = materialize(
            _counts_with_min_support(retained_movie_ratings, "user_id", min_user)
        )
        filtered_df = skew_aware_join(
            retained_movie_ratings, user_counts, ["user_id"], ["movie_id"], "left_semi"
        ).select(*ratings.columns)
        movie_counts = _counts_with_min_support(filtered_df, "movie_id")
        num_movies, num_ratings, lowest_support = movie_counts.agg(
            count("*"), F.sum("count"), F.min("count")
        ).first()
        if not num_movies or lowest_support >= min_movie:
            break
    if log.isEnabledFor(logging.INFO):
        log.info(
            "kept %d ratings from %d users of %d movies",
            num_ratings or 0,
            user_counts.count(),
            num_movies,
        )
    return filtered_df


def sweep_support_thresholds(
    ratings: DataFrame, threshold_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count the rows, users and movies retained for each ``(min_user, min_movie)`` threshold pair."""

    def count_retained(thresholds: tuple[int, int]) -> DataFrame:
        min_user, min_movie = thresholds
        counts_df = dataset_size(filter_by_min_support(ratings, min_user, min_movie))
        return counts_df.select(
            lit(min_user).alias("min_user"), lit(min_movie).alias("min_movie"), "*"
        )

    return union_all(
        map_concurrently(ratings.sparkSession, count_retained, threshold_pairs)
    )


def _counts_with_min_support(
    ratings: DataFrame, key_col: str, min_count: int = 1
) -> DataFrame:
    return ratings.groupBy(key_col).count().where(col("count") >= min_count)


def _find_low_support_movies(
    movie_counts: DataFrame, threshold: int, fringe_rows: int
) -> DataFrame:
    """Return the lowest-support movies, each with a batch id in ``piece``.

    The result is capped so that it can be broadcast. Movies beyond the cap are handled by later recounts.
    """
    least_rated = global_top_k(
        movie_counts.where(col("count") < threshold),
        ["count", "movie_id"],
        _MAX_LOW_SUPPORT_MOVIES,
    )
    return broadcast(
        least_rated.selectExpr(
            "movie_id", f"rank * {threshold}L div {fringe_rows} AS piece"
        )
    )


def _find_prunable_movies(
    ratings: DataFrame,
    user_counts: DataFrame,
    low_support_movies: DataFrame,
    min_user: int,
    min_movie: int,
) -> DataFrame:
    """Return the low-support movies that fall below ``min_movie`` even if every rating outside their batch is retained."""

    def prune_batch(batch: pa.Table) -> pa.Table:
        user_indices = np.unique(batch["user_id"].to_numpy(), return_inverse=True)[1]
        movie_ids, movie_indices = np.unique(
            batch["movie_id"].to_numpy(), return_inverse=True
        )
        user_slack = batch["spare"].to_numpy()
        drop_mask = user_slack < 0
        while True:
            below_min = np.bincount(movie_indices, ~drop_mask) < min_movie
            next_drop_mask = below_min[movie_indices] | (
                np.bincount(user_indices, below_min[movie_indices])[user_indices]
                > user_slack
            )
            if np.array_equal(next_drop_mask, drop_mask):
                return pa.table({"movie_id": movie_ids[below_min]})
            drop_mask = next_drop_mask

    low_support_ratings = ratings.join(low_support_movies, "movie_id").join(
        user_counts, "user_id", "left"
    )
    batches = low_support_ratings.selectExpr(
        "piece", "user_id", "movie_id", f"nvl(count - {min_user}, -1) AS spare"
    ).groupBy("piece")
    return batches.applyInArrow(prune_batch, "movie_id bigint")
