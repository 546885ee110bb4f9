"""The sparse user-movie rating matrix.

There are two representations. *Cells* have one row per rated pair. *Profiles* have one row per user, with
the parallel arrays ``movie_ids`` (ascending), ``cells`` and ``copies``. Duplicate pairs are summed first, so
a profile is bounded by the catalogue size. Movies have no profiles because their rater counts are unbounded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
)

from tastegrid.functions.vectors import array_sum
from tastegrid.operators.relational import repartition_by_keys
from tastegrid.operators.sequence import with_row_number
from tastegrid.operators.skew import skew_aware_join
from tastegrid.session import run_concurrently


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user-movie pair into their sum (``cell``) and count (``copies``)."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("cell"), count("*").alias("copies")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Build the rating matrix with one row per user."""
    entries = sort_array(collect_list(struct("movie_id", "cell", "copies")))
    per_user = (
        repartition_by_keys(rating_cells(ratings), "user_id")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    return per_user.selectExpr(
        "user_id",
        "entries.movie_id AS movie_ids",
        "entries.cell AS cells",
        "entries.copies",
    )


def profile_cells(profiles: DataFrame) -> DataFrame:
    """Explode profiles into ``movie_id`` and ``cell`` rows without a shuffle, keeping any additional columns."""
    entries = profiles.selectExpr(
        "* EXCEPT (movie_ids, copies)", "posexplode(movie_ids) AS (_entry, movie_id)"
    )
    return entries.selectExpr("* EXCEPT (cells, _entry)", "cells[_entry] AS cell")


def user_vectors(profiles: DataFrame, weights: Column | None = None) -> DataFrame:
    """Convert profiles to sparse vectors with ``id``, ``features`` and ``weights`` (``cells`` by default)."""
    weights = col("cells") if weights is None else weights
    return profiles.select(
        expr("user_id AS id"), expr("movie_ids AS features"), weights.alias("weights")
    )


def with_user_mean(profiles: DataFrame) -> DataFrame:
    """Add ``user_mean``, the mean of the user's observed cells."""
    return profiles.withColumn("user_mean", array_sum("cells") / size("cells"))


def centered_cells(profiles: DataFrame) -> DataFrame:
    """Return every cell with its user's mean and its mean-centered value."""
    return profile_cells(with_user_mean(profiles)).selectExpr(
        "user_id", "movie_id", "cell", "user_mean", "cell - user_mean AS centered"
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row with counts of ``users``, ``movies`` and observed ``cells``, and the matrix ``density``."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    shape = pairs.selectExpr(
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT movie_id) AS movies",
        "count(*) AS cells",
    )
    return shape.withColumn(
        "density", expr("try_divide(cells, double(users) * movies)")
    )


def dense_index(df: DataFrame, id_column: str, index_column: str) -> DataFrame:
    """Assign a contiguous zero-based index to the distinct ids of a column, in ascending order."""
    return with_row_number(
        df.select(id_column).distinct(), [id_column], index_column, start=0
    )


class MatrixIndex(NamedTuple):
    """Mappings from user and movie ids to contiguous row and column indices."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> MatrixIndex:
        """Index the ids that occur in ``ratings``."""
        return cls(
            *run_concurrently(
                ratings.sparkSession,
                lambda: dense_index(ratings, "user_id", "user_idx"),
                lambda: dense_index(ratings, "movie_id", "movie_idx"),
            )
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``user_idx`` and ``movie_idx``, dropping rows whose user or movie is not indexed."""
        with_movie_idx = skew_aware_join(df, self.movies, ["movie_id"], ["user_id"])
        return skew_aware_join(with_movie_idx, self.users, ["user_id"], ["movie_id"])

    def as_rows(self) -> DataFrame:
        """Union both mappings into one table of ``kind``, ``id`` and ``idx``."""
        users = self.users.selectExpr(
            "'user' AS kind", "user_id AS id", "user_idx AS idx"
        )
        return users.union(self.movies.selectExpr("'movie'", "movie_id", "movie_idx"))
