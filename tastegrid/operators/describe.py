"""Descriptive statistics of a rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sort_array,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.functions.numbers import round_half_up, coalesce_to_zero
from tastegrid.functions.ratings import is_valid_rating
from tastegrid.operators.genres import commonest_genres
from tastegrid.operators.relational import union_all
from tastegrid.operators.sequence import expand_copies, with_row_number
from tastegrid.session import materialize, run_concurrently

# Prior weight (pseudo-count) for a movie's Bayesian average feature, and the activity histogram's bin count.
FEATURE_PRIOR_WEIGHT = 10
ACTIVITY_BINS = 50

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def dataset_size(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with counts of ``ratings``, distinct ``users`` and distinct ``movies``, plus ``extra_aggs``."""
    return ratings.agg(
        F.count("rating").alias("ratings"),
        count_distinct("user_id").alias("users"),
        count_distinct("movie_id").alias("movies"),
        *extra_aggs,
    )


def load_report(raw_ratings: DataFrame) -> DataFrame:
    """Compute the input row count, and the counts and mean rating of valid rows, in a single scan."""
    masked_ratings = raw_ratings.select(
        *(
            when(is_valid_rating(), col(name)).alias(name)
            for name in ("user_id", "movie_id", "rating")
        )
    )
    report = dataset_size(
        masked_ratings,
        F.count("*").alias("input_rows"),
        round_half_up(avg("rating"), 2).alias("avg_rating"),
    )
    return report.select("input_rows", "ratings", "users", "movies", "avg_rating")


def estimated_size(ratings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct users, movies and cells, shuffling only HyperLogLog sketches."""
    sketch_columns = {
        "users": col("user_id"),
        "movies": col("movie_id"),
        "cells": xxhash64("user_id", "movie_id"),
    }
    return ratings.agg(
        F.count("*").alias("ratings"),
        *(
            hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
            for name, column in sketch_columns.items()
        ),
    )


def movie_statistics(ratings: DataFrame, prior_weight: float) -> DataFrame:
    """Compute ``rating_count``, ``avg_rating``, ``rating_std`` and ``bayes_avg`` for each movie.

    The Bayesian average adds ``prior_weight`` pseudo-ratings at the global mean, which is derived from
    the per-movie totals so that the ratings are scanned once.
    """
    totals = materialize(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            coalesce(stddev_samp("rating"), lit(0.0)).alias("rating_std"),
        )
    )
    global_mean = totals.agg(
        try_divide(F.sum("rating_sum"), F.sum("rating_count"))
    ).scalar()
    total = col("rating_sum")
    count = col("rating_count")
    return totals.select(
        "movie_id",
        "rating_count",
        (total / count).alias("avg_rating"),
        "rating_std",
        ((total + global_mean * prior_weight) / (count + prior_weight)).alias(
            "bayes_avg"
        ),
    )


def describe_movies(
    ratings: DataFrame, movies: DataFrame, prior_weight: float = FEATURE_PRIOR_WEIGHT
) -> DataFrame:
    """Return statistics for every rated movie, with title and genres from the catalogue where available."""
    catalogue = movies.select("movie_id", "title", "genres")
    return movie_statistics(ratings, prior_weight).join(catalogue, "movie_id", "left")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value and add its ``position`` in ascending rating order."""
    counts = with_row_number(
        ratings.groupBy("rating").agg(F.count("*").alias("ratings")),
        ["rating"],
        "position",
    )
    return counts.select("rating", col("position").cast("int"), "ratings")


def activity_histogram(ratings: DataFrame, num_bins: int = ACTIVITY_BINS) -> DataFrame:
    """Build a histogram of ratings per user, with equal-width bins from the minimum to the maximum count.

    Empty bins are included. Bin edges are null if there are no ratings.
    """
    user_counts = ratings.groupBy("user_id").agg(F.count("*").alias("given"))
    frequency = materialize(
        user_counts.groupBy("given").agg(F.count("*").alias("users"))
    )
    min_count, max_count = frequency.agg(F.min("given"), F.max("given")).first()
    span = max_count - min_count if max_count else 0
    bin_index = expr(
        f"least({num_bins - 1}, {num_bins} * (given - {min_count or 0}) div {span or 1})"
    )
    bin_counts = frequency.groupBy(bin_index.alias("id")).agg(
        F.sum("users").alias("users")
    )
    all_bins = ratings.sparkSession.range(num_bins, numPartitions=1).join(
        bin_counts, "id", "left"
    )
    return all_bins.select(
        col("id").cast("int").alias("bin"),
        (lit(min_count) + col("id") * span / num_bins).alias("bin_start"),
        (lit(min_count) + (col("id") + 1) * span / num_bins).alias("bin_end"),
        *coalesce_to_zero("users"),
    )


def seen_movies(ratings: DataFrame) -> DataFrame:
    """Return each user's sorted distinct movies (``seen``), rating count and mean rating.

    Sets are partially aggregated map-side and bounded by the catalogue size, even for very active users.
    """
    return ratings.groupBy("user_id").agg(
        sort_array(collect_set("movie_id")).alias("seen"),
        F.count("*").alias("ratings"),
        avg("rating").alias("mean_rating"),
    )


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rating with its movie title and per-user ``position``, highest rating first.

    Duplicate rows are aggregated before the window and expanded afterwards, so the window partition
    of a very active user holds only distinct rows.
    """
    distinct_ratings = ratings.groupBy("user_id", "movie_id", "rating").agg(
        F.count("*").alias("copies")
    )
    user_window = Window.partitionBy("user_id").orderBy(desc("rating"), "movie_id")
    with_offsets = distinct_ratings.withColumn(
        "before", F.sum("copies").over(user_window) - col("copies")
    )
    with_titles = expand_copies(with_offsets, "copies", "copy").join(
        movies.select("movie_id", "title"), "movie_id", "left"
    )
    return with_titles.selectExpr(
        "user_id",
        "cast(before + copy + 1 AS int) AS position",
        "movie_id",
        "title",
        "rating",
    )


def dashboard_figures(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Combine totals, rating distribution, user activity and top genres into a long-format table of chart points."""

    def format_section(
        df: DataFrame,
        name: str,
        position: str,
        y: str,
        label: str = "null",
        x: str = "null",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS section",
            f"cast({position} AS int) AS position",
            f"cast({label} AS string) AS label",
            f"cast({x} AS double) AS x",
            f"cast({y} AS double) AS y",
        )

    totals = dataset_size(ratings, avg("rating").alias("avg_rating"))
    map_entries = ", ".join(f"'{name}', double({name})" for name in totals.columns)
    distribution, activity = run_concurrently(
        ratings.sparkSession,
        lambda: rating_counts(ratings),
        lambda: activity_histogram(ratings),
    )
    return union_all(
        [
            format_section(
                totals.selectExpr(f"posexplode(map({map_entries}))"),
                "kpi",
                "pos + 1",
                "value",
                label="key",
            ),
            format_section(distribution, "rating", "position", "ratings", x="rating"),
            format_section(activity, "activity", "bin + 1", "users"),
            format_section(
                commonest_genres(movies), "genre", "rank", "occurrences", label="genre"
            ),
        ]
    )
