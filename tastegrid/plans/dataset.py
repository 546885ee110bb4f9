"""Descriptive statistics for the rating history and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.training import ProcessedData
from tastegrid.operators import describe
from tastegrid.operators.genres import commonest_genres, genre_flag_rows
from tastegrid.operators.support import materialize_supported_ratings
from tastegrid.session import run_concurrently, scratch_path
from tastegrid.sources.tables import read_ratings, read_table


def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input row count and, for valid ratings, the count, distinct users, distinct movies and mean."""
    return describe.load_report(read_table(spark, data_dir, "ratings"))


def dataset_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and user-movie pairs for histories too large to count exactly."""
    return describe.estimated_size(read_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return describe.rating_counts(read_ratings(spark, data_dir))


def ratings_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings per user with 50 equal-width bins."""
    return describe.activity_histogram(read_ratings(spark, data_dir)).where(
        "bin_start IS NOT NULL"
    )


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, mean, standard deviation and smoothed mean, with its title and genres."""
    return describe.describe_movies(
        read_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def seen_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seen movies, rating count and mean rating."""
    return describe.seen_movies(read_ratings(spark, data_dir))


def watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated movies with titles, ranked by descending rating."""
    return describe.rated_titles(
        read_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent genres in the catalogue."""
    return commonest_genres(read_table(spark, data_dir, "movies"))


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with multi-hot encoded genres and return the saved flags, one row per movie and genre."""
    data = ProcessedData(spark, scratch_path(spark, "processed"))
    vocabulary = data.save_flagged_movies(read_table(spark, data_dir, "movies"))
    return genre_flag_rows(data.movies.read(), vocabulary)


def dataset_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed tables and compute all dataset dashboard metrics from them."""
    data = ProcessedData(spark, scratch_path(spark, "processed"))
    run_concurrently(
        spark,
        lambda: data.ratings.replace(
            materialize_supported_ratings(read_ratings(spark, data_dir))
        ),
        lambda: data.save_movies(read_table(spark, data_dir, "movies")),
    )
    return describe.dashboard_figures(data.ratings.read(), data.movies.read())
