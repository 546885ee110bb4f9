"""Rating ingestion and training data preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.functions.ratings import stars_to_unit
from tastegrid.jobs.ingest import CurrentRatings, RatingDelivery
from tastegrid.jobs.training import ProcessedData
from tastegrid.operators.matrix import (
    MatrixIndex,
    centered_cells,
    matrix_shape,
    rating_cells,
    user_profiles,
)
from tastegrid.operators.negatives import sample_negatives
from tastegrid.operators.split import split_by_exact_count
from tastegrid.operators.support import (
    materialize_supported_ratings,
    sweep_support_thresholds,
)
from tastegrid.plans.inputs import load_unfiltered_split
from tastegrid.session import scratch_path
from tastegrid.sources.tables import read_ratings, read_table

SUPPORT_SWEEP_THRESHOLDS = ((5, 2), (10, 5), (28, 18))


def ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into a typed table and return one row per line with its parse status."""
    delivery = RatingDelivery(spark, scratch_path(spark, "delivery"))
    delivery.load_lines(read_table(spark, data_dir, "rating_lines"))
    return delivery.outcomes()


def merge_feedback_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted feedback into the rating history and return one current rating per user-movie pair."""
    current_ratings = CurrentRatings(spark, scratch_path(spark, "ratings"))
    current_ratings.start_from(read_ratings(spark, data_dir))
    current_ratings.merge(read_table(spark, data_dir, "feedback"))
    return current_ratings.read()


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to a minimum support of 5 ratings per user and 2 per movie."""
    return materialize_supported_ratings(read_ratings(spark, data_dir))


def min_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data is retained at low, medium and high minimum-support thresholds."""
    return sweep_support_thresholds(
        read_ratings(spark, data_dir).drop("rated_at"), SUPPORT_SWEEP_THRESHOLDS
    )


def split_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a reproducible random split with exactly 20% of the rows in the test set."""
    processed_data = ProcessedData(spark, scratch_path(spark, "processed"))
    processed_data.save_split(split_by_exact_count(read_ratings(spark, data_dir)))
    return processed_data.split().labelled()


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four processed tables and read back the labelled train and test rows."""
    processed_data = ProcessedData(spark, scratch_path(spark, "processed"))
    processed_data.prepare(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    return processed_data.split().labelled()


def index_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to all users and movies, ordered by ID."""
    return MatrixIndex.of(read_ratings(spark, data_dir)).as_rows()


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of the rating matrix, keyed by contiguous indices."""
    ratings = read_ratings(spark, data_dir)
    return (
        MatrixIndex.of(ratings)
        .attach(rating_cells(ratings))
        .select("user_idx", "movie_idx", "cell")
    )


def holdout_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map held-out cells to the training indices, dropping users and movies absent from the training set."""
    train, test = load_unfiltered_split(spark, data_dir)
    return (
        MatrixIndex.of(train)
        .attach(rating_cells(test))
        .select("user_idx", "movie_idx", "cell")
    )


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and density of the rating matrix."""
    return matrix_shape(read_ratings(spark, data_dir))


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre the rating matrix by user for factorisation."""
    return centered_cells(user_profiles(read_ratings(spark, data_dir)))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples for a rating model, with indexed IDs and ratings scaled to [0, 1]."""
    ratings = read_ratings(spark, data_dir)
    target = stars_to_unit(col("rating")).alias("target")
    return (
        MatrixIndex.of(ratings)
        .attach(ratings)
        .select("user_idx", "movie_idx", "rating", target)
    )


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples for a retrieval model, sampling four unseen movies per rating as negatives."""
    return sample_negatives(read_ratings(spark, data_dir))
