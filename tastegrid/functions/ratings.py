"""Rating scale constants and column expressions derived from a single rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, when

# Rating scale bounds, the fallback prediction for unknown pairs, and the thresholds for full and half rewards.
MIN_RATING = 0.5
MAX_RATING = 5.0
FALLBACK_RATING = 3.5
LIKED_RATING = 4.0
NEUTRAL_RATING = 3.0

RATING_SPAN = MAX_RATING - MIN_RATING


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check whether a rating is within the rating scale. NaN returns false and null returns null."""
    return col(rating_col).between(MIN_RATING, MAX_RATING)


def clip_to_scale(value: Column) -> Column:
    """Clip a value to the rating scale, preserving nulls."""
    return when(
        value.isNotNull(), greatest(lit(MIN_RATING), least(lit(MAX_RATING), value))
    )


def stars_to_unit(rating: Column) -> Column:
    """Normalize a rating to [0, 1]."""
    return (rating - MIN_RATING) / RATING_SPAN


def unit_to_stars(value: Column) -> Column:
    """Rescale a value in [0, 1] to the rating scale."""
    return value * RATING_SPAN + MIN_RATING


def reward(rating: Column) -> Column:
    """Convert a rating to a reward for the model that recommended the movie."""
    return (
        when(rating >= LIKED_RATING, 1.0)
        .when(rating >= NEUTRAL_RATING, 0.5)
        .otherwise(0.0)
    )


def score_bar_percent(score: Column) -> Column:
    """Return the length of a score's progress bar as an integer percentage."""
    return (greatest(least(score / MAX_RATING, lit(1.0)), lit(0.0)) * 100).cast("int")
