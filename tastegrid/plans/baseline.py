"""Analyses of the popularity baseline model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.base import RatingHistory
from tastegrid.models.popularity import Popularity
from tastegrid.plans.inputs import load_all_users, load_unfiltered_split
from tastegrid.sources.tables import read_ratings, read_table


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by smoothed mean rating."""
    ranking = Popularity.fit(
        RatingHistory.seen_only(read_ratings(spark, data_dir))
    ).ranking
    return ranking.join(
        read_table(spark, data_dir, "movies"), "movie_id", "left"
    ).selectExpr(
        "movie_id",
        "global_rank AS rank",
        "title",
        "rating_count",
        "avg_rating",
        "score",
    )


def popularity_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular unseen movies to every user, including cold-start users."""
    model = Popularity.fit(RatingHistory.seen_only(read_ratings(spark, data_dir)))
    return model.recommend(
        read_table(spark, data_dir, "movies"), load_all_users(spark, data_dir)
    )


def popularity_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings using each movie's smoothed training mean."""
    train, test = load_unfiltered_split(spark, data_dir)
    return Popularity.fit(RatingHistory.seen_only(train)).predict(test)
