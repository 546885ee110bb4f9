"""Input loaders and model builders shared by multiple analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastegrid.models.base import Audience, RatingHistory, Recommender
from tastegrid.models.factors import SVD, TwoTower
from tastegrid.models.neighborhood import ItemCF, UserCF
from tastegrid.models.popularity import Popularity
from tastegrid.operators.requests import is_model_unspecified
from tastegrid.operators.split import (
    TrainTestSplit,
    split_by_pair,
    materialize_split_by_pair,
)
from tastegrid.operators.support import (
    materialize_supported_ratings,
    filter_by_min_support,
)
from tastegrid.session import run_concurrently
from tastegrid.sources.tables import read_ratings, read_table


def load_supported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings that pass the minimum-support filter, without timestamps."""
    return materialize_supported_ratings(read_ratings(spark, data_dir).drop("rated_at"))


def load_unfiltered_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split all ratings into train and test sets."""
    return split_by_pair(read_ratings(spark, data_dir).drop("rated_at"))


def load_supported_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split the ratings that pass the minimum-support filter into train and test sets."""
    return materialize_split_by_pair(
        filter_by_min_support(read_ratings(spark, data_dir).drop("rated_at"))
    )


def load_all_users(spark: SparkSession, data_dir: str) -> Audience:
    """Load the distinct users from all ratings and requests, including invalid records."""
    rating_users, request_users = (
        read_table(spark, data_dir, name).select("user_id")
        for name in ("ratings", "rec_requests")
    )
    return Audience(rating_users.union(request_users).distinct())


def load_deployed_factors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the user and movie factors of the deployed model."""
    return read_table(spark, data_dir, "user_factors"), read_table(
        spark, data_dir, "movie_factors"
    )


def load_deployed_svd(spark: SparkSession, data_dir: str) -> SVD:
    """Load the deployed factors as an SVD rating model."""
    return SVD.from_vectors(
        RatingHistory.seen_only(read_ratings(spark, data_dir)),
        *load_deployed_factors(spark, data_dir),
    )


def load_deployed_two_tower(spark: SparkSession, data_dir: str) -> TwoTower:
    """Load the deployed factors as a two-tower retrieval model."""
    return TwoTower.from_vectors(
        RatingHistory.seen_only(read_ratings(spark, data_dir)),
        *load_deployed_factors(spark, data_dir),
    )


def build_user_cf_model(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> UserCF:
    """Fit the user-based CF model. Given ``requests``, compute neighbours only for users who may be routed to it."""
    if requests is not None:
        may_route_to_user_cf = (
            col("shadow") | is_model_unspecified() | (col("model") == UserCF.name)
        )
        requests = requests.where(may_route_to_user_cf).select("user_id").distinct()
    return UserCF.fit(
        RatingHistory.stored(load_supported_ratings(spark, data_dir)), only_for=requests
    ).stored()


def build_serving_models(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> dict[str, Recommender]:
    """Return the deployed SVD, popularity and CF models by name, for all users or the given ``requests``."""

    def build_full_history_models() -> list[Recommender]:
        history = RatingHistory.stored(read_ratings(spark, data_dir))
        fitted_models = run_concurrently(
            spark,
            lambda: Popularity.fit(history).stored(),
            lambda: ItemCF.fit(history).stored(),
        )
        return [
            *fitted_models,
            SVD.from_vectors(history, *load_deployed_factors(spark, data_dir)),
        ]

    user_cf, other_models = run_concurrently(
        spark,
        lambda: build_user_cf_model(spark, data_dir, requests),
        build_full_history_models,
    )
    return {model.name: model for model in (user_cf, *other_models)}
