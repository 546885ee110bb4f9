"""Training, top-N recommendations and rating predictions for the three factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.base import RatingHistory
from tastegrid.models.factors import SVD, FactorModel, ExplicitFactorModel, TwoTower
from tastegrid.models.registry import ModelStore
from tastegrid.plans.inputs import load_supported_ratings, load_supported_split
from tastegrid.session import scratch_path
from tastegrid.sources.tables import read_table


def svd_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading singular values of the centred rating matrix, to help choose the number of components."""
    return SVD.fit(
        RatingHistory.stored(load_supported_ratings(spark, data_dir))
    ).spectrum


def svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the SVD model, and return its user and movie vectors."""
    return _fit_and_reload(SVD, load_supported_ratings(spark, data_dir)).vectors()


def svd_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVD model's top 10 unseen movies for each user who meets minimum support."""
    return _recommend_top_ten(
        _fit_and_reload(SVD, load_supported_ratings(spark, data_dir)), data_dir
    )


def svd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with the SVD model."""
    train, test = load_supported_split(spark, data_dir)
    return _fit_and_reload(SVD, train).predict(test)


def ncf_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explicit factor model's top 10 unseen movies for each training user."""
    return _recommend_top_ten(
        _fit_and_reload(
            ExplicitFactorModel, load_supported_split(spark, data_dir).train
        ),
        data_dir,
    )


def ncf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with the explicit factor model."""
    train, test = load_supported_split(spark, data_dir)
    return _fit_and_reload(ExplicitFactorModel, train).predict(test)


def two_tower_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save user and movie embeddings from implicit feedback."""
    vectors = _fit_and_reload(
        TwoTower, load_supported_split(spark, data_dir).train
    ).vectors()
    return vectors.selectExpr(
        "kind", "id", "cast(factors AS array<float>) AS embedding"
    )


def two_tower_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest unseen movies in the two-tower embedding space for each training user."""
    return _recommend_top_ten(
        _fit_and_reload(TwoTower, load_supported_split(spark, data_dir).train), data_dir
    )


def _fit_and_reload(model_type: type[FactorModel], ratings: DataFrame) -> FactorModel:
    """Fit a model, save it and return the reloaded copy."""
    spark = ratings.sparkSession
    store = ModelStore(spark, scratch_path(spark, "models"))
    store.save(model_type.fit(RatingHistory.stored(ratings)))
    return store.load(model_type.name)


def _recommend_top_ten(model: FactorModel, data_dir: str) -> DataFrame:
    movies = read_table(model.users.sparkSession, data_dir, "movies")
    return model.recommend(movies).drop("explanation")
